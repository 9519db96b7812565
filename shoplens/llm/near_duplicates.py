"""Near-duplicate groups: SimHash fingerprints linked through BK-trees.

Fingerprints within ``radius`` bits of each other agree in at least two of
``radius + 2`` blocks of bits.  Every distinct fingerprint therefore goes to one
bucket per pair of blocks, and each bucket is searched with a BK-tree, whose
children are keyed by their Hamming distance to the parent.  Buckets are dealt
out in shards of bounded size; a bucket larger than a shard is cut into parts
and every two parts meet in a shard of their own, so no link is lost and no task
holds an unbounded group.  A shard returns one link per fingerprint to the
smallest member of its group, never all pairs, and the links are joined into
components by repeated DataFrame joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.llm.storage import stored

BITS = 64
#: Fingerprints that one task searches together.
SHARD_ROWS = 40_000
#: (query, node) pairs that a search looks at in one step.
STEP_PAIRS = 2_000_000


def simhash(text: str | None, shingle_words: int = 4) -> int:
    """64-bit SimHash of a text's word shingles, lower-cased in ASCII, as a signed number.

    A bit is set when over half of the shingles' hashes have it.  A text shorter
    than a shingle is one shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    last = min(shingle_words, len(words)) - 1
    counts, n = np.zeros(BITS, np.int64), len(words) - last
    step = 1 << 16
    for at in range(0, n, step):
        spans = zip(starts[at:min(at + step, n)].tolist(), (ends[at + last:min(at + step, n) + last] - 1).tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans], "<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(text: Column, shingle_words: int = 4) -> Column:
    """SimHash of a text column as a 64-bit number."""
    @F.pandas_udf("long")
    def of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")
    return of(text)


def _block_masks(radius: int) -> list[int]:
    """Bit masks of every pair of blocks, as signed numbers."""
    edges = np.linspace(0, BITS, radius + 3).astype(int)
    blocks = [(1 << int(b)) - (1 << int(a)) for a, b in zip(edges[:-1], edges[1:])]
    return [int(np.uint64(a | b).astype(np.int64)) for a, b in combinations(blocks, 2)]


class BKForest:
    """One BK-tree per bucket over arrays of fingerprints, built and searched level by level."""

    def __init__(self, buckets: np.ndarray, prints: np.ndarray):
        self.prints = prints
        _, first, bucket = np.unique(buckets, return_index=True, return_inverse=True)
        self.root = first[bucket]
        self.largest = int(np.bincount(bucket).max())
        at, left = self.root.copy(), np.flatnonzero(self.root != np.arange(len(prints)))
        slots, children = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        while left.size:
            slot = at[left] * (BITS + 1) + np.bitwise_count(prints[left] ^ prints[at[left]])
            taken, first, inverse = np.unique(slot, return_index=True, return_inverse=True)
            slots.append(taken)
            children.append(left[first])
            at[left] = left[first][inverse]  # the first at a distance becomes the child, the others go below it
            left = np.delete(left, first)
        self.slots, self.children = np.concatenate(slots), np.concatenate(children)
        order = np.argsort(self.slots)
        self.slots, self.children = self.slots[order], self.children[order]

    def links(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs of fingerprints within ``radius`` bits, following only edges that can lead to one."""
        step = max(1, STEP_PAIRS // self.largest)
        for start in range(0, len(self.prints), step):
            query = np.arange(start, min(start + step, len(self.prints)))
            node = self.root[query]
            while query.size:
                distance = np.bitwise_count(self.prints[query] ^ self.prints[node]).astype(np.int64)
                near = distance <= radius
                yield query[near], node[near]
                base = node * (BITS + 1)
                low = np.searchsorted(self.slots, base + np.maximum(distance - radius, 0))
                high = np.searchsorted(self.slots, base + np.minimum(distance + radius, BITS), "right")
                n = high - low
                query = np.repeat(query, n)
                node = self.children[np.repeat(low - np.cumsum(n) + n, n) + np.arange(len(query))]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give the groups of ``a[i]`` and ``b[i]`` one label, the smallest index in them."""
    while True:
        x, y = labels[a], labels[b]
        differ = x != y
        if not differ.any():
            return
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _link_shard(radius: int):
    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("node", ignore_index=True)
        labels = np.arange(len(shard))
        for a, b in BKForest(shard.bucket.to_numpy(), shard.fingerprint.to_numpy().view(np.uint64)).links(radius):
            merge_labels(labels, a, b)
        # one fingerprint has a row in each of its buckets
        _, first, same = np.unique(shard.node.to_numpy(), return_index=True, return_inverse=True)
        merge_labels(labels, np.arange(len(shard)), first[same])
        node = shard.node.to_numpy()
        found = pd.DataFrame({"node": node, "linked": node[labels]})
        return found[found.node != found.linked].drop_duplicates()
    return link


def _shards(prints: DataFrame, radius: int, shard_rows: int) -> DataFrame:
    """Rows (shard, bucket, fingerprint, node): every two prints that share a bucket meet in some shard."""
    masks = F.array(*(F.struct(F.lit(k).alias("k"), F.lit(m).alias("mask")) for k, m in enumerate(_block_masks(radius))))
    spread = prints.select("fingerprint", "node", F.explode(masks).alias("m")).select(
        "fingerprint", "node", F.xxhash64("m.k", F.col("fingerprint").bitwiseAND(F.col("m.mask"))).alias("bucket"))
    large = spread.groupBy("bucket").count().filter(F.col("count") > shard_rows).select(
        "bucket", F.ceil(F.col("count") * 2 / shard_rows).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                           lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)))
    n_shards = F.lit(max(1, -(-prints.count() * len(_block_masks(radius)) // (shard_rows // 2))))
    return spread.join(large, "bucket", "left").select(
        "bucket", "fingerprint", "node",
        F.explode(F.when(F.col("parts").isNull(), F.array(F.pmod("bucket", n_shards))).otherwise(meetings)).alias("shard"))


def components(links: DataFrame) -> DataFrame:
    """Smallest member of every connected group: rows (node, component) for all but those members.

    ``links`` has columns node and linked with linked < node.  Each round links
    every node's neighbours to the smallest of them, which shortens all paths,
    until every node points straight at its smallest member.
    """
    links = stored(links.distinct(), "links")
    while True:
        both = links.union(links.select(F.col("linked").alias("node"), F.col("node").alias("linked")))
        least = both.groupBy("node").agg(F.least("node", F.min("linked")).alias("least"))
        larger = both.join(least, "node").filter("linked > node").select(
            F.col("linked").alias("node"), F.col("least").alias("linked"))
        larger = larger.union(least.filter("least < node").select("node", F.col("least").alias("linked"))).distinct()
        smallest = larger.groupBy("node").agg(F.min("linked").alias("least"))
        smaller = larger.join(smallest, "node").select(
            F.when(F.col("linked") == F.col("least"), F.col("node")).otherwise(F.col("linked")).alias("node"),
            F.col("least").alias("linked"))
        after = stored(smaller.filter("linked < node").distinct(), "links")
        roots = after.select("linked").distinct()
        # done when no node has two targets and no target is itself linked further down
        loose = after.groupBy("node").count().filter("count > 1").select("node").union(
            roots.join(after, roots.linked == after.node, "left_semi").select("linked"))
        if loose.isEmpty():
            return after.select("node", F.col("linked").alias("component"))
        links = after


def near_duplicates(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", shingle_words: int = 4,
                    radius: int = 4, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Columns doc_id, fingerprint (16 hex digits) and component_id of every document.

    Documents are linked when their fingerprints differ in at most ``radius``
    bits; ``component_id`` is the smallest id reachable over links.  Null and
    blank texts have fingerprint 0 and are linked like any other.
    """
    prints = stored(documents.select(F.col(doc_id).alias("doc_id"),
                                     fingerprints(documents[text], shingle_words).alias("fingerprint")), "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    links = _shards(distinct, radius, shard_rows).groupBy("shard").applyInPandas(
        _link_shard(radius), "node long, linked long")
    groups = distinct.join(components(links), "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return prints.join(groups, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
