"""Near-duplicate embeddings: an exact range join of vectors in cells around pivots.

Of unit vectors, a cosine of at least c is a distance of at most sqrt(2 - 2 c), the
reach.  Vectors taken by hash serve as pivots and every vector belongs to the cell of
its nearest one.  By the triangle inequality a vector can only have a neighbour in
another cell if that cell's pivot is at most twice the reach farther away than its own;
into those cells it is copied.  Each cell then joins on its own, and a pair of two cells
is found once, in the one with the smaller number.

A cell too large for one task is cut into parts that meet pairwise.  Tasks return the
number of links of every vector and one link to the first vector of its group, never all
pairs.  Equal vectors are joined once and counted with their copies.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import sqrt

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplens.llm.near_duplicates import components, merge_labels
from shoplens.llm.storage import stored

#: Vectors for each pivot, and pivots of all labels together; beyond that the cells grow instead.
CELL_ROWS, MAX_PIVOTS = 4_000, 4_000
#: Vectors that one task joins.
SHARD_ROWS = 16_000
#: Cosines worked out in one step.
STEP_PAIRS = 2_000_000
#: Slack of the cells' bounds for rounding.
SLACK = 1e-9
#: Cell of the vectors of a label without a pivot.
WHOLE = -1


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Rows of length one in double precision."""
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # so that no square overflows
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def reached_cells(vectors: np.ndarray, pivots: np.ndarray, reach: float) -> Iterator[list[int]]:
    """For every vector its own cell, and then the cells of smaller number where it may have neighbours."""
    squared = np.maximum(2 - 2 * vectors @ pivots.T, 0)
    distance, rows = np.sqrt(squared), np.arange(len(vectors))
    own = squared.argmin(axis=1)
    near = distance - distance[rows, own][:, None] <= 2 * reach + SLACK
    # among those, what lies beyond the plane midway between the pivots must be within reach of it
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))
    near &= squared - squared[rows, own][:, None] <= 2 * reach * apart[own] + SLACK
    near &= np.arange(len(pivots)) < own[:, None]
    for cell, others in zip(own.tolist(), near):
        yield [cell, *np.flatnonzero(others).tolist()]


def _cells(distinct: DataFrame, pivots: Broadcast, reach: float) -> DataFrame:
    """Rows (label, cell, guest, node, copies, vector): a vector is a guest in every cell but its own."""
    @F.pandas_udf("array<int>")
    def cells(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        for labels, vectors in batches:
            found = pd.Series([[WHOLE]] * len(labels), dtype=object)
            for kind, places in labels.groupby([labels, vectors.map(len)]).groups.items():
                if kind in pivots.value:
                    at = list(reached_cells(unit_vectors(vectors[places]), pivots.value[kind], reach))
                    found[places] = pd.Series(at, index=places, dtype=object)
            yield found
    return distinct.select("label", "node", "copies", "vector", F.posexplode(cells("label", "vector")).alias("guest", "cell")).withColumn(
        "guest", F.col("guest") > 0)


def _shards(cells: DataFrame, shard_rows: int) -> DataFrame:
    """Add part, meeting and shard: every vector of a cell meets its guests and its other vectors in some shard.

    A small cell lies in one shard: part 0 holds its own vectors and part 1 the
    guests.  In a large one the guests' parts follow those of its own vectors, and
    each meeting of two parts, named by their numbers, has a shard.
    """
    key = ["label", "size", "cell"]
    cells = cells.withColumn("size", F.size("vector"))
    sizes = stored(cells.groupBy(key).agg(F.count_if(~F.col("guest")).alias("own"), F.count_if("guest").alias("guests")), "cells")
    total = sizes.agg(F.sum(F.col("own") + F.col("guests"))).first()[0] or 0
    n_shards = F.lit(max(1, -(-total * 2 // shard_rows)))
    parts = lambda n: F.ceil(F.col(n) * 2 / shard_rows).cast("int")
    large = sizes.filter(F.col("own") + F.col("guests") > shard_rows).select(*key, parts("own").alias("hosts"), parts("guests").alias("visits"))
    dealt = lambda n: F.pmod(F.xxhash64("node"), F.greatest(F.col(n), F.lit(1))).cast("int")
    part = F.when(F.col("hosts").isNull(), F.col("guest").cast("int")).when(
        F.col("guest"), F.col("hosts") + dealt("visits")).otherwise(dealt("hosts"))
    last = F.when(F.col("guest"), F.col("hosts")).otherwise(F.col("hosts") + F.col("visits")) - 1
    meetings = F.transform(F.sequence(F.lit(0), last), lambda other: F.array(F.least("part", other), F.greatest("part", other)))
    joined = cells.join(large, key, "left").withColumn("part", part)
    met = joined.withColumn("meeting", F.explode(F.when(F.col("hosts").isNull(), F.array(F.array().cast("array<int>"))).otherwise(meetings)))
    spread = F.xxhash64(*key, "meeting")
    return met.select(*key, "part", "node", "copies", "vector", F.array_join("meeting", " ").alias("meeting"),
                      F.when(F.col("hosts").isNull(), F.pmod(spread, n_shards)).otherwise(spread).alias("shard"))


def _link_parts(units: np.ndarray, copies: np.ndarray, first: np.ndarray, second: np.ndarray, least_cosine: float,
                counts: np.ndarray, groups: np.ndarray) -> None:
    """Join the rows ``first`` with the rows ``second`` (the same rows, or none of them): count links and merge groups."""
    step = max(1, STEP_PAIRS // max(1, len(second)))
    for at in range(0, len(first), step):
        some = first[at:at + step]
        close = units[some] @ units[second].T >= least_cosine
        if first is second:
            close &= some[:, None] < second
        a, b = np.nonzero(close)
        np.add.at(counts, some[a], copies[second[b]])
        np.add.at(counts, second[b], copies[some[a]])
        merge_labels(groups, some[a], second[b])


def _join_shard(least_cosine: float):
    def join(shard: pd.DataFrame) -> pd.DataFrame:
        found = []
        for _, cell in shard.groupby(["label", "size", "cell", "meeting"], sort=False):
            cell = cell.sort_values("node", ignore_index=True)
            units, copies, part = unit_vectors(cell.vector), cell.copies.to_numpy(), cell.part.to_numpy()
            counts, groups = np.zeros(len(cell), np.int64), np.arange(len(cell))
            low, high = np.flatnonzero(part == part.min()), np.flatnonzero(part != part.min())
            whole = cell.meeting[0] == ""
            if whole and part.min() == 0 or len(set(cell.meeting[0].split())) == 1:
                _link_parts(units, copies, low, low, least_cosine, counts, groups)
            _link_parts(units, copies, low, high, least_cosine, counts, groups)
            node, linked = cell.node.to_numpy(), counts > 0
            found.append(pd.DataFrame({"node": node, "links": counts, "linked": node[groups]})[linked])
        return pd.concat(found)
    return join


def close_vectors(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
                  least_cosine: float = 0.93, cell_rows: int = CELL_ROWS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Columns vec_id, n_links and component_id, one row for every vector.

    Vectors are linked when their labels and lengths are equal and their cosine is
    at least ``least_cosine``.  ``n_links`` counts the others linked directly,
    ``component_id`` is the smallest id reachable over links.  A row without a label,
    or whose vector is null, zero, or holds a null or a number that is not finite, has
    no link and is a component of its own.  Rows repeated with one id are vectors of
    their own and are linked to each other.
    """
    usable = F.col(label).isNotNull() & F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))) & F.exists(
        vector, lambda x: x != 0)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(label).alias("label"), F.when(usable, F.col(vector)).alias("vector"))
    distinct = rows.filter("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("least_id"), F.count("*").alias("copies"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")

    every = max(cell_rows, -(-distinct.count() // MAX_PIVOTS))
    chosen = distinct.filter(F.pmod(F.xxhash64("vector"), F.lit(every)) == 0).select("label", "vector").toPandas()
    pivots = {kind: unit_vectors(group) for kind, group in chosen.vector.groupby([chosen.label, chosen.vector.map(len)])}
    cells = _cells(distinct, distinct.sparkSession.sparkContext.broadcast(pivots), sqrt(2 - 2 * least_cosine))
    joined = stored(_shards(cells, shard_rows).groupBy("shard").applyInPandas(
        _join_shard(least_cosine), "node long, links long, linked long"), "vector-links")

    counts = joined.groupBy("node").agg(F.sum("links").alias("links"))
    members = components(joined.filter("linked < node").select("node", "linked"))
    nodes = distinct.join(counts, "node", "left").join(members, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = nodes.groupBy("component").agg(F.min("least_id").alias("component_id"))
    groups = nodes.join(least, "component").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id")
    return rows.join(groups, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
