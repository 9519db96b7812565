"""Tables derived from source files: built once, then read until those files change."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shoplens.session import work_path

_BUILT: dict[tuple[str, str, str, str], Any] = {}


def files_version(spark: SparkSession, path: str) -> str:
    """A value that changes with the names, sizes or times of the files at ``path``; no content is read."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    row = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first()
    return f"{row[0]}:{row[1]}"


def built_once(spark: SparkSession, label: str, path: str, build: Callable[[str], Any]) -> Any:
    """What ``build(folder)`` returned for the files now at ``path``.

    The first call of a session runs ``build`` with a fresh shared folder to store
    its tables in; later calls reuse them, until the files at ``path`` change.
    """
    key = (spark.sparkContext.applicationId, label, path, files_version(spark, path))
    if key not in _BUILT:
        _BUILT[key] = build(work_path(spark, label))
    return _BUILT[key]
