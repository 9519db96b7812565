"""Intermediate tables in the folder that driver and executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shoplens.session import work_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet to shared storage and read it back.

    This cuts the lineage: whatever is derived from the result survives the
    loss of an executor without computing ``df`` again.
    """
    path = work_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
