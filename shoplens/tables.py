"""Reading the shop's tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shoplens import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored under ``base_dir`` as Parquet, with its declared schema.

    A file whose column types disagree with the schema fails when it is scanned.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))


def read_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table_strict(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Like :func:`read_table`, but first checks the stored column names and types.

    Raises ``ValueError`` when the files hold other columns or types than the
    declared schema, instead of letting a reader widen or coerce them.
    """
    schema = schemas.TABLES[name]
    path = table_path(base_dir, name)
    stored = spark.read.parquet(path).schema
    want = [(f.name, f.dataType.simpleString()) for f in schema.fields]
    have = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    if want != have:
        raise ValueError(f"{path}: stored schema {have} differs from declared {want}")
    return spark.read.schema(schema).parquet(path)


def read_output(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a table a job wrote, with its schema; an empty or absent output reads as no rows."""
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    if not hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def with_fields(schema: T.StructType, *fields: tuple[str, T.DataType]) -> T.StructType:
    """``schema`` with extra columns appended (for partition columns a job adds)."""
    return T.StructType(schema.fields + [T.StructField(name, dtype) for name, dtype in fields])
