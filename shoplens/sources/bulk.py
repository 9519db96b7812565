"""Bulk document loading from NDJSON insert commands.

Each line is one command ``{"insert": {"index": .., "id": .., "doc": {..}}}``
(an optional ``cluster`` names the target cluster).  Lines are parsed with a
declared schema in fail-fast mode, so one malformed line or one value of the
wrong type fails the whole load instead of loading a partial table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplens import schemas

DOC_FIELDS = [f for f in schemas.CATALOG_PRODUCTS.fields if f.name != "id"]

TEXT_FIELDS = [f.name for f in DOC_FIELDS if isinstance(f.dataType, T.StringType) and f.name != "tags"]


def _command_type(field: T.StructField) -> T.DataType:
    if isinstance(field.dataType, T.DecimalType):
        return T.DecimalType(38, 12)  # more places than stored, so that none is lost unnoticed
    if field.name == "created_at":
        return T.DecimalType(20, 6)
    return T.VariantType() if isinstance(field.dataType, T.StringType) else field.dataType


# In a command, timestamps are epoch seconds and tags a nested JSON object, or a string that holds other text.
# Text fields and tags keep their JSON type until it is checked: a string column would take any value as text.
COMMAND_SCHEMA = T.StructType([T.StructField("insert", T.StructType([
    T.StructField("index", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("cluster", T.StringType()),
    T.StructField("doc", T.StructType([T.StructField(f.name, _command_type(f)) for f in DOC_FIELDS])),
]))])

BATCH_DOCUMENTS = 2000


def _checked_text(name: str) -> Column:
    """The field as text; a JSON value that is neither a string nor null fails the job."""
    kind = F.schema_of_variant(F.col(name))
    wrong = F.raise_error(F.concat(F.lit(f"{name} must be text but is "), kind)).cast("string")
    return (F.when(F.col(name).isNull() | (kind == "VOID"), F.lit(None).cast("string"))
            .when(kind == "STRING", F.variant_get(F.col(name), "$", "string")).otherwise(wrong))


def _checked_tags() -> Column:
    """The tags as text; a JSON value that is neither an object nor a string nor null fails the job."""
    kind = F.schema_of_variant(F.col("tags"))
    return F.when(kind.startswith("OBJECT"), F.to_json("tags")).otherwise(_checked_text("tags"))


def _checked_decimal(field: T.StructField) -> Column:
    """The number with its declared places; one with more of them fails the job."""
    declared = F.col(field.name).cast(field.dataType)
    wrong = F.raise_error(F.concat(F.lit(f"{field.name} has too many places: "), F.col(field.name))).cast(field.dataType)
    return F.when(F.col(field.name).isNull() | (declared == F.col(field.name)), declared).otherwise(wrong)


def read_bulk_commands(spark: SparkSession, path: str) -> DataFrame:
    """Documents of the insert commands under ``path``, in the catalogue's column types."""
    raw = (spark.read.schema(COMMAND_SCHEMA).option("mode", "FAILFAST")
           .option("columnNameOfCorruptRecord", "_corrupt").json(path))
    docs = raw.select(F.col("insert.id").alias("id"), "insert.doc.*", F.col("insert.index").alias("_index"))
    created = F.timestamp_micros((F.col("created_at") * F.lit(1_000_000)).cast("long"))
    decimals = {f.name: _checked_decimal(f) for f in DOC_FIELDS if isinstance(f.dataType, T.DecimalType)}
    return docs.withColumns({"created_at": created, "tags": _checked_tags()} | decimals
                            | {name: _checked_text(name) for name in TEXT_FIELDS})


def load_bulk(spark: SparkSession, path: str, out: str, batch_documents: int = BATCH_DOCUMENTS) -> DataFrame:
    """Load the commands under ``path`` into a table at ``out`` in files of at most ``batch_documents``.

    A command without an insert body or id fails the load like a malformed line.
    Returns the stored documents.
    """
    docs = read_bulk_commands(spark, path)
    bad = docs.where(F.col("id").isNull() | F.col("_index").isNull()).limit(1).count()
    if bad:
        raise ValueError(f"{path}: a command has no insert body, index or id")
    (docs.drop("_index").write.mode("overwrite").option("maxRecordsPerFile", batch_documents)
     .parquet(out))
    return spark.read.parquet(out).select(*schemas.DOCUMENT_COLUMNS)
