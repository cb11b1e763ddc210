"""Corpus table readers and document expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.operators.joins import narrow_to
from claimgate.session import repartition_small_scan

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

DOCUMENT_KEY = ["rank", "text_hash"]
"""Composite key that identifies a document even if its id is null or duplicated."""

_MAX_RANK = 2**63 - 1
_DOCUMENTS_PER_TASK = 500
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 1 << 20


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_documents(read_table(spark, data_dir, "documents"))


def prepare_documents(docs: DataFrame) -> DataFrame:
    """Prepare a document scan and its session for text processing.

    A scan of one or two row groups is repartitioned across the cores. The Arrow batch size is lowered unless the
    session already sets it: Spark's default suits short rows, and a Python worker holds several batches at a time.
    """
    conf = docs.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return repartition_small_scan(docs, ["doc_id"], rows_per_task=_DOCUMENTS_PER_TASK)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def words(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0)


def rank() -> Column:
    """Return a non-null sort key that orders documents by `doc_id`, with nulls last."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_MAX_RANK))


def document_key_columns() -> list[Column]:
    """Return the expressions for the `DOCUMENT_KEY` columns."""
    return [
        rank().alias("rank"),
        F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"),
    ]


def nest_row(docs: DataFrame, *temp_cols: Column) -> DataFrame:
    """Nest all columns in a `row` struct so that `temp_cols` can be added without name collisions."""
    return docs.select(F.struct("*").alias("row"), *temp_cols)


def unnest_row(nested_df: DataFrame, **result_cols: Column) -> DataFrame:
    """Restore the columns nested by `nest_row`, in order. `result_cols` overwrite them by name or are appended."""
    names = nested_df.schema["row"].dataType.names
    restored_cols = [
        result_cols.pop(name.lower(), F.col("row")[name]).alias(name) for name in names
    ]
    return nested_df.select(
        *restored_cols, *(value.alias(name) for name, value in result_cols.items())
    )


def with_texts(df: DataFrame, docs: DataFrame, row_count: int) -> DataFrame:
    """Join `text` onto `row_count` materialized rows by `DOCUMENT_KEY`. Duplicate documents yield duplicate rows."""
    texts = docs.select(*document_key_columns(), "text")
    return (
        narrow_to(texts, df, DOCUMENT_KEY, row_count)
        .join(df, DOCUMENT_KEY)
        .withColumn("text", sanitize_text())
    )
