"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT

`DATA_DIR` contains `documents.parquet` and `labels.parquet`. Each stage is written as Parquet to the shared scratch
directory and read back by the next, so losing an executor recomputes at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.llm.corpus import (
    WORD_PATTERN,
    nest_row,
    prepare_documents,
    read_table,
    unnest_row,
)
from claimgate.llm.mixing import mix
from claimgate.llm.near_duplicates import drop_near_duplicates
from claimgate.llm.packing import pack_documents
from claimgate.llm.queries import MIXTURE, fit_quality_model
from claimgate.llm.substrings import remove_duplicate_substrings
from claimgate.llm.tokens import Vocabulary
from claimgate.scratch import materialize, scratch, scratch_scope
from claimgate.session import build_session
from claimgate.storage import Location, save_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects. Null text counts as empty; without labels, all rows are kept."""
    docs = prepare_documents(docs)
    return fit_quality_model(docs, sf_dir).accepted(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(prepare_documents(docs))


def cut_repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove substrings that occur in earlier documents, update `n_chars`, and drop documents left with no words.

    Rows with nothing removed are unchanged, including those with null or empty text.
    """
    deduped_df = remove_duplicate_substrings(
        nest_row(prepare_documents(docs), "doc_id", "text")
    )
    is_modified = F.col("removed_words") > 0
    n_chars = F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars"))
    # Filter by exploding to zero or one row. A plain filter would be pushed down and evaluate the removal twice.
    row_filter = F.explode(
        F.when(~is_modified | F.col("text").rlike(WORD_PATTERN), F.array(F.lit(True)))
    )
    return unnest_row(
        deduped_df.select("*", row_filter), text=F.col("text"), n_chars=n_chars
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to twice to match the target source weights. Repeated rows keep their `doc_id`."""
    return mix(docs, MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates. Return each chunk with its token ids, sequence and offset."""
    return pack_documents(prepare_documents(docs), Vocabulary(spark))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each),
    ("substring_dedup", cut_repeated_text),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing to the new directory `output` or to scratch space."""
    target = Location(spark, output) if output else scratch(spark, "sequences")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_scope():
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return save_table(final_stage(spark, docs, sf_dir), target)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output")
    arguments = parser.parse_args()
    run(build_session("corpus_pipeline"), arguments.data_dir, arguments.output)
