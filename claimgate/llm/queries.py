"""Queries that run the operators with production settings on a directory containing `documents` and `labels`."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.llm import token_files
from claimgate.llm.corpus import read_documents, read_table
from claimgate.llm.fixity import MerkleTree, audit
from claimgate.llm.mixing import MixtureConfig, plan_mix
from claimgate.llm.near_duplicates import find_duplicate_clusters
from claimgate.llm.packing import pack_documents
from claimgate.llm.quality_model import ACCEPT_FROM, QualityModel
from claimgate.llm.quality_rules import assess_quality
from claimgate.llm.simhash import compute_fingerprints
from claimgate.llm.substrings import remove_duplicate_substrings
from claimgate.llm.token_counts import length_histogram, length_profile
from claimgate.llm.tokens import Vocabulary
from claimgate.scratch import scratch
from claimgate.session import run_in_parallel

MIXTURE = MixtureConfig(weights=(5, 2, 1), volume=1.5, max_copies=2)


def is_held_out() -> Column:
    """Flag a deterministic third of the documents as the holdout set for evaluating the classifier."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on the labels in `data_dir`, excluding the holdout set."""
    return QualityModel.fit(
        docs, read_table(docs.sparkSession, data_dir, "labels").filter(~is_held_out())
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality, its predicted label and its holdout flag."""
    docs = read_documents(spark, data_dir)
    score = fit_quality_model(docs, data_dir).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= ACCEPT_FROM).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and its language and source outlier bounds."""
    return assess_quality(read_documents(spark, data_dir))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster."""
    return find_duplicate_clusters(read_documents(spark, data_dir))


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages that appear in earlier documents, and report what was removed from each text."""
    return remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint."""
    return compute_fingerprints(read_documents(spark, data_dir))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document under `MIXTURE`."""
    return plan_mix(read_documents(spark, data_dir), MIXTURE)


def token_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count for each observed token length, and what a context limit of that length would retain."""
    return length_profile(
        length_histogram(read_documents(spark, data_dir), Vocabulary(spark))
    )


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed sequences, with a checksum of its token ids."""
    chunks = pack_documents(read_documents(spark, data_dir), Vocabulary(spark))
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset"
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store in scratch space, then read back each document's position and checksum."""
    store_path = scratch(spark, "tokens").path
    token_files.write_tokens(
        read_documents(spark, data_dir), Vocabulary(spark), store_path
    )
    stored_docs = token_files.read_documents(spark, store_path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def replica_audit(spark: SparkSession, archive: str, replica: str) -> DataFrame:
    """Return the records that differ between a WARC archive and its replica."""
    build_tasks = [
        partial(MerkleTree.build, spark, directory, scratch(spark, "tree"))
        for directory in (archive, replica)
    ]
    return audit(*run_in_parallel(spark, *build_tasks))
