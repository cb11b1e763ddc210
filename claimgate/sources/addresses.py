"""Open a registry, topic, table or dead-letter sink by address. Addresses without a known prefix are folder paths."""

from __future__ import annotations

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import SparkSession

from claimgate.contracts.claims import DEAD_LETTER_TOPIC, TOPIC
from claimgate.sources.catalog_table import CatalogClaimsTable, IcebergClaimsTable
from claimgate.sources.claims_table import ClaimsTable
from claimgate.sources.dead_letters import (
    DeadLetters,
    FileDeadLetterSink,
    TopicDeadLetterSink,
)
from claimgate.sources.parquet_table import ParquetClaimsTable
from claimgate.sources.registry import Registry, ServiceRegistry, TableRegistry
from claimgate.sources.topics import FileTopic, KafkaTopic, Topic

_CATALOGS = {"catalog": CatalogClaimsTable, "iceberg": IcebergClaimsTable}


def open_registry(spark: SparkSession, address: str) -> Registry:
    """Open a schema registry from an `http://` or `https://` service URL, or a folder path."""
    is_service = urlsplit(address).scheme in ("http", "https")
    return (
        ServiceRegistry(spark, address) if is_service else TableRegistry(spark, address)
    )


def open_topic(spark: SparkSession, address: str, default_name: str = TOPIC) -> Topic:
    """Open a topic from `kafka://SERVERS/NAME?OPTION=VALUE&...` (any Spark Kafka options), or a folder path."""
    parts = urlsplit(address)
    if parts.scheme == "kafka":
        return KafkaTopic(
            spark,
            parts.netloc,
            parts.path.strip("/") or default_name,
            dict(parse_qsl(parts.query)),
        )
    return FileTopic(spark, address, default_name)


def open_dead_letters(spark: SparkSession, address: str) -> DeadLetters:
    """Open a dead-letter sink from a Kafka address (see `open_topic`) or a folder path."""
    if urlsplit(address).scheme == "kafka":
        return TopicDeadLetterSink(open_topic(spark, address, DEAD_LETTER_TOPIC))
    return FileDeadLetterSink(spark, address)


def open_table(spark: SparkSession, address: str) -> ClaimsTable:
    """Open a claims table from `catalog:NAME`, `iceberg:NAME` or a folder path."""
    scheme, _, name = address.partition(":")
    return (
        _CATALOGS[scheme](spark, name)
        if name and scheme in _CATALOGS
        else ParquetClaimsTable(spark, address)
    )
