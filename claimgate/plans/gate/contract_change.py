"""Assess the impact of proposed contract changes on messages already in the topic."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimgate.contracts.compatibility import find_conflicts, is_record_schema
from claimgate.contracts.schema import Contract
from claimgate.functions.columns import any_of
from claimgate.operators import gate
from claimgate.sources.extract import Extract
from claimgate.storage import collect_settings, empty_frame

_RESULT_SCHEMA = (
    "proposal_id bigint, verdict string, messages bigint, unreadable bigint"
)


def assess_proposals(
    proposals: DataFrame, versions: Sequence[Contract], messages: DataFrame
) -> DataFrame:
    """Check each proposal's compatibility with the latest version and count the decodable messages it couldn't read.

    Each message is checked using its writer schema and values, so removing a status affects only messages that use it.
    Proposals are configuration, collected to the driver and turned into predicates, so one pass over the topic
    evaluates them all.
    """
    spark = messages.sparkSession

    def is_unreadable_by(schema_text: str) -> Column:
        return any_of(
            gate.decoded_record(version).isNotNull()
            & conflict.affects(gate.decoded_record(version))
            for version in versions
            for conflict in find_conflicts(schema_text, version)
        )

    assessments = []
    for proposal_id, proposed_schema in collect_settings(
        proposals.select("proposal_id", "schema_text"), "proposals"
    ):
        if is_record_schema(spark, proposed_schema):
            verdict = (
                "incompatible"
                if find_conflicts(proposed_schema, versions[-1])
                else "compatible"
            )
            unreadable_count = F.count_if(is_unreadable_by(proposed_schema))
        else:
            verdict, unreadable_count = "invalid", F.lit(None)
        assessment = F.struct(
            F.lit(proposal_id), F.lit(verdict), F.count("*"), unreadable_count
        )
        assessments.append(assessment.cast(f"struct<{_RESULT_SCHEMA}>"))
    if not assessments:
        return empty_frame(spark, StructType.fromDDL(_RESULT_SCHEMA))
    decodable_messages = gate.with_decoded_records(messages, versions).filter(
        any_of(gate.decoded_record(version).isNotNull() for version in versions)
    )
    return decodable_messages.agg(F.array(*assessments).alias("rows")).select(
        F.inline("rows")
    )


def contract_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each proposed contract is backward compatible and how many retained messages it couldn't read."""
    extract = Extract(spark, data_dir)
    return assess_proposals(
        extract.proposals, extract.registry.versions(), extract.messages_to_decode
    )
