"""Detect ids that differ only in case or surrounding whitespace.

Ids are matched exactly, so these variants appear as separate members or providers in every report.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimgate.operators.joins import lookup_join
from claimgate.plans.claims.events import clean_events
from claimgate.scratch import materialize
from claimgate.sources.extract import Extract

FIELDS = ("claim_id", "member_id", "provider_id")


def find_spelling_variants(stored_events: DataFrame) -> DataFrame:
    """Return ids that differ from their canonical `usual_spelling` only in ASCII case or surrounding whitespace.

    The canonical spelling is the one with the most events, with ties broken by ascending code point order. The result
    can also be used as a lookup table from variant to canonical spelling.
    """
    ids = clean_events(stored_events, *FIELDS).unpivot(
        [], list(FIELDS), "field_name", "spelling"
    )
    normalized_id = F.translate(
        F.btrim("spelling", F.lit(" \t\r\n")), ascii_lowercase, ascii_uppercase
    )
    spellings = materialize(
        ids.groupBy("field_name", "spelling").agg(
            F.count("*").alias("events"), normalized_id.alias("id")
        )
    )
    canonical = F.min(F.struct(-F.col("events"), "spelling", "events"))
    ambiguous_ids = (
        spellings.groupBy("field_name", "id")
        .agg(
            F.count("*").alias("ways"),
            *(
                canonical[name].alias(f"usual_{name}")
                for name in ("spelling", "events")
            ),
        )
        .filter("ways > 1")
    )
    variants = lookup_join(
        spellings, ambiguous_ids, ["field_name", "id"], ["spelling"]
    ).filter("spelling != usual_spelling")
    return variants.select(
        "field_name", "spelling", "events", "usual_spelling", "usual_events"
    )


def id_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map spelling variants of claim, member and provider ids to their most common spelling."""
    return find_spelling_variants(Extract(spark, data_dir).stored)
