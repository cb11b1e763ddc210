"""Live tables that monitor the data quality of validated records, which have an `errors` column."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimgate.contracts.claims import KAFKA_POSITION_COLUMNS
from claimgate.functions.columns import has_text, total
from claimgate.functions.times import floor_div, to_micros, micros_between
from claimgate.operators.gate import ENVELOPE_ERROR_CODES
from claimgate.operators.validation import is_rejected
from claimgate.storage import Location
from claimgate.streaming.live_table import LiveTable


class RejectionAlerts(LiveTable):
    """The rejection rate over sliding windows of arrival time, with an alert when it exceeds a threshold.

    There is no watermark, so no message is dropped as late. The state is one small row per window.
    """

    COLUMNS = """window_start timestamp, messages bigint, rejected bigint, envelope_rejected bigint,
        rejected_share double, alert boolean"""
    KEYS = ("window_start",)

    def __init__(
        self,
        location: Location,
        min_messages: int = 20,
        max_share: float = 0.1,
        length: str = "1 hour",
        slide: str = "15 minutes",
    ):
        super().__init__(location)
        self.min_messages = min_messages
        self.max_share = max_share
        self.length, self.slide = length, slide

    def changes(self, validated_df: DataFrame) -> DataFrame:
        counts_df = validated_df.groupBy(
            F.window("kafka_ts", self.length, self.slide)
        ).agg(
            F.count("*").alias("messages"),
            F.count_if(is_rejected()).alias("rejected"),
            F.count_if(F.col("errors").isin(*ENVELOPE_ERROR_CODES)).alias(
                "envelope_rejected"
            ),
        )
        rate = F.col("rejected") / F.col("messages")
        alert = (F.col("messages") >= self.min_messages) & (rate > self.max_share)
        return counts_df.withColumns(
            {
                "window_start": F.col("window.start"),
                "rejected_share": rate,
                "alert": alert,
            }
        )


class ProviderSessions(LiveTable):
    """Upload sessions per provider. A session ends after a period of inactivity longer than `gap`.

    Spark's `session_window` either drops late records or rewrites every session in each batch, and it merges a
    provider's records in one task. Instead, records are pre-aggregated into time slots of length `gap`, so a slot
    never spans two sessions. A late record updates only its own slot, and slots are merged into sessions on read.
    """

    COLUMNS = """provider_id string, slot bigint, first_at timestamp, last_at timestamp, records bigint,
        rejected bigint, accepted_amount double"""
    KEYS = ("provider_id", "slot")

    def __init__(self, location: Location, gap: timedelta = timedelta(minutes=30)):
        super().__init__(location)
        self.gap = gap

    def changes(self, validated_df: DataFrame) -> DataFrame:
        with_provider_df = validated_df.filter(has_text("provider_id"))
        records = with_provider_df.select(
            *KAFKA_POSITION_COLUMNS, "provider_id", "kafka_ts", "errors", "claim_amount"
        )
        slot = floor_div(F.unix_micros("kafka_ts"), to_micros(self.gap))
        by_slot = records.dropDuplicates(list(KAFKA_POSITION_COLUMNS)).groupBy(
            "provider_id", slot.alias("slot")
        )
        return by_slot.agg(
            F.min("kafka_ts").alias("first_at"),
            F.max("kafka_ts").alias("last_at"),
            F.count("*").alias("records"),
            F.count_if(is_rejected()).alias("rejected"),
            total(F.when(~is_rejected(), F.col("claim_amount"))).alias(
                "accepted_amount"
            ),
        )

    def read(self) -> DataFrame:
        window = Window.partitionBy("provider_id").orderBy("slot")
        return (
            self.sink.read()
            .withColumn(
                "after_pause",
                micros_between(F.lag("last_at").over(window), "first_at")
                > to_micros(self.gap),
            )
            .withColumn("session", F.count_if("after_pause").over(window))
            .groupBy("provider_id", "session")
            .agg(
                F.min("first_at").alias("session_start"),
                F.max("last_at").alias("session_end"),
                *(
                    F.sum(name).alias(name)
                    for name in ("records", "rejected", "accepted_amount")
                ),
            )
            .drop("session")
        )
