"""Hourly fetch monitoring to detect service outages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    timestamp_micros,
    unix_micros,
)

from tillbook.functions.times import MICROS_PER_HOUR, floor_div
from tillbook.operators.sales import sum_columns
from tillbook.sinks.tables import TableSpec
from tillbook.sources.responses import BAD_OUTCOMES, classify_responses
from tillbook.streaming.job import StreamJob

SEEN_RESPONSES = TableSpec(
    "seen_responses",
    "fetch_seq bigint, endpoint string, hour timestamp, outcome string",
    key=("fetch_seq",),
)
FETCH_HOURS = TableSpec(
    "fetch_hours",
    "endpoint string, hour timestamp, response_count bigint, bad_responses bigint, is_alert boolean",
    key=("endpoint", "hour"),
)


class FetchAlertStream(StreamJob):
    """Counts responses per endpoint and hour, and sets ``is_alert`` while more than half are failed or unreadable.

    Each response is counted once, in the hour it was fetched, even if it arrives late or is duplicated.
    """

    name = "fetch_alert_stream"
    tables = ("saved_responses",)
    revised_tables = (FETCH_HOURS,)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        load_id = self.load_id(batch_id)
        hourly_table = self.warehouse.revised(FETCH_HOURS)
        hour = timestamp_micros(
            floor_div(unix_micros("fetched_at"), MICROS_PER_HOUR) * MICROS_PER_HOUR
        )
        seen_table = self.warehouse.insert_only(SEEN_RESPONSES).narrowed_to(
            batch.select("fetch_seq")
        )
        seen_table.load(
            classify_responses(batch).distinct().withColumn("hour", hour), load_id
        )

        is_bad = col("outcome").isin(*BAD_OUTCOMES)
        aggregates = count("*").alias("response_count"), count_if(is_bad).alias(
            "bad_responses"
        )
        batch_counts = (
            seen_table.written_by(load_id).groupBy(hourly_table.key).agg(*aggregates)
        )
        previous_counts = (
            hourly_table.read(before=batch_id)
            .join(batch_counts, hourly_table.key, "left_semi")
            .drop("is_alert")
        )
        totals = (
            batch_counts.unionByName(previous_counts)
            .groupBy(hourly_table.key)
            .agg(*sum_columns("response_count", "bad_responses"))
        )
        hourly_table.merge(
            totals.withColumn("is_alert", expr("2 * bad_responses > response_count")),
            revision=batch_id,
        )

    def result(self) -> DataFrame:
        return self.warehouse.revised(FETCH_HOURS).read()
