"""Stream cargo reports into the stored shipping table.

Each micro-batch appends its winning report per (year, cargo_type, route), the
greatest by (reported_at, report_id). The stored table is worked out when it is
read: the winners of all batches are merged and upserted into the initial table.
A late report loses to a winner with a later time, and a re-sent report changes
nothing, so the table equals a batch upsert of all reports.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from indexkit.plans.shipping import latest_reports, upsert_shipping
from indexkit.sources.tables import SHIPPING_REPORTS
from indexkit.streaming.parts import Parts


class ShippingStreamTable:
    """The shipping table that a stream keeps current under ``table_path``."""

    def __init__(self, spark: SparkSession, table_path: str, initial_target: DataFrame, now: datetime):
        self.winners = Parts(spark, table_path, latest_reports)
        self.initial_target, self.now = initial_target, now

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        self.winners.append(latest_reports(batch), batch_id)

    def compact(self) -> None:
        """Merge the parts so far; call it when reading has become slow."""
        self.winners.compact()

    def current_table(self) -> DataFrame:
        winners = self.winners.read()
        return self.initial_target if winners is None else upsert_shipping(self.initial_target, winners, self.now)


def start_shipping_stream(
    spark: SparkSession,
    landing_path: str,
    table_path: str,
    checkpoint_path: str,
    initial_target: DataFrame,
    now: datetime,
    *,
    files_per_batch: int = 1,
) -> tuple[StreamingQuery, ShippingStreamTable]:
    """Start the stream over report files landing in ``landing_path``."""
    table = ShippingStreamTable(spark, table_path, initial_target, now)
    reports = (
        spark.readStream.schema(SHIPPING_REPORTS.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
    )
    q = (
        reports.writeStream.foreachBatch(lambda df, bid: table.apply(df, bid))
        .option("checkpointLocation", checkpoint_path)
        .start()
    )
    return q, table
