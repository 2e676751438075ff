"""Stream raw extent lines into the stored ice table.

Files land whole, as Parquet files of line rows, in ``landing_path``. Every
micro-batch is parsed with the batch parser (each file carries its own
header, so a file parses alone) and appends two parts:

* ``winners``: its clean rows, of which one per (year, month, region) wins
  when parts are merged;
* ``baseline``: per region and month, the sum and count of its base-year
  extents.

Sums, counts and winners merge in any order. The stored table is worked out
from them when it is read: anomalies against the baseline of everything
consumed, upserted into the initial table. So it equals a batch load of all
consumed lines, and no batch rewrites what earlier ones stored. A batch counts
once both are written.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from indexkit.operators.upsert import latest_per_key
from indexkit.plans.common import BASE_YEARS
from indexkit.plans.ingest import ICE_KEY, WINNER_ORDER, upsert_ice
from indexkit.sources import ice_lines as il
from indexkit.sources.tables import ICE_LINES, deal_out
from indexkit.streaming.parts import Parts

WINNER_COLS = [*ICE_KEY, "file_modified", "file_name", "line_no", "extent_mkm2"]


def merge_baselines(parts: DataFrame) -> DataFrame:
    return parts.groupBy("region", "month").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))


def merge_winners(parts: DataFrame) -> DataFrame:
    # few keys repeat within a part, so rows are dealt out by key before they are sorted
    return latest_per_key(deal_out(parts.repartition(*ICE_KEY), parts.count(), *ICE_KEY), ICE_KEY, WINNER_ORDER, ["extent_mkm2"]).select(*WINNER_COLS)


class IceStreamState:
    """What one ice stream has consumed, under ``state_path``."""

    def __init__(self, spark: SparkSession, state_path: str, initial_target: DataFrame, now: datetime):
        base = state_path.rstrip("/")
        self.baseline = Parts(spark, f"{base}/baseline", merge_baselines)
        self.winners = Parts(spark, f"{base}/winners", merge_winners)
        self.initial_target, self.now = initial_target, now

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        clean = il.clean_rows(il.classify_lines(batch.select(*ICE_LINES.columns), batch.count())).withColumnRenamed("extent", "extent_mkm2")
        stored = self.winners.append(clean.select(*WINNER_COLS), batch_id)
        sums = stored.where(F.col("year").between(*BASE_YEARS)).select("region", "month", F.col("extent_mkm2").alias("total"), F.lit(1).cast("long").alias("n"))
        self.baseline.append(merge_baselines(sums), batch_id)

    def last(self) -> int:
        """The newest batch of which both parts are written, or -1."""
        return min(self.winners.last(), self.baseline.last())

    def compact(self) -> None:
        """Merge the parts so far; call it when reading has become slow."""
        until = self.last()
        self.baseline.compact(until)
        self.winners.compact(until)

    def current_table(self) -> DataFrame:
        """The stored ice table after the last complete batch."""
        until = self.last()
        winners = self.winners.read(until)
        if winners is None:
            return self.initial_target
        mean = F.try_divide(F.col("total"), F.col("n"))
        scored = winners.join(self.baseline.read(until), ["region", "month"], "left").withColumn("anomaly_mkm2", F.col("extent_mkm2") - mean)
        return upsert_ice(self.initial_target, scored, self.now, self.winners.stored(until).count() + self.initial_target.count())


def start_ice_stream(
    spark: SparkSession,
    landing_path: str,
    state_path: str,
    checkpoint_path: str,
    initial_target: DataFrame,
    now: datetime,
    *,
    files_per_batch: int = 1,
) -> tuple[StreamingQuery, IceStreamState]:
    """Start the stream; files are taken oldest first by modification time.

    Returns the running query and its state, whose ``current_table()`` is
    the stored ice table after the last committed batch.
    """
    state = IceStreamState(spark, state_path, initial_target, now)
    lines = (
        spark.readStream.schema(ICE_LINES.schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(landing_path)
    )
    q = (
        lines.writeStream.foreachBatch(lambda df, bid: state.apply(df, bid))
        .option("checkpointLocation", checkpoint_path)
        .start()
    )
    return q, state
