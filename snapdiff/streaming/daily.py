"""The daily change feed, maintained as history rows stream in.

Each micro-batch is reduced to ``(day, id, copies)`` and stored as the batch's own partition of
a presence table, and its days as the batch's partition of a small table of observed days; then the feed is
recomputed on the days the batch reaches (its days and the observed day after each) from the
presence partitions of those days and their predecessors. Late rows for past days revise those
days and their successors. A batch's work grows with the batch and the days it reaches, not with
everything consumed before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.timeaxis import after, day_of
from snapdiff.plans.incremental import ensure_feed, refresh_feed_days
from snapdiff.plans.refresh import clustered_by_day, load
from snapdiff.schema import CUTOFF, DAILY_TABLE, HISTORY_SCHEMA, IMAGE_CREATED
from snapdiff.sources.tables import table_path
from snapdiff.streaming.runner import file_stream, run_available

PRESENCE_TABLE = "daily_presence"
DAYS_TABLE = "observed_days"
PRESENCE_SCHEMA = "day TIMESTAMP_NTZ, id STRING, copies BIGINT, batch BIGINT"


def stream_daily_changes(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    since: str | None = CUTOFF,
    files_per_batch: int = 1,
) -> DataFrame:
    """Consume the history files in ``source`` and keep ``<target>/daily_diff`` current.

    Returns the stored feed, read back.
    """
    presence_path = table_path(target, PRESENCE_TABLE)
    days_path = table_path(target, DAYS_TABLE)
    ensure_feed(spark, target)

    def apply(batch: DataFrame, batch_id: int) -> None:
        points = (
            after(batch, since)
            .groupBy(day_of(IMAGE_CREATED).alias("day"), "id")
            .agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("batch", F.lit(batch_id).cast("long"))
            .checkpoint()
        )
        (
            clustered_by_day(points).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("day", "batch")
            .parquet(presence_path)
        )
        # A batch writes only its own partition, so one cut off here loses nothing, and its replay adds nothing.
        (
            points.select("day", "batch").distinct().repartition(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch")
            .parquet(days_path)
        )
        observed = spark.read.schema("day TIMESTAMP_NTZ, batch BIGINT").parquet(days_path).select("day").distinct()
        presence = spark.read.schema(PRESENCE_SCHEMA).parquet(presence_path)
        refresh_feed_days(
            spark, presence, points.select("day"), target, weight="copies", observed_days=observed
        )

    # Chosen here, since a batch holds all columns of its stream, used or not.
    stream = file_stream(spark, source, HISTORY_SCHEMA, files_per_batch).select(IMAGE_CREATED, "id")
    run_available(stream, apply, checkpoint)
    return load(spark, target, DAILY_TABLE)
