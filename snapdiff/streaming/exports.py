"""Loading staged exports as they arrive.

The load plan is fixed against the history when the stream first starts, and kept beside its
checkpoint for later starts. Arriving rows of planned snapshots are kept there too, in buckets by snapshot. Each batch rebuilds the
history partitions of the snapshots it touches from all of their rows so far, for which it reads only their buckets. So a
snapshot may come in several files, and a replayed batch changes nothing. Rows of snapshots that are not planned are
ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdiff.functions.frames import broadcast_if_small
from snapdiff.operators.manifest import pending_images
from snapdiff.plans.sync import append_snapshots, check_export_columns
from snapdiff.schema import ENTRY_COLUMNS, HISTORY_COLUMNS
from snapdiff.sources.history_table import ensure_history_table
from snapdiff.sources.storage import has_partition_dirs, path_exists
from snapdiff.sources.tables import read_history
from snapdiff.streaming.runner import file_stream, run_available

# Arriving rows are kept in this many buckets by snapshot.
BUCKETS = 256
BUCKET = "snapshot_bucket"


def stream_sync_exports(
    spark: SparkSession,
    manifest: DataFrame,
    source: str,
    export_schema: StructType,
    history_path: str,
    checkpoint: str,
    daily: bool = True,
    files_per_batch: int = 1,
) -> DataFrame:
    """Append pending snapshots from export files arriving in ``source``; return the history."""
    ensure_history_table(spark, history_path)
    beside = checkpoint.rstrip("/")
    plan_path, parts_path = f"{beside}-plan", f"{beside}-parts"
    if not path_exists(spark, f"{plan_path}/_SUCCESS"):
        planned = pending_images(manifest, read_history(spark, history_path), daily=daily)
        planned.write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    stream = file_stream(spark, source, export_schema, files_per_batch)
    check_export_columns(stream)
    stream = stream.select("image_hash", *ENTRY_COLUMNS)
    wanted = broadcast_if_small(plan.select("image_hash").distinct())
    bucket = F.pmod(F.xxhash64("image_hash"), F.lit(BUCKETS)).cast("int")
    kept = StructType([*stream.schema.fields]).add(BUCKET, "integer").add("batch", "long")

    def apply(batch: DataFrame, batch_id: int) -> None:
        path = f"{parts_path}/batch={batch_id}"
        planned = batch.join(wanted, "image_hash", "left_semi")
        planned.withColumn(BUCKET, bucket).write.mode("overwrite").partitionBy(BUCKET).parquet(path)
        if not has_partition_dirs(spark, path, BUCKET):
            return
        arrived = spark.read.schema(kept).parquet(parts_path)
        mine = broadcast_if_small(arrived.where(F.col("batch") == batch_id).select(BUCKET, "image_hash").distinct())
        buckets = [r[0] for r in mine.select(BUCKET).distinct().collect()]
        of_buckets = arrived.where(F.col(BUCKET).isin(buckets))
        append_snapshots(of_buckets.join(mine, [BUCKET, "image_hash"], "left_semi"), plan, history_path)

    run_available(stream, apply, checkpoint)
    return read_history(spark, history_path).select(*HISTORY_COLUMNS)
