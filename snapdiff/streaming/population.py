"""Per-snapshot row and entry counts, maintained as history rows stream in.

Two streams read the same files, each only the columns it needs. One counts rows. The other passes on each entry of a
snapshot when it is first met, which Spark's state store remembers, and counts those. Both store what a micro-batch adds: a
row per snapshot in it, in the batch's own partition, so a replayed batch changes nothing. The counts of a snapshot are the
sums of these rows. So the work of a batch follows its size, however many came before.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from snapdiff.schema import HISTORY_SCHEMA, IMAGE_CREATED, IMAGE_HASH, IMAGE_TAG
from snapdiff.sources.storage import path_exists
from snapdiff.sources.tables import table_path
from snapdiff.streaming.runner import file_stream, run_available

ROWS_TABLE = "population_rows"
ENTRIES_TABLE = "population_entries"
DESCRIPTOR = [IMAGE_HASH, IMAGE_TAG, IMAGE_CREATED]
COUNTS = ["rows", "distinct_ids", "null_id_rows"]
ADDED_SCHEMA = StructType([HISTORY_SCHEMA[c] for c in DESCRIPTOR])
for _name in COUNTS:
    ADDED_SCHEMA.add(_name, LongType())

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Keeps state on disk. Spark's default holds all of it in the executors' memory.
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession):
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ON_DISK)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(STATE_STORE)
        else:
            spark.conf.set(STATE_STORE, before)


def _store_added(path: str, **counts):
    """A batch function that stores the ``counts`` of each snapshot in the batch."""
    columns = [counts.get(c, F.lit(0)).cast("long").alias(c) for c in COUNTS]

    def apply(batch: DataFrame, batch_id: int) -> None:
        counted = batch.groupBy(*DESCRIPTOR).agg(*columns)
        # Only the counts move to one task. With coalesce it would hold the hash tables of all of them at once.
        counted.repartition(1).write.mode("overwrite").parquet(f"{path}/batch={batch_id}")

    return apply


def stream_image_population(
    spark: SparkSession, source: str, target: str, checkpoint: str, files_per_batch: int = 1
) -> DataFrame:
    """Consume the history files in ``source``; keep per-snapshot counts in ``target`` and return them."""
    rows_path, entries_path = table_path(target, ROWS_TABLE), table_path(target, ENTRIES_TABLE)
    stream = file_stream(spark, source, HISTORY_SCHEMA, files_per_batch).select(*DESCRIPTOR, "id")
    unnamed = F.count_if(F.col("id").isNull())
    run_available(stream, _store_added(rows_path, rows=F.count(F.lit(1)), null_id_rows=unnamed), f"{checkpoint}/rows")
    with _state_on_disk(spark):
        first_met = stream.where(F.col("id").isNotNull()).dropDuplicates([*DESCRIPTOR, "id"])
        run_available(first_met, _store_added(entries_path, distinct_ids=F.count(F.lit(1))), f"{checkpoint}/entries")
    stored = [p for p in (rows_path, entries_path) if path_exists(spark, p)]
    added = spark.read.schema(ADDED_SCHEMA).option("recursiveFileLookup", True).parquet(*stored) if stored else spark.createDataFrame([], ADDED_SCHEMA)
    return added.groupBy(*DESCRIPTOR).agg(*(F.sum(c).alias(c) for c in COUNTS))
