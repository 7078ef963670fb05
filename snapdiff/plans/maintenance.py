"""Upkeep of the history table: exporting a snapshot, re-laying out, removing replays."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.functions.frames import BROADCAST_ROWS, broadcast_if_small
from snapdiff.operators.inventory import history_dedup
from snapdiff.plans.refresh import load, refresh_derived
from snapdiff.schema import (
    CUTOFF,
    ENTRY_COLUMNS,
    ENTRY_SCHEMA,
    HISTORY_COLUMNS,
    HISTORY_TABLE,
    IMAGE_DAY,
    IMAGE_HASH,
    IMAGE_TAG,
)
from snapdiff.sources.history_table import remove_snapshot, write_history
from snapdiff.sources.tables import read_history
from snapdiff.sources.versions import remove_outdated


def export_snapshot(history: DataFrame, image_hash, target_root: str) -> str:
    """Write one loaded snapshot, without lineage columns, to ``<target_root>/<image_hash>/``.

    ``image_hash`` is a string; every history row with that hash is written, whatever its tag,
    duplicates kept. Returns the folder written.
    """
    path = f"{target_root.rstrip('/')}/{image_hash}"
    history.where(F.col(IMAGE_HASH) == image_hash).select(*ENTRY_COLUMNS).write.mode(
        "overwrite"
    ).parquet(path)
    return path


def read_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """An exported snapshot, as its twelve entry columns."""
    return spark.read.schema(ENTRY_SCHEMA).parquet(path).select(*ENTRY_COLUMNS)


def rewrite_history_partitioned(history: DataFrame, path: str) -> DataFrame:
    """Rewrite ``history`` at ``path`` laid out by snapshot day and tag; return it read back.

    Every row is kept, duplicates included. Rewriting one snapshot again replaces its partition
    instead of duplicating it.
    """
    write_history(history.select(*HISTORY_COLUMNS), path, cluster=True)
    return read_history(history.sparkSession, path).select(*HISTORY_COLUMNS)


def dedup_history(spark: SparkSession, path: str) -> DataFrame:
    """Replace the history at ``path`` with its distinct rows; return it read back.

    Equal rows have equal hashes. So only rows that share their hash with another row of their snapshot are compared
    as a whole, and the others stay out of the shuffle. Only snapshots with such rows are rewritten. Spark replaces
    their partitions once all rows are read and written anew. A failure midway leaves every partition either old or
    new, both of which a re-run turns into the deduplicated table.
    """
    history = read_history(spark, path)
    if IMAGE_DAY in history.columns:
        keys = [IMAGE_DAY, IMAGE_TAG, IMAGE_HASH]
        hashed = history.withColumn("_row", F.xxhash64(*HISTORY_COLUMNS))
        sizes = hashed.groupBy(*keys, "_row").agg(F.count(F.lit(1)).alias("_n"))
        shared = sizes.where(F.col("_n") > 1).select(*keys, "_row").checkpoint()
        copies = shared.count()
        if copies:
            rows = hashed.join(broadcast_if_small(shared.select(*keys).distinct()), keys, "left_semi")
            if copies <= BROADCAST_ROWS:
                hashes = F.broadcast(shared.select("_row").distinct())
                alone = rows.join(hashes, "_row", "left_anti").select(*HISTORY_COLUMNS)
                content = alone.unionByName(_distinct(rows.join(hashes, "_row", "left_semi")))
            else:
                content = _distinct(rows)
            write_history(content, path)
    return read_history(spark, path).select(*HISTORY_COLUMNS)


def _distinct(rows: DataFrame) -> DataFrame:
    """Distinct history rows, gathered by snapshot so that few tasks write to each; large snapshots are split."""
    return history_dedup(rows).hint("rebalance", IMAGE_TAG, IMAGE_HASH)


def retract_snapshot(
    spark: SparkSession, path: str, created: datetime, target: str, since: str | None = CUTOFF
) -> DataFrame:
    """Take a broken snapshot out of the history at ``path`` and rebuild the derived tables in ``target``.

    All rows of the instant ``created`` go, whatever their tag. Returns the derived tables' sizes. After a
    failure, run it again: what is gone stays gone, and the tables are rebuilt from the rest.
    """
    remove_snapshot(spark, path, created)
    return refresh_derived(read_history(spark, path), target, since)


def clean_up(spark: SparkSession, tables: dict[str, str]) -> DataFrame:
    """Delete outdated versions of stored tables; report table_name, row_count and bytes_freed.

    ``tables`` maps names to folders. Only data that this process has written is deleted, and none of a run still in
    progress; :func:`snapdiff.sources.versions.outdated_folders` lists what others have left. The tables keep their
    rows. A history has no versions, since a load replaces whole snapshots in place.
    """
    report = []
    for name, path in tables.items():
        freed = remove_outdated(spark, path)
        if name == HISTORY_TABLE:
            rows = read_history(spark, path)
        else:
            rows = load(spark, path.rpartition("/")[0], name)
        report.append((name, rows.count(), freed))
    return spark.createDataFrame(report, "table_name STRING, row_count BIGINT, bytes_freed BIGINT")
