"""Incremental loading of source snapshots into the history table.

A load plans with :func:`snapdiff.plans.load_plans.missing_images`, writes that plan down
(it must not be made anew from the history it is about to change), then appends every
planned snapshot from the staged exports in one Spark job. Exports are narrowed by name to the
entry columns and stamped with the snapshot's hash, resolved tag and creation time.

Restarting after a failure needs nothing special: the next run plans from what history holds and what the last plan
has left, and a snapshot cut off mid-write left no visible rows (see
:mod:`snapdiff.sources.history_table`).
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snapdiff.functions.frames import BROADCAST_ROWS, broadcast_if_small
from snapdiff.operators.manifest import PLAN_COLUMNS, export_sizes, pending_images
from snapdiff.plans.load_plans import close_plans, missing_images, open_plan
from snapdiff.schema import (
    DESCRIPTOR_SCHEMA,
    ENTRY_COLUMNS,
    ENTRY_SCHEMA,
    HISTORY_COLUMNS,
    IMAGE_DAY,
    IMAGE_HASH,
    IMAGE_TAG,
)
from snapdiff.sources.history_table import ensure_history_table, write_history
from snapdiff.sources.storage import path_exists
from snapdiff.sources.tables import read_history


LOG = logging.getLogger(__name__)
REPORT_SCHEMA = (
    "seq INT, image_hash STRING, image_tag STRING, created TIMESTAMP_NTZ, outcome STRING, rows_appended BIGINT"
)


def check_export_columns(exports: DataFrame) -> None:
    """Fail before writing anything if an entry column is missing from the exports."""
    missing = [c for c in ENTRY_COLUMNS if c not in exports.columns]
    if missing:
        raise ValueError(f"staged export lacks entry columns {missing}; nothing appended")


def stamped_rows(exports: DataFrame, plan: DataFrame, plan_rows: int | None = None) -> DataFrame:
    """History rows for the planned snapshots: entry columns plus lineage, by column name.

    ``plan`` has ``image_hash, image_tag, created``; it is bounded by the manifest and is
    broadcast once its size is known to be small (``plan_rows`` when the caller counted it),
    so the exports are filtered without a shuffle.
    """
    check_export_columns(exports)
    descriptors = plan.select("image_hash", "image_tag", "created")
    if plan_rows is None:
        wanted = broadcast_if_small(descriptors)
    else:
        wanted = F.broadcast(descriptors) if plan_rows <= BROADCAST_ROWS else descriptors
    return exports.join(wanted, "image_hash").select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENTRY_SCHEMA.fields],
        F.col("image_hash").alias(IMAGE_HASH),
        F.col("image_tag").alias(IMAGE_TAG),
        F.col("created").alias("sg_image_created"),
    )


def append_snapshots(
    exports: DataFrame, plan: DataFrame, history_path: str, plan_rows: int | None = None
) -> None:
    """Append the planned snapshots' staged rows to the history at ``history_path``."""
    write_history(stamped_rows(exports, plan, plan_rows), history_path)


def sync(
    spark: SparkSession,
    manifest: DataFrame,
    exports: DataFrame,
    history_path: str,
    cap: int | None = None,
    daily: bool = True,
    dry_run: bool = True,
) -> DataFrame:
    """Load whatever the history lacks; return the plan with each snapshot's staged rows.

    The plan has ``seq, image_hash, image_tag, created, export_rows``. A dry run (the default)
    writes and creates nothing, not even an absent history table. Otherwise the history table
    is created when absent and the planned snapshots are appended, oldest first, in one job.
    A snapshot with an empty export adds nothing and stays pending.
    """
    if dry_run:
        plan = _capped(missing_images(manifest, read_history(spark, history_path), history_path, daily), cap)
        return export_sizes(exports, plan).select(*PLAN_COLUMNS, "export_rows")
    return _load(spark, manifest, exports, history_path, cap, daily)[0]


def _capped(plan: DataFrame, cap: int | None) -> DataFrame:
    """The oldest ``cap`` snapshots of a plan; all of them if there is no cap (None or 0)."""
    if cap is not None and cap < 0:
        raise ValueError(f"cap must be None or at least 0, not {cap}")
    return plan.where(F.col("seq") <= cap) if cap else plan


def _plan(spark: SparkSession, manifest: DataFrame, exports: DataFrame, history_path: str, daily: bool) -> DataFrame:
    """Fix what has to be loaded, with each snapshot's staged rows, and write it down."""
    check_export_columns(exports)
    ensure_history_table(spark, history_path)
    missing = missing_images(manifest, read_history(spark, history_path), history_path, daily)
    plan = export_sizes(exports, missing).select(*PLAN_COLUMNS, "export_rows").checkpoint()
    staged = plan.where("export_rows > 0")
    if not staged.isEmpty():
        open_plan(staged, history_path)
    return plan


def _load(
    spark: SparkSession,
    manifest: DataFrame,
    exports: DataFrame,
    history_path: str,
    cap: int | None,
    daily: bool,
) -> tuple[DataFrame, int]:
    """Plan, append; return the plan (cut to its cap) and the number of rows appended."""
    whole = _plan(spark, manifest, exports, history_path, daily)
    plan = _capped(whole, cap)
    # One small aggregate over the materialised plan: its size for the broadcast check and the
    # rows it will append. A plan with nothing to append writes nothing.
    planned, rows = plan.agg(F.count(F.lit(1)), F.coalesce(F.sum("export_rows"), F.lit(0))).first()
    if rows > 0:
        append_snapshots(exports, plan, history_path, plan_rows=planned)
        if not cap or whole.where((F.col("seq") > cap) & (F.col("export_rows") > 0)).isEmpty():
            close_plans(spark, history_path)
    return plan, rows


def sync_until_done(
    spark: SparkSession,
    manifest: DataFrame,
    exports: DataFrame,
    history_path: str,
    cap: int | None = None,
    daily: bool = True,
) -> int:
    """Repeat capped loads until nothing is left to load; return the number of rounds run.

    The cap counts only snapshots with staged rows. One with an empty export stays pending forever and
    must not hold up those behind it. What to load is fixed before the first round, so that all rounds together append
    what one load without a cap would. The last round finds nothing left.
    """
    if cap is not None and cap < 0:
        raise ValueError(f"cap must be None or at least 0, not {cap}")
    plan = _plan(spark, manifest, exports, history_path, daily).where("export_rows > 0")
    # One row per source snapshot at most: one task numbers them.
    plan = plan.withColumn("seq", F.row_number().over(Window.orderBy("seq"))).checkpoint()
    planned = plan.count()
    size = cap or max(planned, 1)
    for done in range(0, planned, size):
        append_snapshots(exports, plan.where(F.col("seq").between(done + 1, done + size)), history_path, plan_rows=size)
    if planned:
        close_plans(spark, history_path)
    return -(-planned // size) + 1


def load_each(
    spark: SparkSession,
    manifest: DataFrame,
    read_export: Callable[[str], DataFrame],
    history_path: str,
    daily: bool = True,
) -> DataFrame:
    """Load pending snapshots one by one, so that a bad export doesn't hold up the others; report on each.

    ``read_export`` gives the staged rows of a snapshot by its hash, for example
    ``lambda h: spark.read.parquet(f"{source}/{h}")``. The report has ``seq, image_hash, image_tag, created,
    outcome, rows_appended``. The outcome is ``loaded``, ``empty`` (no staged rows), or ``failed`` (the export
    can't be read, or lacks an entry column); the log says why. A failed or empty snapshot leaves no rows
    and stays pending. Each snapshot is one Spark job, and the list of them is fixed beforehand.
    """
    ensure_history_table(spark, history_path)
    plan = pending_images(manifest, read_history(spark, history_path), None, daily).orderBy("seq").collect()
    report = []
    for image in plan:
        try:
            rows = _append_one(spark, read_export(image["image_hash"]), image, history_path)
            outcome = "loaded" if rows else "empty"
        except (PySparkException, Py4JJavaError, ValueError) as error:
            LOG.warning("snapshot %s not loaded: %s", image["image_hash"], error)
            rows, outcome = 0, "failed"
        report.append((image["seq"], image["image_hash"], image["image_tag"], image["created"], outcome, rows))
    return spark.createDataFrame(report, REPORT_SCHEMA)


def _append_one(spark: SparkSession, export: DataFrame, image, history_path: str) -> int:
    """Append one snapshot's rows; return how many the history then has of it."""
    descriptor = spark.createDataFrame(
        [(image["image_hash"], image["image_tag"], image["created"])], DESCRIPTOR_SCHEMA
    )
    append_snapshots(export.withColumn("image_hash", F.lit(image["image_hash"])), descriptor, history_path, plan_rows=1)
    stored = read_history(spark, history_path)
    if IMAGE_DAY not in stored.columns:
        return 0
    return stored.where(
        (F.col(IMAGE_DAY) == F.lit(image["created"].date()))
        & (F.col(IMAGE_TAG) == image["image_tag"])
        & (F.col(IMAGE_HASH) == image["image_hash"])
    ).count()


def append_snapshot(
    spark: SparkSession,
    exports: DataFrame,
    image_hash: str,
    image_tag: str,
    created: str,
    history_path: str,
) -> DataFrame:
    """Append one staged snapshot and return the rows the append added, read back."""
    plan = spark.createDataFrame(
        [(image_hash, image_tag, created)], "image_hash STRING, image_tag STRING, created STRING"
    ).select("image_hash", "image_tag", F.col("created").cast("timestamp_ntz").alias("created"))
    ensure_history_table(spark, history_path)
    append_snapshots(exports, plan, history_path)
    stored = read_history(spark, history_path)
    return stored.where(
        (F.col(IMAGE_HASH) == image_hash)
        & (F.col(IMAGE_TAG) == image_tag)
        & (F.col("sg_image_created") == F.lit(created).cast("timestamp_ntz"))
    ).select(*HISTORY_COLUMNS)


def exports_from_folders(spark: SparkSession, source: str, image_hashes: list[str]) -> DataFrame:
    """Staged exports laid out as one folder per snapshot, ``<source>/<image_hash>/``.

    Each folder's schema is read from its own files (extra columns are dropped, columns are
    matched by name), and a folder missing an entry column fails the whole call before anything
    is appended. Folders that do not exist stand for empty exports. The result has
    ``image_hash`` and the twelve entry columns, ready for :func:`sync`.
    """
    parts = []
    bad = []
    for image_hash in image_hashes:
        path = f"{source.rstrip('/')}/{image_hash}"
        if not path_exists(spark, path):
            continue
        snapshot = spark.read.parquet(path)
        missing = [c for c in ENTRY_COLUMNS if c not in snapshot.columns]
        if missing:
            bad.append((image_hash, missing))
            continue
        parts.append(
            snapshot.select(
                F.lit(image_hash).alias("image_hash"),
                *[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENTRY_SCHEMA.fields],
            )
        )
    if bad:
        raise ValueError(f"staged exports lack entry columns: {bad}; nothing appended")
    empty = spark.createDataFrame(
        [], StructType([StructField("image_hash", StringType(), True), *ENTRY_SCHEMA.fields])
    )
    return reduce(DataFrame.unionByName, parts, empty)
