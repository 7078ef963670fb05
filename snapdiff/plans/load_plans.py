"""The journal of load plans, kept beside the history.

A load decides once which snapshots are missing, and writes that plan down before it appends anything. Whether a
planned snapshot is loaded is read from the history, by its hash and tag. So a load that appends a few snapshots at a
time, one that starts again after a failure, and a second one at the same time all work on the same plan. In
particular, two planned snapshots may share a tag: that the first is loaded doesn't take the second off the plan.

A plan is closed once all its snapshots with staged rows are loaded. Later loads plan from the history alone.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapdiff.operators.manifest import PLAN_COLUMNS, pending_images
from snapdiff.schema import IMAGE_HASH, IMAGE_TAG
from snapdiff.sources.storage import path_exists

PLANS_SCHEMA = "plan STRING, image_hash STRING, image_tag STRING, created TIMESTAMP_NTZ, closed BOOLEAN"


def _plans_path(history_path: str) -> str:
    return f"{history_path.rstrip('/')}_plans"


def _open_plans(spark: SparkSession, history_path: str) -> DataFrame:
    path = _plans_path(history_path)
    if not path_exists(spark, path):
        return spark.createDataFrame([], PLANS_SCHEMA)
    rows = spark.read.schema(PLANS_SCHEMA).parquet(path)
    return rows.where(~F.col("closed")).join(rows.where("closed").select("plan"), "plan", "left_anti")


def missing_images(manifest: DataFrame, history: DataFrame, history_path: str, daily: bool = True) -> DataFrame:
    """What a load has to append: pending snapshots, and those left of open plans; numbered oldest first."""
    loaded = history.select(F.col(IMAGE_HASH).alias("image_hash"), F.col(IMAGE_TAG).alias("image_tag")).distinct()
    planned = _open_plans(history.sparkSession, history_path).select("image_hash", "image_tag", "created").distinct()
    left = planned.join(loaded, ["image_hash", "image_tag"], "left_anti")
    pending = pending_images(manifest, history, None, daily).drop("seq")
    both = pending.unionByName(left.join(pending, "image_hash", "left_anti"))
    # One row per source snapshot at most: one task numbers them.
    return both.select(F.row_number().over(Window.orderBy("created", "image_hash")).alias("seq"), *PLAN_COLUMNS[1:])


def open_plan(plan: DataFrame, history_path: str) -> None:
    """Write a plan down before its first snapshot is appended."""
    rows = plan.select(F.lit(uuid.uuid4().hex).alias("plan"), "image_hash", "image_tag", "created", F.lit(False).alias("closed"))
    rows.coalesce(1).write.mode("append").parquet(_plans_path(history_path))


def close_plans(spark: SparkSession, history_path: str) -> None:
    """Close all open plans. To be called once nothing of them is left to append."""
    nothing = [F.lit(None).cast(kind).alias(name) for name, kind in (("image_hash", "string"), ("image_tag", "string"), ("created", "timestamp_ntz"))]
    closed = _open_plans(spark, history_path).select("plan", *nothing, F.lit(True).alias("closed")).distinct()
    closed.checkpoint().coalesce(1).write.mode("append").parquet(_plans_path(history_path))
