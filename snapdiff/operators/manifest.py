"""Choosing which source snapshots to load.

Order of steps: drop untagged snapshots, keep the first snapshot of each calendar day, drop
those whose tag is already in history, then cap. "Loaded" means the tag is in history, not the
hash, so a snapshot that later gains a greater tag loads again. There is no high-water mark:
older missing snapshots are back-filled.

The manifest holds one row per snapshot the source offers, so every frame here is small; the
only large input is the history, which contributes its distinct tags or descriptors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.tags import TAG_LENGTH, canonical_tag
from snapdiff.functions.timeaxis import parse_created
from snapdiff.schema import IMAGE_CREATED, IMAGE_HASH, IMAGE_TAG

PLAN_COLUMNS = ["seq", "image_hash", "image_tag", "created"]


def resolve_tags(manifest: DataFrame, tag_length: int = TAG_LENGTH) -> DataFrame:
    """One canonical tag and a parsed creation time per tagged snapshot.

    Columns: ``image_hash, image_tag, created``. Snapshots without a qualifying tag are dropped
    before their creation text is parsed.
    """
    tagged = manifest.select(
        "image_hash", canonical_tag("tags", tag_length).alias("image_tag"), "created"
    ).where(F.col("image_tag").isNotNull())
    return tagged.select("image_hash", "image_tag", parse_created("created").alias("created"))


def first_per_day(snapshots: DataFrame) -> DataFrame:
    """The earliest snapshot of each calendar date, ties to the smaller hash.

    A ``min`` over a ``(created, image_hash, image_tag)`` struct per date: a partial aggregate,
    so a day with many snapshots costs no more than one with few.
    """
    best = snapshots.groupBy(F.to_date("created").alias("_date")).agg(
        F.min(F.struct("created", "image_hash", "image_tag")).alias("_s")
    )
    return best.select("_s.image_hash", "_s.image_tag", "_s.created")


def daily_images(manifest: DataFrame) -> DataFrame:
    """The resolved snapshots thinned to the first of each calendar day."""
    return first_per_day(resolve_tags(manifest))


def dropped_images(manifest: DataFrame) -> DataFrame:
    """Source snapshots a daily load never considers, with ``reason``.

    ``untagged`` when no tag qualifies, else ``not_first_of_day``. ``created`` is the original
    text.
    """
    kept = daily_images(manifest).select("image_hash")
    return manifest.join(kept, "image_hash", "left_anti").select(
        "image_hash",
        "created",
        F.when(canonical_tag("tags").isNull(), F.lit("untagged"))
        .otherwise(F.lit("not_first_of_day"))
        .alias("reason"),
    )


def loaded_tags(history: DataFrame) -> DataFrame:
    """The distinct tags in history, as ``image_tag``."""
    return history.select(F.col(IMAGE_TAG).alias("image_tag")).distinct()


def pending_images(
    manifest: DataFrame,
    history: DataFrame,
    cap: int | None = None,
    daily: bool = True,
) -> DataFrame:
    """The load plan: snapshots whose tag is not in history, numbered oldest first.

    Columns: ``seq, image_hash, image_tag, created``. ``seq`` orders by creation time, ties by
    hash. A ``cap`` of None or 0 means no cap; a negative cap is an error. With ``daily`` off,
    every resolved snapshot counts, midday ones included.
    """
    if cap is not None and cap < 0:
        raise ValueError(f"cap must be None or at least 0, not {cap}")
    snapshots = resolve_tags(manifest)
    if daily:
        snapshots = first_per_day(snapshots)
    pending = snapshots.join(loaded_tags(history), "image_tag", "left_anti")
    # The plan is bounded by the manifest, one row per source snapshot: one task numbers it.
    seq = F.row_number().over(Window.orderBy("created", "image_hash"))
    plan = pending.select(seq.alias("seq"), "image_hash", "image_tag", "created")
    if cap:
        plan = plan.where(F.col("seq") <= cap)
    return plan


def pending_backfill(manifest: DataFrame, history: DataFrame) -> DataFrame:
    """Pending daily snapshots older than the newest loaded one: holes a load back-fills."""
    newest = history.agg(F.max(IMAGE_CREATED)).scalar()
    return (
        pending_images(manifest, history)
        .where(F.col("created") < newest)
        .select("image_hash", "image_tag", "created")
    )


def loaded_descriptors(history: DataFrame) -> DataFrame:
    """Distinct ``(sg_image_hash, sg_image_tag, sg_image_created)`` with their row counts."""
    return history.groupBy(IMAGE_HASH, IMAGE_TAG, IMAGE_CREATED).agg(
        F.count(F.lit(1)).alias("rows")
    )


def load_status(history: DataFrame) -> DataFrame:
    """Exactly one row: how many descriptors history holds and the newest of them.

    The newest has the greatest creation time, ties to the greater tag; all NULL when empty.
    """
    newest = F.max_by(
        F.struct(
            F.col(IMAGE_HASH).alias("newest_hash"),
            F.col(IMAGE_TAG).alias("newest_tag"),
            F.col(IMAGE_CREATED).alias("newest_created"),
        ),
        F.struct(IMAGE_CREATED, IMAGE_TAG),
    )
    return (
        loaded_descriptors(history)
        .agg(F.count(F.lit(1)).alias("loaded_images"), newest.alias("_n"))
        .select("loaded_images", "_n.newest_hash", "_n.newest_tag", "_n.newest_created")
    )


def sync_summary(manifest: DataFrame, history: DataFrame) -> DataFrame:
    """One row summarising a daily load plan.

    ``available`` daily snapshots, ``loaded`` descriptors in history, ``pending`` snapshots, and
    the tags of the oldest and newest pending snapshot (NULL when nothing is pending).
    """
    available = daily_images(manifest).agg(F.count(F.lit(1))).scalar()
    loaded = loaded_descriptors(history).agg(F.count(F.lit(1))).scalar()
    order = F.struct("created", "image_hash")
    return pending_images(manifest, history).agg(
        available.cast("long").alias("available"),
        loaded.cast("long").alias("loaded"),
        F.count(F.lit(1)).alias("pending"),
        F.min_by("image_tag", order).alias("first_pending_tag"),
        F.max_by("image_tag", order).alias("last_pending_tag"),
    )


def export_sizes(exports: DataFrame, images: DataFrame) -> DataFrame:
    """Staged export rows per snapshot of ``images`` (0 for an empty export).

    Only the exports' hash column is read; a partial aggregate reduces it to one row per
    staged snapshot before anything meets the plan.
    """
    counts = exports.groupBy("image_hash").agg(F.count(F.lit(1)).alias("export_rows"))
    return images.join(counts, "image_hash", "left").withColumn(
        "export_rows", F.coalesce("export_rows", F.lit(0)).cast("long")
    )


def sync_dry_run(manifest: DataFrame, history: DataFrame, exports: DataFrame) -> DataFrame:
    """The ordered load plan with each snapshot's staged row count; writes nothing."""
    plan = pending_images(manifest, history)
    return export_sizes(exports, plan).select(*PLAN_COLUMNS, "export_rows")
