"""What the history holds: loaded snapshots, their sizes, and signs of dirty loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.fingerprints import row_fingerprint
from snapdiff.functions.frames import broadcast_if_small
from snapdiff.functions.timeaxis import day_of
from snapdiff.operators.manifest import loaded_descriptors, resolve_tags
from snapdiff.schema import ENTRY_COLUMNS, HISTORY_COLUMNS, IMAGE_CREATED, IMAGE_HASH, IMAGE_TAG

DESCRIPTOR = [IMAGE_HASH, IMAGE_TAG, IMAGE_CREATED]


def loaded_images(history: DataFrame) -> DataFrame:
    """Each distinct snapshot descriptor in history, with its number of ``rows``."""
    return loaded_descriptors(history)


def image_population(history: DataFrame) -> DataFrame:
    """Per descriptor: ``rows``, ``distinct_ids`` (non-null) and ``null_id_rows``.

    Two partial aggregates: per ``(descriptor, id)`` first, which spreads a large snapshot over
    many tasks, then per descriptor.
    """
    per_id = history.groupBy(*DESCRIPTOR, "id").agg(F.count(F.lit(1)).alias("n"))
    return per_id.groupBy(*DESCRIPTOR).agg(
        F.sum("n").cast("long").alias("rows"),
        F.count("id").cast("long").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("id").isNull(), F.col("n"))), F.lit(0))
        .cast("long")
        .alias("null_id_rows"),
    )


def orphan_images(history: DataFrame, manifest: DataFrame) -> DataFrame:
    """Loaded descriptors whose hash the source manifest no longer lists."""
    listed = manifest.select(F.col("image_hash").alias(IMAGE_HASH))
    return loaded_descriptors(history).join(listed, IMAGE_HASH, "left_anti")


def retagged_images(history: DataFrame, manifest: DataFrame) -> DataFrame:
    """Loaded snapshots whose loaded tags differ from the one tag the source now resolves.

    Such a snapshot's rows would be appended again by the next load. ``loaded_tags`` is sorted;
    ``manifest_tag`` is NULL when the snapshot resolves no tag.
    """
    tags = (
        history.select(IMAGE_HASH, IMAGE_TAG)
        .distinct()
        .groupBy(F.col(IMAGE_HASH).alias("image_hash"))
        .agg(F.array_sort(F.collect_list(IMAGE_TAG)).alias("loaded_tags"))
    )
    resolved = resolve_tags(manifest).select("image_hash", F.col("image_tag").alias("manifest_tag"))
    listed = manifest.select("image_hash").join(resolved, "image_hash", "left")
    same = (F.size("loaded_tags") == 1) & (F.element_at("loaded_tags", 1) == F.col("manifest_tag"))
    return (
        tags.join(listed, "image_hash")
        .where(~F.coalesce(same, F.lit(False)))
        .select("image_hash", "loaded_tags", "manifest_tag")
    )


def duplicate_ids_in_images(history: DataFrame) -> DataFrame:
    """Ids occurring more than once within one loaded snapshot, and under how many domains."""
    per_domain = (
        history.where(F.col("id").isNotNull())
        .groupBy(IMAGE_HASH, IMAGE_TAG, "id", "domain")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_domain.groupBy(IMAGE_HASH, IMAGE_TAG, "id")
        .agg(F.sum("n").cast("long").alias("rows"), F.count("domain").cast("long").alias("domains"))
        .where(F.col("rows") >= 2)
    )


def days_with_several_images(history: DataFrame) -> DataFrame:
    """Calendar days on which history holds more than one snapshot instant."""
    instants = history.select(IMAGE_CREATED).distinct()
    return (
        instants.groupBy(day_of(IMAGE_CREATED).alias("day"))
        .agg(
            F.count(F.lit(1)).alias("images"),
            F.min(IMAGE_CREATED).alias("first_created"),
            F.max(IMAGE_CREATED).alias("last_created"),
        )
        .where(F.col("images") >= 2)
    )


def history_dedup(history: DataFrame) -> DataFrame:
    """One copy of each distinct history row over all fifteen columns (NULLs equal)."""
    return history.select(*HISTORY_COLUMNS).dropDuplicates()


def verify_loaded_images(history: DataFrame, exports: DataFrame) -> DataFrame:
    """Check that snapshots both staged and loaded hold the same multiset of entry rows.

    The loaded rows of a snapshot are those under its greatest loaded tag. Both sides are
    reduced to ``(hash, fingerprint, count)`` before they meet in one full outer join.
    """
    top_tag = history.groupBy(F.col(IMAGE_HASH).alias("image_hash")).agg(
        F.max(IMAGE_TAG).alias("_tag")
    )
    staged_hashes = broadcast_if_small(exports.select("image_hash").distinct())
    both = broadcast_if_small(top_tag.join(staged_hashes, "image_hash"))
    loaded = (
        history.join(
            both,
            (history[IMAGE_HASH] == both["image_hash"]) & (history[IMAGE_TAG] == both["_tag"]),
            "inner",
        )
        .groupBy("image_hash", row_fingerprint(ENTRY_COLUMNS).alias("fp"))
        .agg(F.count(F.lit(1)).alias("h"))
    )
    staged = (
        exports.join(both.select("image_hash"), "image_hash", "left_semi")
        .groupBy("image_hash", row_fingerprint(ENTRY_COLUMNS).alias("fp"))
        .agg(F.count(F.lit(1)).alias("e"))
    )
    compared = loaded.join(staged, ["image_hash", "fp"], "full").groupBy("image_hash").agg(
        F.coalesce(F.sum("h"), F.lit(0)).cast("long").alias("history_rows"),
        F.coalesce(F.sum("e"), F.lit(0)).cast("long").alias("export_rows"),
        F.bool_and(F.coalesce(F.col("h"), F.lit(-1)) == F.coalesce(F.col("e"), F.lit(-2))).alias(
            "matching"
        ),
    )
    return both.select("image_hash").join(compared, "image_hash", "left").select(
        "image_hash",
        F.coalesce("history_rows", F.lit(0)).cast("long").alias("history_rows"),
        F.coalesce("export_rows", F.lit(0)).cast("long").alias("export_rows"),
        F.coalesce("matching", F.lit(True)).alias("matching"),
    )
