"""The lifecycle catalog: each entry's latest attributes and when it was first and last seen.

Semantics
    Per non-null id, ``first_seen`` and ``last_seen`` are its least and greatest snapshot time
    after the cutoff. Every pair of a row at ``first_seen`` (giving the first tag and hash) and
    a row at ``last_seen`` (giving the payload and the last tag and hash) is one output row, so
    m and n such rows give m x n rows. ``exists_in_latest`` says whether ``last_seen`` is the
    newest snapshot time of the whole history, NULL ids included. NULL ids give no rows.

Plan
    History grows as entries x snapshots and its payload is wide, so the payload never takes
    part in the per-id aggregation:

    1. A narrow aggregate over ``(id, time, tag, hash)`` with a count of copies, then per-id
       bounds, joined back to keep the first sightings. The result is checkpointed to the
       shared folder: it is reused three times and is one row per id and first sighting.
    2. The newest instant is read off that table.
    3. Last rows of entries present in the newest snapshot are simply the rows at that instant,
       a scan whose time predicate is pushed into Parquet (and, on a history stored by this
       library, a single day partition). Last rows of entries that vanished earlier come from a
       semi join with the (usually small) set of ``(id, last_seen)`` pairs, broadcast only when
       its counted size allows; on a stored history the join also matches the day partition,
       so dynamic partition pruning skips days on which nothing was last seen.
    4. The last rows meet the first sightings, expanded to one narrow row per copy, in one join
       on ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.fingerprints import row_fingerprint
from snapdiff.functions.frames import BROADCAST_ROWS, broadcast_if_small, repeat_rows
from snapdiff.functions.key_filter import keep_likely
from snapdiff.functions.timeaxis import after, instant, until
from snapdiff.schema import (
    CATALOG_COLUMNS,
    CUTOFF,
    ENTRY_COLUMNS,
    IMAGE_CREATED,
    IMAGE_DAY,
    IMAGE_HASH,
    IMAGE_TAG,
)


def first_sightings(h: DataFrame) -> DataFrame:
    """Per id (NULL included as one group): bounds, and each first-sighting tag and hash.

    Columns: ``id, first_seen, last_seen, first_tag, first_hash, copies``. The NULL-id row has
    no first tag; it only carries the newest time of NULL-id rows.
    """
    narrow = h.groupBy("id", IMAGE_CREATED, IMAGE_TAG, IMAGE_HASH).agg(
        F.count(F.lit(1)).alias("copies")
    )
    bounds = narrow.groupBy("id").agg(
        F.min(IMAGE_CREATED).alias("first_seen"), F.max(IMAGE_CREATED).alias("last_seen")
    )
    firsts = narrow.select(
        F.col("id").alias("_fid"),
        F.col(IMAGE_CREATED).alias("_fts"),
        F.col(IMAGE_TAG).alias("first_tag"),
        F.col(IMAGE_HASH).alias("first_hash"),
        "copies",
    )
    return bounds.join(
        firsts,
        (bounds["id"] == firsts["_fid"]) & (bounds["first_seen"] == firsts["_fts"]),
        "left",
    ).select("id", "first_seen", "last_seen", "first_tag", "first_hash", "copies")


def catalog_from_sightings(
    h: DataFrame,
    sightings: DataFrame,
    newest,
    max_broadcast_rows: int = BROADCAST_ROWS,
    distinct: bool = False,
) -> DataFrame:
    """Assemble catalog rows from history rows, first sightings and the newest instant.

    ``newest`` is a Python datetime or None. ``sightings`` is :func:`first_sightings` of ``h``. With
    ``distinct``, repeated last rows count once.
    """
    latest = instant(None if newest is None else newest.isoformat(sep=" "))
    firsts = sightings.where(F.col("id").isNotNull())
    ts = F.col(IMAGE_CREATED)

    partitioned = IMAGE_DAY in h.columns
    newest_day = F.to_date(latest)
    at_latest = h.where(
        (ts == latest)
        & F.col("id").isNotNull()
        & ((F.col(IMAGE_DAY) == newest_day) if partitioned else F.lit(True))
    )
    gone = (
        firsts.where(F.col("last_seen") < latest)
        .select(
            F.col("id").alias("_gid"),
            F.col("last_seen").alias("_gts"),
            F.to_date("last_seen").alias("_gday"),
        )
        .distinct()
        .checkpoint()
    )
    entries_gone = gone.count()
    match = (h["id"] == gone["_gid"]) & (ts == gone["_gts"])
    if partitioned:
        # Joining on the partition column too lets dynamic partition pruning skip the days on
        # which no entry was last seen.
        match = match & (h[IMAGE_DAY] == gone["_gday"])
    before = h.where(ts < latest)
    if entries_gone <= max_broadcast_rows:
        earlier = before.join(F.broadcast(gone), match, "left_semi")
    else:
        # Both sides are shuffled. A filter first drops nearly all rows that aren't an entry's last, with their payload.
        likely = keep_likely(before, F.xxhash64("id", ts), gone, F.xxhash64("_gid", "_gts"), entries_gone)
        keys = [likely["id"] == gone["_gid"], likely[IMAGE_CREATED] == gone["_gts"]]
        earlier = likely.join(gone, keys, "left_semi")
    lasts = at_latest.unionByName(earlier).select(
        *ENTRY_COLUMNS,
        F.col(IMAGE_CREATED).alias("last_seen"),
        F.col(IMAGE_TAG).alias("last_seen_in_tag"),
        F.col(IMAGE_HASH).alias("last_seen_in_image"),
    )
    if distinct:
        lasts = lasts.dropDuplicates()
    # First sightings are expanded to one row per copy while still narrow; the join then gives
    # m x n rows per id, and adaptive execution splits an id whose rows skew a partition.
    first_rows = repeat_rows(
        firsts.select(
            "id",
            "first_seen",
            F.col("first_tag").alias("first_seen_in_tag"),
            F.col("first_hash").alias("first_seen_in_image"),
            "copies",
        ),
        "copies",
        spread=False,
    )
    return (
        lasts.join(first_rows, "id")
        .withColumn("exists_in_latest", F.coalesce(F.col("last_seen") == latest, F.lit(False)))
        .select(*CATALOG_COLUMNS)
    )


def entity_catalog(
    history: DataFrame,
    since: str | None = CUTOFF,
    as_of: str | None = None,
    max_broadcast_rows: int = BROADCAST_ROWS,
) -> DataFrame:
    """The lifecycle catalog of the history after ``since`` (and at most ``as_of``).

    Columns: the twelve entry columns of the last sighting, ``first_seen``, ``last_seen``,
    ``first_seen_in_tag``, ``last_seen_in_tag``, ``first_seen_in_image``,
    ``last_seen_in_image`` and ``exists_in_latest``. Rows are in no particular order.
    """
    return build_catalog(history, since, as_of, max_broadcast_rows)[0]


def build_catalog(
    history: DataFrame,
    since: str | None = CUTOFF,
    as_of: str | None = None,
    max_broadcast_rows: int = BROADCAST_ROWS,
    distinct: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """The catalog and the checkpointed first-sighting table it was built from.

    With ``distinct``, exactly repeated history rows count once. They are told apart by fingerprints, so
    that the payload of the history as a whole isn't shuffled.
    """
    h = until(after(history, since), as_of)
    seen = h
    if distinct:
        seen = h.select("id", IMAGE_CREATED, IMAGE_TAG, IMAGE_HASH, row_fingerprint(ENTRY_COLUMNS).alias("_row")).distinct()
    sightings = first_sightings(seen).checkpoint()
    newest = sightings.agg(F.max("last_seen")).first()[0]
    return catalog_from_sightings(h, sightings, newest, max_broadcast_rows, distinct), sightings


def entity_catalog_dedup(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """The catalog after keeping one copy of each exactly repeated history row.

    Replayed loads then no longer multiply an entry's catalog rows.
    """
    return build_catalog(history, since, distinct=True)[0]


def current_entries(catalog: DataFrame) -> DataFrame:
    """Catalog entries present in the newest snapshot, with their latest name and domain."""
    return catalog.where(F.col("exists_in_latest")).select(
        "id", "domain", "name", "first_seen", "last_seen"
    )


def removed_entries(catalog: DataFrame) -> DataFrame:
    """Catalog entries missing from the newest snapshot, with their last sighting."""
    return catalog.where(~F.col("exists_in_latest")).select(
        "id", "domain", "name", "last_seen", "last_seen_in_tag"
    )
