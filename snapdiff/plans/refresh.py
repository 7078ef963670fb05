"""Rebuilding and storing the four derived tables.

Each table is replaced in one step, so that readers see it old or new (see :mod:`snapdiff.sources.versions`). The
daily feed is stored first and the weekly and
monthly feeds are built from the stored copy, so the feed is computed once and both roll-ups
start from a short lineage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from snapdiff.operators.catalog import build_catalog
from snapdiff.operators.changes import change_digest, daily_changes, monthly_changes, weekly_changes
from snapdiff.schema import (
    CATALOG_TABLE,
    CHANGE_SCHEMA,
    CUTOFF,
    DAILY_TABLE,
    HISTORY_SCHEMA,
    MONTHLY_TABLE,
    WEEKLY_TABLE,
)
from snapdiff.sources.tables import read_history_table, table_path
from snapdiff.sources.versions import read_table, replace_table


def _period_schema(period: str) -> StructType:
    return StructType(
        [
            StructField(period, TimestampNTZType(), True),
            StructField("id", StringType(), True),
            StructField("is_added", BooleanType(), True),
        ]
    )


CATALOG_SCHEMA = StructType(
    [f for f in HISTORY_SCHEMA.fields if not f.name.startswith("sg_")]
    + [
        StructField("first_seen", TimestampNTZType(), True),
        StructField("last_seen", TimestampNTZType(), True),
        StructField("first_seen_in_tag", StringType(), True),
        StructField("last_seen_in_tag", StringType(), True),
        StructField("first_seen_in_image", StringType(), True),
        StructField("last_seen_in_image", StringType(), True),
        StructField("exists_in_latest", BooleanType(), True),
    ]
)
WEEKLY_SCHEMA = _period_schema("week")
MONTHLY_SCHEMA = _period_schema("month")

DERIVED_SCHEMAS = {
    CATALOG_TABLE: CATALOG_SCHEMA,
    DAILY_TABLE: CHANGE_SCHEMA,
    MONTHLY_TABLE: MONTHLY_SCHEMA,
    WEEKLY_TABLE: WEEKLY_SCHEMA,
}


# The stored catalog is partitioned by the day on which an entry was last seen, so that a merge leaves entries gone for
# long alone. Each row also has the number of first rows of its id; see :mod:`snapdiff.plans.incremental`.
SEEN_DAY = "last_seen_day"
FIRST_ROWS = "first_rows"
STORED_CATALOG = StructType(
    [*CATALOG_SCHEMA.fields, StructField(FIRST_ROWS, LongType(), True), StructField(SEEN_DAY, DateType(), True)]
)
# The columns by which the other tables are partitioned.
PERIODS = {DAILY_TABLE: "day", WEEKLY_TABLE: "week", MONTHLY_TABLE: "month"}


def store_feed(rows: DataFrame, target: str, name: str) -> None:
    """Replace the stored feed ``name``; it is partitioned by its period for incremental upkeep."""
    replace_table(rows, table_path(target, name), PERIODS[name])


def clustered_by_day(daily: DataFrame) -> DataFrame:
    """Feed rows range-partitioned by ``(day, id)`` for a write partitioned by day."""
    spread = int(daily.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return daily.repartitionByRange(spread, "day", "id")


def load(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A stored derived table, with its declared schema."""
    rows = read_table(spark, table_path(target, name), DERIVED_SCHEMAS[name])
    # Rows without an id only help to merge the catalog.
    return rows.where(F.col("id").isNotNull()) if name == CATALOG_TABLE else rows


def newest_without_id(days: DataFrame) -> DataFrame:
    """One row without an id per day, holding the newest instant of rows without an id."""
    newest = days.groupBy(SEEN_DAY).agg(F.max("last_seen").alias("last_seen"))
    rest = [f for f in STORED_CATALOG.fields if f.name not in (SEEN_DAY, "last_seen")]
    return newest.select(SEEN_DAY, "last_seen", *[F.lit(None).cast(f.dataType).alias(f.name) for f in rest])


def store_catalog(history: DataFrame, target: str, since: str | None = CUTOFF) -> None:
    """Build the catalog from scratch and store it, ready for merging."""
    catalog, sightings = build_catalog(history, since)
    sizes = sightings.where(F.col("id").isNotNull()).groupBy("id").agg(F.sum("copies").cast("long").alias(FIRST_ROWS))
    day = F.to_date("last_seen").alias(SEEN_DAY)
    unnamed = newest_without_id(sightings.where(F.col("id").isNull()).select(day, "last_seen"))
    rows = catalog.join(sizes, "id").select("*", day).unionByName(unnamed)
    replace_table(rows.select(*STORED_CATALOG.names), table_path(target, CATALOG_TABLE), SEEN_DAY)


def store_feeds(history: DataFrame, target: str, since: str | None = CUTOFF) -> None:
    """Store the daily feed, then the weekly and monthly feeds built from the stored copy."""
    spark = history.sparkSession
    store_feed(daily_changes(history, since), target, DAILY_TABLE)
    stored = load(spark, target, DAILY_TABLE)
    store_feed(weekly_changes(stored), target, WEEKLY_TABLE)
    store_feed(monthly_changes(stored), target, MONTHLY_TABLE)


def store_change_digest(
    spark: SparkSession, history_table: str, digest_table: str, since: str | None = CUTOFF
) -> DataFrame:
    """Replace the catalog's table ``digest_table`` with the readable daily feed of ``history_table``."""
    digest = change_digest(read_history_table(spark, history_table), since)
    digest.write.mode("overwrite").saveAsTable(digest_table)
    return spark.table(digest_table)


def table_sizes(spark: SparkSession, target: str, names: list[str]) -> DataFrame:
    """``table_name, row_count`` of stored tables, duplicates included; counted lazily."""
    parts = [
        load(spark, target, name).agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def refresh_derived(history: DataFrame, target: str, since: str | None = CUTOFF) -> DataFrame:
    """Rebuild ``all_datasets``, ``daily_diff``, ``monthly_diff`` and ``weekly_diff``.

    Returns the stored tables' sizes. Running it twice gives the same tables; an empty history
    gives four empty tables with full schemas.
    """
    store_catalog(history, target, since)
    store_feeds(history, target, since)
    return table_sizes(
        history.sparkSession, target, [CATALOG_TABLE, DAILY_TABLE, MONTHLY_TABLE, WEEKLY_TABLE]
    )
