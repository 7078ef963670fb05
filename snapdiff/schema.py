"""Column names, schemas and defaults shared by every operator."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Snapshots at or before this instant are left out of the derived tables (strictly after).
CUTOFF = "2022-01-01 00:00:00"

# Lineage columns stamped on every history row at load time.
IMAGE_HASH = "sg_image_hash"
IMAGE_TAG = "sg_image_tag"
IMAGE_CREATED = "sg_image_created"

# Partition column of the stored history: the calendar date of IMAGE_CREATED.
IMAGE_DAY = "sg_image_day"

# The twelve entry columns of a snapshot, in history order.
ENTRY_COLUMNS = [
    "id",
    "domain",
    "name",
    "description",
    "updated_at",
    "created_at",
    "resource",
    "classification",
    "metadata",
    "permalink",
    "link",
    "owner",
]
TIMESTAMP_COLUMNS = {"updated_at", "created_at", IMAGE_CREATED}
LINEAGE_COLUMNS = [IMAGE_HASH, IMAGE_TAG, IMAGE_CREATED]
HISTORY_COLUMNS = ENTRY_COLUMNS + LINEAGE_COLUMNS


def _field(name: str) -> StructField:
    kind = TimestampNTZType() if name in TIMESTAMP_COLUMNS else StringType()
    return StructField(name, kind, True)


ENTRY_SCHEMA = StructType([_field(c) for c in ENTRY_COLUMNS])
HISTORY_SCHEMA = StructType([_field(c) for c in HISTORY_COLUMNS])

MANIFEST_SCHEMA = StructType(
    [
        StructField("image_hash", StringType(), True),
        StructField("created", StringType(), True),
        StructField("tags", ArrayType(StringType(), True), True),
    ]
)

DESCRIPTOR_SCHEMA = StructType(
    [
        StructField("image_hash", StringType(), True),
        StructField("image_tag", StringType(), True),
        StructField("created", TimestampNTZType(), True),
    ]
)

CHANGE_SCHEMA = StructType(
    [
        StructField("day", TimestampNTZType(), True),
        StructField("id", StringType(), True),
        StructField("is_added", BooleanType(), True),
    ]
)

CATALOG_COLUMNS = ENTRY_COLUMNS + [
    "first_seen",
    "last_seen",
    "first_seen_in_tag",
    "last_seen_in_tag",
    "first_seen_in_image",
    "last_seen_in_image",
    "exists_in_latest",
]

SIZE_SCHEMA = StructType(
    [StructField("table_name", StringType(), True), StructField("row_count", LongType(), True)]
)

# Names of the stored derived tables.
CATALOG_TABLE = "all_datasets"
DAILY_TABLE = "daily_diff"
WEEKLY_TABLE = "weekly_diff"
MONTHLY_TABLE = "monthly_diff"
HISTORY_TABLE = "dataset_history"
