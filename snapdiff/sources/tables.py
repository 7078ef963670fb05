"""Readers with declared schemas for every table the library touches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from snapdiff.schema import (
    HISTORY_COLUMNS,
    HISTORY_SCHEMA,
    HISTORY_TABLE,
    IMAGE_DAY,
    MANIFEST_SCHEMA,
)
from snapdiff.sources.storage import has_partition_dirs, path_exists


def table_path(folder: str, name: str) -> str:
    """Location of the table ``name`` that this library writes in ``folder``."""
    return f"{folder.rstrip('/')}/{name}"


def _resolve(spark: SparkSession, folder: str, name: str) -> str:
    """An input table of a folder: ``<name>.parquet`` when present, else ``<name>``."""
    base = table_path(folder, name)
    return base + ".parquet" if path_exists(spark, base + ".parquet") else base


PARTITIONED_HISTORY_SCHEMA = StructType(
    list(HISTORY_SCHEMA.fields) + [StructField(IMAGE_DAY, DateType(), True)]
)


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a history table with its fixed schema, whatever its layout.

    A history written by this library is partitioned by ``sg_image_day`` and ``sg_image_tag``;
    the declared schema keeps an all-digit tag as text. For that layout the partition column
    ``sg_image_day`` stays in the frame, so cutoffs on the time axis prune whole partitions.
    A plain Parquet file or folder is read as the fifteen columns. A history that does not
    exist yet reads as an empty frame with the fixed schema: nothing has been loaded.
    """
    if not path_exists(spark, path):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    if has_partition_dirs(spark, path, IMAGE_DAY):
        df = spark.read.schema(PARTITIONED_HISTORY_SCHEMA).parquet(path)
        return df.select(*HISTORY_COLUMNS, IMAGE_DAY)
    return spark.read.schema(HISTORY_SCHEMA).parquet(path).select(*HISTORY_COLUMNS)


def read_history_table(spark: SparkSession, table_name: str) -> DataFrame:
    """A history registered in the session catalog, as the fifteen columns (plus the day
    partition column when the table has it)."""
    df = spark.table(table_name)
    extra = [IMAGE_DAY] if IMAGE_DAY in df.columns else []
    return df.select(*HISTORY_COLUMNS, *extra)


def history_in(spark: SparkSession, folder: str) -> DataFrame:
    """The history table of a folder of tables."""
    return read_history(spark, _resolve(spark, folder, HISTORY_TABLE))


def read_manifest(spark: SparkSession, folder: str, name: str = "image_manifest") -> DataFrame:
    """The flat manifest: ``image_hash``, ``created`` (ISO text) and ``tags``."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(_resolve(spark, folder, name))


def read_exports(spark: SparkSession, folder: str, name: str = "snapshot_exports") -> DataFrame:
    """Staged snapshot exports: the entry columns of each exported image plus ``image_hash``.

    The columns are read as the files have them; narrowing to the entry columns happens at
    append time, by name, so extra or reordered columns are harmless.
    """
    return spark.read.parquet(_resolve(spark, folder, name))
