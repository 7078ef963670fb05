"""Stored tables that are replaced in one step.

A table's folder holds data folders, one per write, and a list of versions. A version is a small file that names the
data folders the table consists of. A write first puts its rows into a new data folder, which no version names yet.
Then it adds the next version by renaming a finished file into the list. Readers take the newest version, so they see
the whole old table or the whole new one, also when a job dies midway, and data they are reading stays in place.

A table may be partitioned by a column. Then a write can replace the partitions of some values only; the new version
names the other partitions where they are.

:func:`remove_outdated` deletes what the newest version no longer names. It deletes only what this process has written
itself, and no data of a write still going on.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapdiff.sources.storage import folder_names, read_text, remove_written, size_of, write_new_text

VERSIONS = "_versions"
RUN = "run"
# Data folders that this process has written, each with whether the write is over.
_written: dict[str, bool] = {}


def version_numbers(spark: SparkSession, root: str) -> list[int]:
    """All versions of a table, in order; none if nothing was stored."""
    return sorted(int(n) for n in folder_names(spark, f"{root}/{VERSIONS}") if n.isdigit())


def version_folders(spark: SparkSession, root: str, number: int | None = None) -> list[str]:
    """The data folders of a version, by default the newest."""
    number = number or max(version_numbers(spark, root), default=0)
    return read_text(spark, _version_path(root, number)).split("\n")[:-1] if number else []


def _version_path(root: str, number: int) -> str:
    return f"{root}/{VERSIONS}/{number:012d}"


def publish(spark: SparkSession, root: str, change: Callable[[list[str]], list[str]]) -> int:
    """Add a version with the folders that ``change`` makes of the newest one's; return its number.

    If another writer adds a version first, the change is made to that one.
    """
    while True:
        last = max(version_numbers(spark, root), default=0)
        folders = change(version_folders(spark, root, last) if last else [])
        if write_new_text(spark, _version_path(root, last + 1), "".join(f"{f}\n" for f in sorted(folders))):
            return last + 1


def _write(
    rows: DataFrame, root: str, column: str | None, change: Callable[[list[str], list[str]], list[str]], within: str = "id"
) -> int:
    spark = rows.sparkSession
    name = f"{RUN}={uuid.uuid4().hex}"
    path = f"{root}/{name}"
    _written[path] = False
    try:
        if column:
            # A large partition is split over several tasks, and small ones share one.
            spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
            rows.repartitionByRange(spread, column, within).write.partitionBy(column).parquet(path)
            new = [f"{name}/{part}" for part in folder_names(spark, path) if part.startswith(f"{column}=")]
        else:
            rows.write.parquet(path)
            new = [name]
        return publish(spark, root, lambda old: change(old, new))
    finally:
        _written[path] = True


def replace_table(rows: DataFrame, root: str, column: str | None = None) -> int:
    """Store ``rows`` as the table's next version, partitioned by ``column`` if given; return its number."""
    return _write(rows, root, column, lambda _, new: new)


def append_rows(rows: DataFrame, root: str) -> int:
    """Add ``rows`` to the table as its next version; return its number."""
    return _write(rows, root, None, lambda old, new: old + new)


def replace_partitions(rows: DataFrame, root: str, column: str, values: list, within: str = "id") -> int:
    """Replace the partitions of ``values`` with ``rows``, which have no others; those without rows become empty.

    A large partition is split over tasks by ranges of the column ``within``.
    """
    escape = rows.sparkSession._jvm.org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils.escapePathName
    gone = {f"{column}={escape(str(v))}" for v in values}
    return _write(rows, root, column, lambda old, new: [f for f in old if f.split("/")[1] not in gone] + new, within)


def read_folders(spark: SparkSession, root: str, schema: StructType, folders: list[str]) -> DataFrame:
    """The rows in some of a table's data folders."""
    if not folders:
        return spark.createDataFrame([], schema)
    paths = [f"{root}/{f}" for f in folders]
    return spark.read.schema(schema).option("basePath", root).parquet(*paths).select(*map(F.col, schema.names))


def read_table(spark: SparkSession, root: str, schema: StructType) -> DataFrame:
    """The newest version of a table, with its declared schema."""
    return read_folders(spark, root, schema, version_folders(spark, root))


def outdated_folders(spark: SparkSession, root: str) -> list[str]:
    """Data folders that the newest version doesn't name, whoever has written them."""
    current = set(version_folders(spark, root))
    found = []
    for run in folder_names(spark, root):
        if run.startswith(f"{RUN}=") and run not in current:
            parts = [f"{run}/{p}" for p in folder_names(spark, f"{root}/{run}") if "=" in p]
            found += [p for p in parts if p not in current] if current & set(parts) else [run]
    return found


def remove_outdated(spark: SparkSession, root: str) -> int:
    """Delete outdated data that this process has written; return how many bytes that frees.

    Call it when nobody reads older versions any more. What other processes left is listed by
    :func:`outdated_folders`.
    """
    freed = 0
    for folder in outdated_folders(spark, root):
        if _written.get(f"{root}/{folder.split('/')[0]}"):
            freed += size_of(spark, f"{root}/{folder}")
            remove_written(spark, f"{root}/{folder}")
    return freed
