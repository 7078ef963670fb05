"""The stored history table: one partition per snapshot day, tag and hash.

Partitioning by ``(sg_image_day, sg_image_tag, sg_image_hash)`` gives every loaded snapshot its own
folder, also where two snapshots of a day have the same tag.
Writes use dynamic partition overwrite: Spark stages each task's files and replaces exactly the
partitions the job produced when it commits, so

* a snapshot is visible whole or not at all (a failed job leaves only staging files, which
  readers ignore), and
* replaying a load replaces that snapshot's partition instead of duplicating its rows.

Time cutoffs also prune on ``sg_image_day`` (see :func:`snapdiff.functions.timeaxis.after`).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.schema import HISTORY_SCHEMA, IMAGE_CREATED, IMAGE_DAY, IMAGE_HASH, IMAGE_TAG
from snapdiff.sources.storage import empty_partitions, path_exists
from snapdiff.sources.tables import PARTITIONED_HISTORY_SCHEMA, read_history


def write_history(rows: DataFrame, path: str, cluster: bool = False) -> None:
    """Write history rows into ``path``, replacing only the partitions they fall in.

    Appends keep the input's parallelism: no shuffle before the write. A full rewrite passes
    ``cluster`` to range-partition the rows by day, tag and id first, so each task writes a
    contiguous slice of few partitions and a large snapshot is still split over many tasks.
    """
    out = rows.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in HISTORY_SCHEMA.fields]
    ).withColumn(IMAGE_DAY, F.to_date(IMAGE_CREATED))
    if cluster:
        spread = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        out = out.repartitionByRange(spread, IMAGE_DAY, IMAGE_TAG, IMAGE_HASH, "id")
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(IMAGE_DAY, IMAGE_TAG, IMAGE_HASH)
        .parquet(path)
    )


def remove_snapshot(spark: SparkSession, path: str, created: datetime) -> None:
    """Take all rows of the snapshot instant ``created`` out of the stored history.

    Only the partitions that hold such rows are replaced. Running it again finds nothing left to remove.
    """
    keys = [IMAGE_DAY, IMAGE_TAG, IMAGE_HASH]
    of_day = read_history(spark, path).where(F.col(IMAGE_DAY) == F.lit(created.date()))
    gone = F.col(IMAGE_CREATED) == F.lit(created.isoformat(sep=" ")).cast("timestamp_ntz")
    # One snapshot has a handful of tags and hashes.
    hit = [tuple(r) for r in of_day.where(gone).select(*keys).distinct().collect()]
    if not hit:
        return
    touched = F.broadcast(spark.createDataFrame([h[1:] for h in hit], f"{IMAGE_TAG} STRING, {IMAGE_HASH} STRING"))
    rest = of_day.where(~gone).join(touched, [IMAGE_TAG, IMAGE_HASH], "left_semi").checkpoint()
    still = {tuple(r) for r in rest.select(*keys).distinct().collect()}
    write_history(rest, path)
    emptied = [dict(zip(keys, map(str, h))) for h in hit if h not in still]
    empty_partitions(spark, path, PARTITIONED_HISTORY_SCHEMA, emptied)


def ensure_history_table(spark: SparkSession, path: str, table_name: str | None = None) -> bool:
    """Create the empty history table at ``path`` unless it exists; True if it was created.

    An existing table keeps its rows and schema. With ``table_name`` (``namespace.table``) the
    namespace and a table over ``path`` are also registered in the session catalog when absent, and
    the table is brought up to date with the snapshots loaded so far. Call this again after a load to
    see its rows in the catalog's table.
    """
    created = False
    if not path_exists(spark, path):
        write_history(spark.createDataFrame([], HISTORY_SCHEMA), path)
        created = True
    if table_name:
        namespace, _, table = table_name.rpartition(".")
        if namespace:
            parent = path.rstrip("/").rpartition("/")[0]
            spark.sql(f"CREATE NAMESPACE IF NOT EXISTS `{namespace}` LOCATION '{parent}'")
        if not spark.catalog.tableExists(table_name):
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in HISTORY_SCHEMA.fields)
            spark.sql(
                f"CREATE TABLE {table_name} ({cols}, `{IMAGE_DAY}` date) USING parquet "
                f"PARTITIONED BY (`{IMAGE_DAY}`, `{IMAGE_TAG}`, `{IMAGE_HASH}`) LOCATION '{path}'"
            )
        spark.catalog.recoverPartitions(table_name)
    return created


def history_schema_rows(spark: SparkSession, path: str) -> DataFrame:
    """The history table's columns as rows: ``position, column_name, data_type``.

    They are those of the stored files, in the declared order with any others behind. A table without
    files has the declared ones.
    """
    found = {f.name: f.dataType for f in HISTORY_SCHEMA.fields}
    if not read_history(spark, path).isEmpty():
        stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields if f.name != IMAGE_DAY}
        # Folder names hold these as text, whatever it looks like.
        stored |= {c: found[c] for c in (IMAGE_TAG, IMAGE_HASH) if c in stored}
        found = {c: stored[c] for c in (*(c for c in found if c in stored), *(c for c in stored if c not in found))}
    rows = [(i + 1, name, kind.simpleString()) for i, (name, kind) in enumerate(found.items())]
    return spark.createDataFrame(rows, "position INT, column_name STRING, data_type STRING")
