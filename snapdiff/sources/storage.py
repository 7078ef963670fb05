"""Where jobs write: folders under the cluster's shared checkpoint location."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


def shared_root(spark: SparkSession) -> str:
    """The shared folder the session names in ``spark.checkpoint.dir``.

    Jobs that need scratch space or a default output location write there, never to a folder
    local to one machine, so a lost executor or a restarted driver still finds the data.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return root.rstrip("/")


def workspace(spark: SparkSession, label: str) -> str:
    """A new, unused folder name under the shared root for one run of a job."""
    return f"{shared_root(spark)}/snapdiff/{label}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what lies in a folder; none if there is no such folder."""
    fs, hpath = _fs_path(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes of all files in a folder."""
    fs, hpath = _fs_path(spark, path)
    return fs.getContentSummary(hpath).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file as a whole."""
    fs, hpath = _fs_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_new_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file in one step; False, and nothing written, if there is one already."""
    folder, _, name = path.rpartition("/")
    fs, hpath = _fs_path(spark, path)
    _, draft = _fs_path(spark, f"{folder}/new-{name}-{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    if not fs.exists(hpath) and fs.rename(draft, hpath):
        return True
    fs.delete(draft, False)
    return False


def has_partition_dirs(spark: SparkSession, path: str, column: str) -> bool:
    """Whether ``path`` is a folder laid out as ``column=value`` partitions."""
    fs, hpath = _fs_path(spark, path)
    if not fs.exists(hpath) or not fs.getFileStatus(hpath).isDirectory():
        return False
    return any(s.getPath().getName().startswith(f"{column}=") for s in fs.listStatus(hpath))


def remove_written(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself has written in this run."""
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


def empty_partitions(
    spark: SparkSession, path: str, schema: StructType, partitions: list[dict[str, str]]
) -> None:
    """Replace partitions of the Parquet table at ``path`` with empty ones.

    Each partition names all partition columns with their values as text. A write of rows can't do this,
    since it replaces only partitions for which it has rows.
    """
    if not partitions:
        return
    keys = list(partitions[0])
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    nothing = ", ".join(
        f"CAST(NULL AS {f.dataType.simpleString()}) AS `{f.name}`" for f in schema.fields if f.name not in keys
    )
    name = f"snapdiff_{uuid.uuid4().hex}"
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet "
        f"PARTITIONED BY ({', '.join(f'`{k}`' for k in keys)}) LOCATION '{path}'"
    )
    kinds = {f.name: f.dataType.simpleString() for f in schema.fields}
    try:
        for values in partitions:
            spec = ", ".join(f"`{k}` = {_literal(v, kinds[k])}" for k, v in values.items())
            spark.sql(f"INSERT OVERWRITE TABLE {name} PARTITION ({spec}) SELECT {nothing} WHERE false")
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")


def _literal(value: str, kind: str) -> str:
    text = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{text}'" if kind == "string" else f"{kind} '{text}'"
