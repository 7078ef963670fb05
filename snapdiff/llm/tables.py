"""Reading corpus tables, storing intermediate results, and walking Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.sources.storage import workspace

# Texts are handled in pieces of about this many bytes, so a batch of long texts stays small.
PIECE_BYTES = 4 << 20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder of Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the session's shared folder, in a folder for each value of ``by``, and read it back.

    Cuts the lineage: later steps read the files, whichever executors are lost meanwhile.
    """
    path = workspace(df.sparkSession, label)
    df.write.parquet(path, partitionBy=by)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)


def pieces(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into runs of rows whose ``column`` holds about ``PIECE_BYTES`` bytes.

    A single longer text is a piece of its own; no text is ever cut.
    """
    for batch in batches:
        start, held = 0, 0
        for row, value in enumerate(batch.column(column)):
            held += len(value.as_buffer() or b"") if value.is_valid else 0
            if held >= PIECE_BYTES:
                yield batch.slice(start, row + 1 - start)
                start, held = row + 1, 0
        if start < batch.num_rows:
            yield batch.slice(start)


def row_key(id_col: str, text: str) -> Column:
    """A number for a row's id and text. Rows that repeat both share it and are treated alike."""
    return F.xxhash64(F.col(id_col), F.col(text))
