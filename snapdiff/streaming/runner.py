"""Running a file stream through a batch function until the available input is consumed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def file_stream(
    spark: SparkSession, source: str, schema: StructType, files_per_batch: int = 1
) -> DataFrame:
    """Parquet files arriving in ``source`` as a stream, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source)
    )


def run_available(
    stream: DataFrame, apply: Callable[[DataFrame, int], None], checkpoint: str
) -> None:
    """Apply ``apply`` to every micro-batch of what is available now, then stop.

    ``checkpoint`` keeps the stream's progress; running again with the same folder picks up only
    files that arrived since.
    """
    query = (
        stream.writeStream.foreachBatch(apply)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"stream failed: {error}")
