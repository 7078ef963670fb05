"""Exact deduplication by two-pass Bloom filtering.

The first pass counts, in a Bloom filter that tells "once" from "more than once", which digests may
repeat. The second pass sends only those rows through a shuffle; all others are unique and pass
straight through. Only digests and ids move, never texts.

One filter serves a bounded number of rows. More rows are divided by digest into ranges, and each range has its own filter.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapdiff.llm.tables import stored

# Bits per row, and the bound on a filter: 2^28 bits are 32 MB, for 17 million rows.
BITS_PER_ROW = 16
MAX_BITS = 1 << 28
PROBES = 4
# Filters are merged in segments of this many bits.
SEGMENT_BITS = 1 << 13


def _slots(digests: pa.Array, bits: int) -> np.ndarray:
    """The filter's slots for each digest, one row per digest: its leading 32-bit words."""
    raw = np.frombuffer(b"".join(d[: 4 * PROBES] for d in digests.to_pylist()), "<u4")
    return raw.reshape(-1, PROBES).astype(np.int64) & (bits - 1)


def repeat_filter(digests: DataFrame, digest: str, bits: int) -> np.ndarray:
    """Bits set by at least two rows, as packed bytes: a digest seen twice has all of its bits set."""

    def count_bits(batches):
        seen = np.zeros(bits, np.uint8)
        for batch in batches:
            slots, times = np.unique(_slots(batch.column(digest), bits), return_counts=True)
            seen[slots] = np.minimum(seen[slots] + np.minimum(times, 2), 2)
        for k in np.flatnonzero(seen.reshape(-1, SEGMENT_BITS).any(axis=1)).tolist():
            part = seen[k * SEGMENT_BITS : (k + 1) * SEGMENT_BITS]
            yield pa.RecordBatch.from_pydict(
                {
                    "segment": pa.array([k], pa.int32()),
                    "once": [np.packbits(part).tobytes()],
                    "twice": [np.packbits(part > 1).tobytes()],
                }
            )

    def merge(key, parts):
        once = twice = np.zeros(SEGMENT_BITS // 8, np.uint8)
        for a, b in zip(parts.column("once").to_pylist(), parts.column("twice").to_pylist(), strict=True):
            a, b = np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)
            twice, once = twice | b | (once & a), once | a
        return pa.table({"segment": pa.array([key[0].as_py()], pa.int32()), "twice": [twice.tobytes()]})

    parts = digests.select(digest).mapInArrow(count_bits, "segment int, once binary, twice binary")
    merged = parts.groupBy("segment").applyInArrow(merge, "segment int, twice binary")
    packed = np.zeros(bits // 8, np.uint8)
    for row in merged.collect():
        at = row["segment"] * SEGMENT_BITS // 8
        packed[at : at + SEGMENT_BITS // 8] = np.frombuffer(row["twice"], np.uint8)
    return packed


def _probed(rows: DataFrame, bits: int) -> DataFrame:
    """``rows`` (id, digest) with ``maybe``: whether the digest may occur again among them."""
    repeated = rows.sparkSession.sparkContext.broadcast(repeat_filter(rows, "digest", bits))

    def probe(batches):
        packed = repeated.value
        for batch in batches:
            slots = _slots(batch.column("digest"), bits)
            hit = (packed[slots >> 3] >> (7 - (slots & 7)).astype(np.uint8) & 1).all(axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(hit)], names=["id", "digest", "maybe"])

    schema = T.StructType([*rows.schema, T.StructField("maybe", T.BooleanType())])
    found = stored(rows.mapInArrow(probe, schema), "probed")
    # The rows are written, so no task needs this filter again.
    repeated.destroy()
    return found


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id_col``, keep_id, group_size, kept, text_sha256.

    Texts are equal when all their bytes are; null counts as the empty text, and empty texts are
    equal to each other. Of equal texts, the one with the largest id stays. A null id is smaller
    than any other. Rows that repeat both id and text count as members of their group, and each
    of them is returned and kept or dropped alike.
    """
    digest = F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    wanted = BITS_PER_ROW * docs.count()
    ranges = -(-wanted // MAX_BITS) or 1
    bits = SEGMENT_BITS
    while bits < min(wanted // ranges, MAX_BITS):
        bits *= 2
    # Filters use the digest's first half, so ranges are made of its last bytes.
    of = F.pmod(F.conv(F.hex(F.substring(digest, 29, 4)), 16, 10).cast("long"), F.lit(ranges)).cast("int")
    rows = stored(docs.select(F.col(id_col).alias("id"), digest.alias("digest"), of.alias("range")), "digests", by="range")
    parts = [_probed(rows.where(F.col("range") == k).drop("range"), bits) for k in range(ranges)]
    probed = reduce(DataFrame.unionByName, parts)
    single = probed.where(~F.col("maybe")).select(
        "id", "digest", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size")
    )
    again = probed.where("maybe").drop("maybe")
    groups = again.groupBy("digest").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    return (
        single.unionByName(again.join(groups, "digest"))
        .select(
            F.col("id").alias(id_col),
            "keep_id",
            "group_size",
            F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )
