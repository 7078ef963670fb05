"""Near-duplicate documents by MinHash bands, with odd sketches to verify candidates.

A document is its set of word shingles. Bands of MinHash values bring similar documents into common
buckets. An odd sketch folds a further sample of minima into a bitmap of parities; the population
count of two bitmaps' XOR estimates how much the sets differ, which sorts out most pairs of a
bucket. The rest, and all pairs with a small set, are confirmed on their full sets.

Documents with equal sets are handled as one. A bucket of any size is compared in blocks, two at a
time, and each comparison returns no more links than it takes to connect its documents, never all pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from snapdiff.llm.components import connected_components
from snapdiff.llm.tables import pieces, row_key, stored

WORDS = 5
# Documents are linked when 100 times their common shingles reach this share of all their shingles.
PERCENT = 75
# A link at the threshold is missed by all bands with a probability of (1 - 0.75^4)^32, 5 in a million.
BANDS, ROWS = 32, 4
# Bands that are compared before the others.
FIRST_BANDS = 4
# Minima in a sketch, its bits, and the estimate from which a pair is confirmed on full sets. The
# estimate's standard error is below 0.025 at the threshold.
SAMPLES, BITS, PLAUSIBLE = 512, 2048, 0.65
# Sets with fewer shingles are compared in full: one shared hash range would move their estimate too far.
LEAST_SKETCHED = 64
# Documents in a block, about. A task holds one or two blocks at a time.
BLOCK = 256
HUBS = 8
# Bits that mark which documents a comparison needs: 16 MB, whatever their number.
MARK_BITS = 1 << 27
# Words whose hashes a task remembers; it starts afresh when there are more.
REMEMBERED = 1_000_000

_rng = np.random.default_rng(75)
_WORD_FACTORS = _rng.integers(1, 2**63, WORDS, np.uint64) | np.uint64(1)
_FACTORS = _rng.integers(1, 2**32, BANDS * ROWS, np.uint32) | np.uint32(1)
_SHIFTS = _rng.integers(0, 2**32, BANDS * ROWS, np.uint32)


class WordHashes(dict):
    """The hash of each word, computed when it is first met."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: str | None, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the shingles of ``text``; A to Z count as lower case.

    Words are split at ASCII white space. A text of fewer words than a shingle has one shingle, all of
    its words; one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    size = min(WORDS, len(h))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        total += h[i : len(h) - size + 1 + i] * _WORD_FACTORS[i]
    return np.unique(_mixed(total))


def band_keys(held: np.ndarray) -> np.ndarray:
    """One bucket number for each band of MinHash values of a set of shingle hashes."""
    low = held.astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(low), 2048):
        np.minimum(least, (low[i : i + 2048, None] * _FACTORS + _SHIFTS).min(axis=0), out=least)
    key = np.arange(BANDS, dtype=np.uint64)
    for column in least.reshape(BANDS, ROWS).T:
        key = _mixed(key * np.uint64(0x9E3779B97F4A7C15) + column)
    return key.view(np.int64)


def odd_sketch(held: np.ndarray) -> np.ndarray:
    """The parity bitmap of a set's smallest hash in each of ``SAMPLES`` ranges; ``held`` is sorted."""
    ranges = held >> np.uint64(64 - SAMPLES.bit_length() + 1)
    first = held[np.flatnonzero(np.append(True, ranges[1:] != ranges[:-1]))]
    return np.packbits(np.bincount(_mixed(first) & np.uint64(BITS - 1), minlength=BITS) & 1)


def estimates(sketches: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Estimated similarity of every two sets, from their sketches and sizes.

    Of the hash ranges that either set reaches, those where both have the same minimum. How many
    ranges they reach depends on the similarity itself; it is taken at ``PLAUSIBLE``, where the
    estimate decides.
    """
    words = sketches.view(np.uint64)
    apart = np.zeros((len(words), len(words)))
    for column in words.T:
        apart += np.bitwise_count(column[:, None] ^ column)
    apart = -BITS / 2 * np.log(np.maximum(1 - 2 * apart / BITS, 1e-3))
    filled = SAMPLES * -np.expm1(-sizes / SAMPLES)
    either = SAMPLES * -np.expm1(-(sizes[:, None] + sizes) / (1 + PLAUSIBLE) / SAMPLES)
    return (filled[:, None] + filled - apart) / 2 / either


def are_similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether two sorted sets of distinct hashes are linked."""
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    both = np.sort(np.concatenate((a, b)), kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= PERCENT * (len(both) - common)


def block_links(
    nodes: np.ndarray, sketches: np.ndarray, sets: list[np.ndarray], parts: np.ndarray, blocks: np.ndarray
) -> list[tuple[int, int]]:
    """Links that connect all documents that confirmed links connect, the likeliest first.

    Documents with equal ``parts`` are connected already. Of two ``blocks``, documents are compared with
    those of the other block, and within the first if the second is the next one: each block has one next.
    """
    sizes = np.array([len(s) for s in sets], float)
    part = np.unique(parts, return_inverse=True)[1]
    low, high = blocks.min(), blocks.max()
    wanted = (blocks[:, None] != blocks) | ((blocks == low) & (high - low <= 1))
    estimated = estimates(sketches, sizes)
    small = (sizes < LEAST_SKETCHED) & (100 * sizes[:, None] >= PERCENT * sizes) & (100 * sizes >= PERCENT * sizes[:, None])
    a, b = np.nonzero(np.triu(((estimated >= PLAUSIBLE) | small) & wanted & (part[:, None] != part), 1))
    order = np.argsort(-estimated[a, b], kind="stable")
    a, b = a[order], b[order]
    links = []
    while len(a):
        i, j = int(a[0]), int(b[0])
        if are_similar(sets[i], sets[j]):
            links.append((int(nodes[i]), int(nodes[j])))
            part[part == part[j]] = part[i]
            apart = part[a] != part[b]
            a, b = a[apart], b[apart]
        else:
            a, b = a[1:], b[1:]
    return links


def signatures(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """Per document: row (a number of its own), key (its ``row_key``), id, n_shingles, set_key, bands,
    sketch and shingles.

    ``shingles`` keeps 32 bits of each hash. Two documents of a thousand shingles have a chance of 1
    in 4,000 that this changes their common count, by one.
    """
    id_type = docs.schema[id_col].dataType

    def sign(batches):
        hashes = WordHashes()
        for batch in pieces(batches, "text"):
            sets = [shingles(t, hashes) for t in batch.column("text").to_pylist()]
            rest = {
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "set_key": pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                "bands": pa.array([band_keys(s) if len(s) else None for s in sets], pa.list_(pa.int64())),
                "sketch": pa.array([odd_sketch(s).tobytes() if len(s) else None for s in sets], pa.binary()),
                "shingles": pa.array([np.unique(s.astype(np.uint32)).tobytes() for s in sets], pa.binary()),
            }
            same = {c: batch.column(c) for c in ("row", "key", "id")}
            yield pa.RecordBatch.from_pydict(same | rest)

    schema = (
        T.StructType()
        .add("row", "long")
        .add("key", "long")
        .add("id", id_type)
        .add("n_shingles", "long")
        .add("set_key", "binary")
        .add("bands", T.ArrayType(T.LongType()))
        .add("sketch", "binary")
        .add("shingles", "binary")
    )
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"),
        row_key(id_col, text).alias("key"),
        F.col(id_col).alias("id"),
        F.col(text).alias("text"),
    )
    return stored(rows.mapInArrow(sign, schema), "signatures")


def _needed(payload: DataFrame, members: DataFrame) -> DataFrame:
    """``payload`` without most of the nodes that aren't among ``members``, so that they aren't shuffled.

    Members are marked by hash in bitmaps of ``MARK_BITS`` bits in total. Nodes that share a bit with a member
    stay too; the join that follows drops them.
    """
    bit = F.pmod(F.xxhash64("node"), F.lit(MARK_BITS)) + 1
    part, at = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    marks = members.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(at).alias("marks"))
    byte = F.conv(F.hex(F.substring("marks", F.floor(at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = F.call_function("shiftright", byte, (at % 8).cast("int")).bitwiseAND(1) == 1
    return payload.withColumn("part", part).join(F.broadcast(marks), "part").where(marked).select(payload.columns)


def _linked(members: DataFrame, payload: DataFrame) -> DataFrame:
    """Confirmed links (a, b) among the ``members`` (bucket, first, second, block, node, root).

    Those with equal bucket, first and second are compared, as ``block_links`` says; root is their part.
    """
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def compare(table: pa.Table) -> pa.Table:
        nodes, parts, blocks = (table.column(c).to_numpy() for c in ("node", "root", "block"))
        sketches = np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(nodes), -1)
        sets = [np.frombuffer(s, np.uint32) for s in table.column("shingles").to_pylist()]
        links = block_links(nodes, sketches, sets, parts, blocks)
        return pa.table([[x[0] for x in links], [x[1] for x in links]], schema=schema)

    # Without the hint, whether sets are shuffled would depend on the size of the corpus.
    full = members.join(_needed(payload, members).hint("merge"), "node")
    return full.groupBy("bucket", "first", "second").applyInArrow(compare, from_arrow_schema(schema))


def similar_links(nodes: DataFrame, signed: DataFrame) -> DataFrame:
    """Links (a, b) that connect what is similar among ``nodes``, which are rows of ``signed``.

    The first bands connect most of what belongs together. Of the other bands, only buckets with documents
    that are still apart are compared, so a large group's sets aren't shuffled for each of its bands.
    """
    signed = signed.withColumnRenamed("row", "node")
    banded = nodes.join(signed.select("node", "bands").hint("merge"), "node").select(
        "node", F.posexplode("bands").alias("band", "bucket")
    )
    # Bands often bring the same documents together; one bucket of each such set is enough.
    buckets = (
        banded.groupBy("bucket")
        .agg(F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("who"), F.min("band").alias("band"))
        .where("size > 1")
        .groupBy("size", "who")
        .agg(F.min_by("bucket", F.struct("band", "bucket")).alias("bucket"))
    )
    chunks = F.ceil(F.col("size") / BLOCK)
    members = stored(
        banded.join(buckets.drop("who"), "bucket").select(
            "bucket", "band", "node", chunks.alias("chunks"), F.pmod(F.xxhash64("node"), chunks).alias("chunk")
        ),
        "buckets",
    )
    payload = signed.select("node", "sketch", "shingles")
    # A few members of a large bucket, drawn by hash, take part in all of its chunks and tie them.
    drawn = F.pmod(F.xxhash64("node", F.lit(1)), F.ceil(F.col("chunks") * BLOCK / HUBS)) == 0
    links = stored(_linked(_in_chunks(members.where(F.col("band") < FIRST_BANDS), drawn), payload), "links")
    # Documents that are in their bucket's main part need no further comparison with each other.
    rest = members.where((F.col("band") >= FIRST_BANDS) | (F.col("chunks") > 1))
    placed = stored(
        rest.join(connected_components(links), "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root")),
        "buckets",
    )
    compared = stored(_in_pairs_of_blocks(placed), "apart")
    return links.unionByName(stored(_linked(compared, payload), "links"))


def _in_chunks(members: DataFrame, which: Column) -> DataFrame:
    """Each member in its own chunk, and those that are ``which`` in all chunks of their bucket."""
    everywhere = F.sequence(F.lit(0).cast("long"), F.col("chunks") - 1)
    chunks = F.when((F.col("chunks") > 1) & which, everywhere).otherwise(F.array("chunk"))
    alone = members.select("bucket", "node", F.col("node").alias("root"), F.explode(chunks).alias("first"))
    return alone.withColumns({"second": F.col("first"), "block": F.col("first")})


def _in_pairs_of_blocks(placed: DataFrame) -> DataFrame:
    """Members (bucket, node, root) in all pairs of blocks in which they meet members of other parts.

    The blocks of documents outside the bucket's main part come first and meet every other block. Those of the
    main part don't meet each other. Buckets of one part are left out.
    """
    parts = (
        placed.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(F.max_by("root", F.struct("count", "root")).alias("main"), F.max("count").alias("most"), F.sum("count").alias("size"))
        .where("size > most")
        .select("bucket", "main", F.ceil((F.col("size") - F.col("most")) / BLOCK).alias("others"), F.ceil(F.col("most") / BLOCK).alias("mains"))
    )
    apart, hashed = F.col("root") != F.col("main"), F.xxhash64("node")
    block = F.when(apart, F.pmod(hashed, "others")).otherwise(F.col("others") + F.pmod(hashed, "mains"))
    last = F.when(apart, F.col("others") + F.col("mains")).otherwise(F.col("others")) - 1
    meets = F.filter(F.sequence(F.lit(0).cast("long"), last), lambda i: i != F.col("block"))
    return (
        placed.join(parts, "bucket")
        .withColumn("block", block)
        .select("bucket", "node", "root", "block", F.explode(meets).alias("other"))
        .select("bucket", "node", "root", "block", F.least("block", "other").alias("first"), F.greatest("block", "other").alias("second"))
    )


def _components(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """key, id, n_shingles and component_id of each document."""
    signed = signatures(docs, id_col, text)
    sets = signed.where("n_shingles > 0").groupBy("set_key")
    groups = stored(sets.agg(F.min("row").alias("node"), F.min("id").alias("first_id")), "groups")
    roots = stored(connected_components(similar_links(groups.select("node"), signed)), "roots")
    rooted = groups.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = rooted.join(least, "root").select("set_key", "component_id")
    return (
        signed.select("key", "id", "n_shingles", "set_key")
        .join(labels, "set_key", "left")
        .select("key", "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id_col``, n_shingles, component_id, kept.

    component_id is the smallest id among the documents that links connect, itself included. Texts
    without words (null, empty, white space) are linked with nothing. Rows that repeat an id and
    text share a component. A document without an id is kept only if no linked one has an id.
    """
    return _components(docs, id_col, text).select(
        F.col("id").alias(id_col),
        "n_shingles",
        "component_id",
        F.col("id").eqNullSafe(F.col("component_id")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """The kept documents, as they are. Of rows that repeat both id and text, one stays."""
    kept = _components(docs, id_col, text).where(F.col("id").eqNullSafe(F.col("component_id"))).select(F.col("key").alias("_key"))
    return (
        docs.withColumn("_key", row_key(id_col, text)).join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
    )
