"""Phrases whose words occur together more often than apart, counted exactly in counting quotient filters.

Texts are read once, into chunks: each holds the words of one language as numbers of its own, and how often each
word occurs. Added up, these counts give the vocabulary of frequent words, which are numbered across all languages.
Only phrases of frequent words can be frequent.

A phrase of two or three word numbers is packed into one key. An invertible permutation spreads the keys evenly and
splits each into a quotient and a remainder. A filter keeps the remainders sorted by quotient, with a counter each;
quotients are stored once per run. As the whole remainder is kept and the permutation can be undone, nothing is
lost. Every chunk gives one filter for each range of quotients. Those of a range are merged in one task; there are
as many ranges as keep this small. What is frequent is unpacked, scored and ranked by Spark.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.frames import broadcast_if_small
from snapdiff.llm.tables import pieces, stored

# A phrase counts once it occurs this often; one that mostly occurs within a longer one isn't listed.
LEAST = 10
MOSTLY_PERCENT = 50
SCALE = 1_000_000
BEST = 2000
UNKNOWN_LANG = "und"
CHUNK_BYTES = 16 << 20
# Phrases in a range of quotients, all chunks together.
RANGE_PHRASES = 2_000_000
# What separates pieces of text. A lone full stop stands for any of them among the words.
BREAKS = r"[.,;:!?\n-\r]"
BREAK = "."
ROUNDS = 4
CODEC = "zstd"


def pack(numbers: np.ndarray, width: int) -> bytes:
    """Numbers as compressed bytes, all first bytes before all second ones."""
    planes = numbers.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T
    return pa.compress(np.ascontiguousarray(planes), codec=CODEC, asbytes=True) if len(numbers) else b""


def unpack(held: bytes, size: int, width: int) -> np.ndarray:
    """What :func:`pack` was given."""
    out = np.zeros((size, 8), np.uint8)
    if size:
        planes = np.frombuffer(pa.decompress(held, decompressed_size=size * width, codec=CODEC), np.uint8)
        out[:, :width] = planes.reshape(width, size).T
    return out.view("<u8").ravel()


def _mix(x: np.ndarray, salt: int, bits: int) -> np.ndarray:
    """A scrambled number of ``bits`` bits for each of ``x``."""
    x = (x + np.uint64(salt + 1)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return (x ^ (x >> np.uint64(32))) & np.uint64((1 << bits) - 1)


def permute(quotient: np.ndarray, remainder: np.ndarray, bits: int, back: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Spread keys of ``bits`` + 2 * ``bits`` bits evenly; ``back`` undoes it."""
    for salt in reversed(range(ROUNDS)) if back else range(ROUNDS):
        if salt % 2:
            remainder = remainder ^ _mix(quotient, salt, 2 * bits)
        else:
            quotient = quotient ^ _mix(remainder, salt, bits)
    return quotient, remainder


def counted(quotient: np.ndarray, remainder: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, with the sum of their counts (or how often they occur)."""
    order = np.lexsort((remainder, quotient))
    quotient, remainder = quotient[order], remainder[order]
    new = np.ones(len(order), bool)
    new[1:] = (quotient[1:] != quotient[:-1]) | (remainder[1:] != remainder[:-1])
    at = np.flatnonzero(new)
    if counts is None:
        sums = np.diff(at, append=len(order)).astype(np.uint64)
    else:
        sums = np.add.reduceat(counts[order], at) if len(at) else counts[:0]
    return quotient[at], remainder[at], sums


def write_filter(quotient: np.ndarray, remainder: np.ndarray, counts: np.ndarray, bits: int) -> dict:
    """A filter of sorted distinct keys: gaps between quotients, lengths of their runs, remainders, counters."""
    runs = np.flatnonzero(np.diff(quotient, prepend=quotient[:1] + np.uint64(1)))
    return {
        "keys": len(quotient),
        "runs": len(runs),
        "gaps": pack(np.diff(quotient[runs], prepend=np.uint64(0)), 4),
        "lengths": pack(np.diff(runs, append=len(quotient)), 4),
        "remainders": pack(remainder, (2 * bits + 7) // 8),
        "counts": pack(counts, 8),
    }


def read_filter(held: dict, bits: int) -> tuple[np.ndarray, ...]:
    """The keys and counts of a filter."""
    heads = np.cumsum(unpack(held["gaps"], held["runs"], 4), dtype=np.uint64)
    quotient = np.repeat(heads, unpack(held["lengths"], held["runs"], 4).astype(np.int64))
    width = (2 * bits + 7) // 8
    return quotient, unpack(held["remainders"], held["keys"], width), unpack(held["counts"], held["keys"], 8)


FILTER = "keys long, runs long, gaps binary, lengths binary, remainders binary, counts binary"
CHUNK = "lang string, words array<string>, counts array<long>, length long, numbers binary"


def _chunk(lang: str, texts: list[pa.Array]) -> pa.RecordBatch:
    """Words of these texts, most frequent first, and the texts as numbers of words."""
    text = pc.ascii_lower(pa.chunked_array(texts).combine_chunks())
    text = pc.replace_substring_regex(text, BREAKS, f" {BREAK} ")
    ended = pc.binary_join_element_wise(text, pa.scalar(f" {BREAK}", text.type), pa.scalar("", text.type))
    words = pc.ascii_split_whitespace(ended).flatten()
    words = words.filter(pc.not_equal(words, pa.scalar("", words.type))).dictionary_encode()
    counts = np.bincount(words.indices.to_numpy(), minlength=len(words.dictionary))
    order = np.argsort(-counts, kind="stable")
    rank = np.empty_like(order)
    rank[order] = np.arange(len(order))
    columns = [lang], [words.dictionary.take(pa.array(order)).cast(pa.string())], [counts[order]]
    numbers = rank[words.indices.to_numpy()]
    return pa.RecordBatch.from_arrays(
        [
            pa.array(columns[0], pa.string()),
            pa.ListArray.from_arrays(pa.array([0, len(order)], pa.int32()), columns[1][0]),
            pa.array(columns[2], pa.list_(pa.int64())),
            pa.array([len(numbers)], pa.int64()),
            pa.array([pack(numbers, 4)], pa.binary()),
        ],
        ["lang", "words", "counts", "length", "numbers"],
    )


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: dict[str, list[pa.Array]] = {}
    size = 0
    for piece in pieces(batches, "text"):
        langs = piece.column("lang")
        for lang in langs.unique().to_pylist():
            texts = piece.column("text").filter(pc.equal(langs, pa.scalar(lang, langs.type))).cast(pa.large_string())
            held.setdefault(lang, []).append(texts)
            size += texts.nbytes
        if size >= CHUNK_BYTES:
            yield from (_chunk(*h) for h in held.items())
            held, size = {}, 0
    yield from (_chunk(*h) for h in held.items())


def _number(words: DataFrame) -> DataFrame:
    """Add ``number``, from 1 on without gaps: by partition, and within each."""
    parts = stored(words.withColumns({"part": F.spark_partition_id(), "row": F.monotonically_increasing_id()}), "words")
    # One row per partition.
    sizes = parts.groupBy("part").agg(F.count("*").alias("size"), F.min("row").alias("first"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "first", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("start"))
    number = F.col("start") + F.col("row") - F.col("first") + 1
    return stored(parts.join(F.broadcast(starts), "part").select(*words.columns, number.alias("number")), "vocabulary")


def phrase_counts(chunks: DataFrame, vocabulary: DataFrame, least: int) -> DataFrame:
    """Phrases of two or three words that occur at least ``least`` times: w1, w2, w3 (0 if none) and a."""
    size, words = vocabulary.agg(F.count("*"), F.coalesce(F.sum("f"), F.lit(0))).first()
    bits = max(int(size).bit_length(), 1)
    if bits > 32:
        raise ValueError("more than 4 billion frequent words; raise the least count")
    range_bits = min(bits, int(2 * words // RANGE_PHRASES).bit_length())
    spread = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                known = batch.column("known")[row].values
                place, number = (known.field(i).to_numpy(zero_copy_only=False) for i in range(2))
                number_of = np.zeros(int(place.max()) + 2, np.uint64)
                number_of[place] = number
                length = batch.column("length")[row].as_py()
                local = unpack(batch.column("numbers")[row].as_py(), length, 4)
                # Words without a number are rare ones or breaks; no phrase goes across.
                w = number_of[np.minimum(local, np.uint64(len(number_of) - 1)).astype(np.int64)]
                w = np.concatenate([w, np.zeros(2, np.uint64)])
                first, second, third = w[:-2], w[1:-1], w[2:]
                two = (first > 0) & (second > 0)
                three = two & (third > 0)
                shift = np.uint64(bits)
                heads = np.concatenate([first[two], first[three]])
                tails = np.concatenate([second[two] << shift, (second[three] << shift) | third[three]])
                quotient, remainder, n = counted(*permute(heads, tails, bits))
                ranges = (quotient >> np.uint64(bits - range_bits)).astype(np.int64)
                cuts = np.flatnonzero(np.diff(ranges, prepend=-1))
                out = [
                    {"range": int(ranges[a]), **write_filter(quotient[a:b], remainder[a:b], n[a:b], bits)}
                    for a, b in zip(cuts, [*cuts[1:], len(ranges)], strict=True)
                ]
                if out:
                    yield pa.RecordBatch.from_pylist(out)

    def merge(filters: pd.DataFrame) -> pd.DataFrame:
        held = [read_filter(f, bits) for f in filters.to_dict("records")]
        quotient, remainder, n = counted(*(np.concatenate(c) for c in zip(*held, strict=True)))
        often = n >= least
        heads, tails = permute(quotient[often], remainder[often], bits, back=True)
        mask = np.uint64((1 << bits) - 1)
        return pd.DataFrame(
            {"w1": heads, "w2": tails >> np.uint64(bits), "w3": tails & mask, "a": n[often]}, dtype=np.int64
        )

    # A word occurs once in a chunk's list, so frequent words are no larger groups than others.
    places = chunks.select("chunk", "lang", F.posexplode("words").alias("place", "word"))
    known = (
        places.join(vocabulary.select("lang", "word", "number"), ["lang", "word"])
        .groupBy("chunk")
        .agg(F.collect_list(F.struct("place", "number")).alias("known"))
    )
    numbered = chunks.select("chunk", "length", "numbers").repartition(spread, "chunk").join(known, "chunk")
    filters = numbered.select("length", "numbers", "known").mapInArrow(count, f"range long, {FILTER}")
    merged = filters.repartition(spread, "range").groupBy("range").applyInPandas(merge, "w1 long, w2 long, w3 long, a long")
    return stored(merged, "phrases")


def _score(a: Column, left: Column, right: Column) -> Column:
    a, left, right = (c.cast("decimal(19,0)") for c in (a, left, right))
    return F.call_function("div", a * a * F.lit(SCALE).cast("decimal(7,0)"), left * right)


def phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: lang, rank, phrase, a, l, r, n and score.

    ``a`` is how often the phrase occurs within pieces between punctuation marks, ``l`` and ``r`` its two parts, cut
    where the score is least, and ``n`` the number of the language's words. The score is ``a * a / (l * r)`` in
    millionths. A null language counts as ``und`` and a null text as empty. Repeated rows count each time. Ties go to
    the more frequent phrase, then by code point. An empty table has no phrases.
    """
    given = docs.select(F.coalesce(lang, F.lit(UNKNOWN_LANG)).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))
    chunks = stored(given.mapInArrow(_read, CHUNK).withColumn("chunk", F.monotonically_increasing_id()), "chunks")
    each = chunks.select("lang", F.explode(F.arrays_zip("words", "counts")).alias("w"))
    words = each.groupBy("lang", F.col("w.words").alias("word")).agg(F.sum("w.counts").alias("f")).where(F.col("word") != BREAK)
    totals = each.where(F.col("w.words") != BREAK).groupBy("lang").agg(F.sum("w.counts").alias("n"))
    vocabulary = _number(words.where(F.col("f") >= least))
    counts = phrase_counts(chunks, vocabulary, least)

    def word(i: int) -> DataFrame:
        return vocabulary.select(F.col("number").alias(f"w{i}"), F.col("word").alias(f"t{i}"), F.col("f").alias(f"f{i}"))

    pairs, triples = counts.where("w3 = 0").drop("w3"), counts.where("w3 > 0")
    longer = triples.select("w1", "w2", "a").unionByName(triples.select(F.col("w2").alias("w1"), F.col("w3").alias("w2"), "a"))
    within = longer.groupBy("w1", "w2").agg(F.max("a").alias("longer"))
    # A pair that mostly occurs within a longer phrase isn't listed.
    own = F.coalesce(100 * F.col("longer") < MOSTLY_PERCENT * F.col("a"), F.lit(True))
    of_two = (
        pairs.join(within, ["w1", "w2"], "left")
        .where(own)
        .join(word(1), "w1")
        .join(word(2), "w2")
        .select("w1", F.concat_ws(" ", "t1", "t2").alias("phrase"), "a", F.col("f1").alias("l"), F.col("f2").alias("r"))
        .withColumn("score", _score(F.col("a"), F.col("l"), F.col("r")))
    )
    starts = pairs.withColumnRenamed("a", "f12")
    ends = pairs.select(F.col("w1").alias("w2"), F.col("w2").alias("w3"), F.col("a").alias("f23"))
    cuts = [
        F.struct(_score(F.col("a"), F.col(left), F.col(right)).alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))
        for k, left, right in ((1, "f1", "f23"), (2, "f12", "f3"))
    ]
    of_three = (
        triples.join(starts, ["w1", "w2"])
        .join(ends, ["w2", "w3"])
        .join(word(1), "w1")
        .join(word(2), "w2")
        .join(word(3), "w3")
        .select("w1", F.concat_ws(" ", "t1", "t2", "t3").alias("phrase"), "a", F.least(*cuts).alias("cut"))
        .select("w1", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    langs = vocabulary.select(F.col("number").alias("w1"), "lang")
    scored = of_two.unionByName(of_three).join(langs, "w1")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return ranked.join(broadcast_if_small(totals), "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"
    )
