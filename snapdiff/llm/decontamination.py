"""Find benchmark questions in documents, also when their numbers, names or units were changed.

Texts become templates: numbers, names and units are replaced by typed placeholders. Windows of a
document's template are hash-joined with those of the benchmark. Matches that follow each other as in
the item are one passage, also where words were inserted, dropped or changed between them. It counts if
its slots are consistent: each value in the item stands for one value in the document, wherever it occurs.
A name of several words is one slot.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from snapdiff.llm.tables import pieces, row_key, stored

# Words in a window. An item takes the largest that fits on both sides of a changed word; one that is too
# short for all of them is one window of all its words.
WINDOWS = (13, 9, 6)
# Words of a window that must be more than placeholders.
LEAST_PLAIN = 6
# Items of fewer words recur by chance, so they aren't searched for.
LEAST_ITEM_WORDS = 5
# Share of an item's words that a passage must hold, and their least number in an item that has as many.
LEAST_SHARE = 0.5
LEAST_HELD = 12
# An unbroken passage of so many words counts whatever its share of the item.
LONG_RUN = 25
# Window hashes of the benchmark that every task gets, as a bitmap of 2^24 bits (2 MB). A larger
# benchmark lets more windows through to the join, which decides.
FILTER_BITS = 1 << 24
REMEMBERED = 1_000_000
NUMBER = re.compile(r"[$€£]?[+-]?\d[\d.,:/]*%?")
# Units of measure and money, as they are written after a number.
UNITS = frozenset(
    "mm cm m km in inch inches ft foot feet yard yards mile miles mg g kg gram grams kilogram kilograms lb lbs pound pounds "
    "ounce ounces ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours day days week weeks "
    "month months year years cent cents dollar dollars euro euros percent degree degrees kmh mph watt watts volt volts".split()
)
# What is stripped from around a word.
SIGNS = ".,;:!?()[]\"'"
PLAIN, NUM, UNIT, NAME = range(4)
_SLOTS = np.array([0, *(xxhash.xxh3_64_intdigest(k) for k in ("number", "unit", "name"))], np.uint64)


class Words(dict):
    """Each word's hash and kind, whether it is a name, and whether a sign after it ends the name.

    A capital makes a name, except in ``plain`` words (hashes). What stands before a word doesn't matter, so an item
    reads the same wherever it is quoted.
    """

    def __init__(self, plain: frozenset[int]) -> None:
        self.plain = plain

    def __missing__(self, word: str) -> tuple[int, int, bool, bool]:
        if len(self) > REMEMBERED:
            self.clear()
        bare = word.strip(SIGNS)
        kind = NUM if NUMBER.fullmatch(bare) else UNIT if bare.lower() in UNITS else PLAIN
        hashed = xxhash.xxh3_64_intdigest(bare.lower())
        # The point of an initial or a short title is part of the name.
        closes = word[-1] in SIGNS and not (word[-1] == "." and len(bare) <= 2)
        self[word] = found = (hashed, kind, bare[:1].isupper() and hashed not in self.plain, closes)
        return found


def plain_words(texts: DataFrame) -> frozenset[int]:
    """Hashes of the words of ``texts`` (text) that aren't names: written small somewhere, or large only where a
    sentence begins."""

    def read(batches):
        for batch in pieces(batches, "text"):
            found = set()
            for text in batch.column("text").to_pylist():
                begins = True
                for word in (text or "").split():
                    bare = word.strip(SIGNS)
                    found.add((xxhash.xxh3_64_digest(bare.lower()), not bare[:1].isupper(), begins))
                    begins = word.rstrip("\"')]")[-1:] in (".", "!", "?", ":")
            columns = zip(*found, strict=True) if found else [[]] * 3
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.bool_(), pa.bool_()), strict=True)], ["word", "small", "begins"])

    words = texts.select("text").mapInArrow(read, "word binary, small boolean, begins boolean")
    plain = words.groupBy("word").agg(F.max("small").alias("small"), F.min("begins").alias("begins")).where("small OR begins")
    return frozenset(int.from_bytes(w, "big") for w in plain.toPandas()["word"])


def template(words: list[str], known: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The template's hashes and kinds, the word where each of its places begins, and the hashes of all words.

    A unit is one only after a number. Names that follow each other without a sign between them are one place.
    """
    hashes, kinds, names, closes = zip(*map(known.__getitem__, words), strict=True)
    hashes, kinds = np.array(hashes, np.uint64), np.array(kinds, np.int8)
    before = np.append(NUM, kinds[:-1])
    kinds[(kinds == UNIT) & (before != NUM)] = PLAIN
    kinds[(kinds == PLAIN) & np.array(names, bool)] = NAME
    names = kinds == NAME
    starts = np.flatnonzero(~(names & np.append(False, names[:-1])) | np.append(True, np.array(closes[:-1], bool)))
    kinds = kinds[starts]
    return np.where(kinds == PLAIN, hashes[starts], _SLOTS[kinds]), kinds, starts, hashes


def windows(hashes: np.ndarray, sizes: list[int]) -> dict[int, np.ndarray]:
    """Hashes of all windows of each of the ``sizes``, by the place where they begin."""
    found, total = {}, np.zeros(len(hashes), np.uint64)
    for i in range(min(max(sizes, default=0), len(hashes))):
        total = (total[: len(hashes) - i] ^ hashes[i:]) * np.uint64(0x9E3779B97F4A7C15)
        total ^= total >> np.uint64(29)
        if i + 1 in sizes:
            found[i + 1] = total.view(np.int64)
    return found


def own_size(n: int) -> int:
    """Words in the windows of an item of ``n`` words."""
    return next((size for size in WINDOWS if 2 * size < n), n)


def telling(kinds: np.ndarray, size: int) -> np.ndarray:
    """Places of an item's windows that are more than placeholders."""
    plain = np.append(0, np.cumsum(kinds == PLAIN))
    least = min(LEAST_PLAIN, size if size == len(kinds) else size // 2 + 1)
    return np.flatnonzero(plain[size:] - plain[:-size] >= least)


def item_windows(hashes: np.ndarray, kinds: np.ndarray, literal: np.ndarray) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Size, places and hashes of an item's windows.

    If its telling windows don't suffice to find the item in itself, they are windows of its literal words; their size
    is negative.
    """
    n = len(hashes)
    size = own_size(n)
    at = telling(kinds, size)
    if passages([{"at": a, "doc_at": a, "begins": 0, "size": size, "slots": [], "doc_slots": []} for a in at.tolist()], n):
        return [(size, at, windows(hashes, [size])[size][at])]
    size = min(WINDOWS[0], len(literal))
    found = windows(literal, [size])[size]
    return [(-size, np.arange(len(found)), found)]


def _template_windows(texts: DataFrame, plain: frozenset[int], sizes: list[int] | None, wanted: np.ndarray | None) -> DataFrame:
    """key, n, at, word, size, window and slots of the windows of ``texts`` (key, text).

    n is the number of places in the text's template, at the place and word the word where a window begins.

    ``sizes`` None takes each text as an item, with windows of its own size. With a bitmap of ``wanted``
    hashes, only windows that may be among them are returned.
    """
    shared = texts.sparkSession.sparkContext.broadcast((plain, wanted))
    schema = pa.schema(
        [
            ("key", pa.int64()),
            ("n", pa.int32()),
            ("at", pa.int32()),
            ("word", pa.int32()),
            ("size", pa.int32()),
            ("window", pa.int64()),
            ("slots", pa.list_(pa.string())),
        ]
    )

    def likely(found: np.ndarray) -> np.ndarray:
        bit = found & (FILTER_BITS - 1)
        return np.flatnonzero(shared.value[1][bit >> 3] >> (bit & 7).astype(np.uint8) & 1)

    def cut(batches):
        known = Words(shared.value[0])
        for batch in pieces(batches, "text"):
            rows = []
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = (text or "").split()
                if not words:
                    continue
                hashes, kinds, starts, literal = template(words, known)
                stops = np.append(starts[1:], len(words))
                if sizes is None:
                    held = item_windows(hashes, kinds, literal)
                else:
                    held = [(size, at := likely(w), w[at]) for size, w in windows(hashes, [s for s in sizes if s > 0]).items()]
                    held += [(-size, at := likely(w), w[at]) for size, w in windows(literal, [-s for s in sizes if s < 0]).items()]
                for size, at, found in held:
                    for a, w in zip(at.tolist(), found.tolist(), strict=True):
                        slots = [
                            " ".join(words[starts[i] : stops[i]]).strip(SIGNS) for i in range(a, a + size) if kinds[i] != PLAIN
                        ]
                        word = a if size < 0 else int(starts[a])
                        rows.append((key, len(literal if size < 0 else hashes), a, word, size, w, slots))
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return texts.mapInArrow(cut, from_arrow_schema(schema))


def _chains(found: list[dict], n: int) -> list[list[dict]]:
    """Matched windows by passage: each follows the one before in the item and, about as far on, in the document."""
    done, still = [], []
    for m in sorted(found, key=lambda m: (m["doc_at"], m["at"])):
        reach = m["doc_at"] - 2 * n
        done += [c for c in still if c[-1]["doc_at"] < reach]
        still = [c for c in still if c[-1]["doc_at"] >= reach]

        def shift(chain: list[dict], m: dict = m) -> int:
            return abs(m["doc_at"] - m["at"] - chain[-1]["doc_at"] + chain[-1]["at"])

        before = [c for c in still if c[-1]["at"] < m["at"] and c[-1]["doc_at"] < m["doc_at"] and shift(c) <= max(3, n // 4)]
        if before:
            min(before, key=shift).append(m)
        else:
            still.append([m])
    return done + still


def _same(a: str, b: str) -> bool:
    """Whether values are equal, or one is the first or last part of the other, as of a name."""
    short, long = sorted((a, b), key=len)
    return short == long or long.startswith(short + " ") or long.endswith(" " + short)


def _agrees(values: dict[str, str], match: dict) -> bool:
    """Add a match's values to what each value of the item is in the document; False if one is another already.

    Different values of the item may be the same in the document.
    """
    for theirs, ours in zip(match["slots"], match["doc_slots"], strict=True):
        known = values.setdefault(theirs, ours)
        if not _same(known, ours):
            return False
        values[theirs] = min(known, ours, key=len)
    return True


def _values(chain: list[dict]) -> dict[str, str] | None:
    """What each value of the item is in the document; None if that isn't consistent."""
    values = {}
    return values if all(_agrees(values, m) for m in chain) else None


def _held(chain: list[dict]) -> int:
    """How many of the item's words the windows cover."""
    return len({i for m in chain for i in range(m["at"], m["at"] + m["size"])})


def _unbroken(chain: list[dict]) -> list[list[dict]]:
    """The chain cut where words are missing or changed, or where values stop being consistent."""
    runs, values = [[chain[0]]], {}
    _agrees(values, chain[0])
    for m in chain[1:]:
        last = runs[-1][-1]
        joined = m["doc_at"] - m["at"] == last["doc_at"] - last["at"] and m["at"] <= last["at"] + last["size"]
        if joined and _agrees(values, m):
            runs[-1].append(m)
        else:
            runs.append([m])
            values = {}
            _agrees(values, m)
    return runs


def passages(found: list[dict], n: int) -> list[tuple[int, float, bool]]:
    """at, share and reworded of each passage that counts, from an item's matches in one document."""
    counted = []
    for chain in _chains(found, n):
        if _values(chain) is not None and _held(chain) >= max(LEAST_SHARE * n, min(n, LEAST_HELD)):
            counted.append(chain)
        else:
            counted += [run for run in _unbroken(chain) if _held(run) >= LONG_RUN and _values(run) is not None]
    return [(c[0]["begins"], _held(c) / n, any(not _same(a, b) for a, b in _values(c).items())) for c in counted]


def _passages(grouped: DataFrame) -> DataFrame:
    """key, row, at, share and reworded of all passages in ``grouped`` (key, row, n, found)."""
    schema = pa.schema(
        [("key", pa.int64()), ("row", pa.int64()), ("at", pa.int64()), ("share", pa.float64()), ("reworded", pa.bool_())]
    )

    def judge(batches):
        for batch in batches:
            rows = [(r["key"], r["row"], *p) for r in batch.to_pylist() for p in passages(r["found"], r["n"])]
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    return grouped.mapInArrow(judge, from_arrow_schema(schema))


def _bitmap(items: DataFrame) -> np.ndarray:
    """The benchmark's window hashes as a bitmap, gathered by its bytes."""
    bit = F.col("window").bitwiseAND(FILTER_BITS - 1)
    bytes_ = items.groupBy(F.shiftright(bit, 3).alias("byte")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1), bit.bitwiseAND(7).cast("int"))).alias("bits")
    )
    found = bytes_.toPandas()
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    bitmap[found["byte"].to_numpy(np.int64)] = found["bits"].to_numpy(np.uint8)
    return bitmap


def _item_words(text: str) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"(?U)\S+")), F.lit(0))


def unsearchable_items(
    benchmark: DataFrame, item: str = "item_id", item_text: str = "text", least_words: int = LEAST_ITEM_WORDS
) -> DataFrame:
    """``item`` and n_words of the items that are too short to be searched for, null and empty ones included."""
    return benchmark.select(item, _item_words(item_text).alias("n_words")).where(F.col("n_words") < least_words)


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    least_words: int = LEAST_ITEM_WORDS,
) -> DataFrame:
    """Benchmark items found in documents: ``id_col``, row, ``item``, at, share and reworded.

    ``at`` is the word where the item begins (below 0 if its beginning is missing), ``share`` how much
    of it is there, ``reworded`` whether slots differ. An item that occurs several times in a document has a row for
    each place. Null or empty texts match nothing; items too short for ``WINDOWS`` match only as a whole,
    and those of few plain words only in their own words. Items of fewer than ``least_words`` words match nothing:
    see :func:`unsearchable_items`. ``row`` is the document's ``row_key``.
    """
    keyed = benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text")).withColumn("key", F.xxhash64("item", "text"))
    plain = plain_words(keyed)
    own = stored(_template_windows(keyed.where(_item_words("text") >= least_words).select("key", "text"), plain, None, None), "items")
    sizes = sorted(r[0] for r in own.select("size").distinct().collect())
    rows = docs.select(row_key(id_col, text).alias("key"), F.col(text).alias("text"))
    found = _template_windows(rows, plain, sizes, _bitmap(own)).drop("n").withColumnsRenamed({"key": "row", "at": "doc_at", "word": "doc_word", "slots": "doc_slots"})
    match = F.struct("at", "doc_at", (F.col("doc_word") - F.col("word")).alias("begins"), F.abs("size").alias("size"), "slots", "doc_slots")
    matches = _passages(found.join(own, ["size", "window"]).groupBy("key", "row", "n").agg(F.collect_set(match).alias("found")))
    ids = docs.select(row_key(id_col, text).alias("row"), F.col(id_col).alias("id")).distinct()
    return (
        matches.join(keyed.select("key", "item").distinct(), "key")
        .join(ids, "row")
        .select(F.col("id").alias(id_col), "row", F.col("item").alias(item), "at", "share", "reworded")
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Documents without any benchmark item of at least ``LEAST_ITEM_WORDS`` words in them, as they are.

    Null and empty texts stay.
    """
    matched = benchmark_matches(docs, benchmark, id_col, text).select(F.col("row").alias("_row"))
    return docs.withColumn("_row", row_key(id_col, text)).join(matched, "_row", "left_anti").drop("_row")
