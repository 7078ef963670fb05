"""Drop lines that repeat an earlier line, also where one word was edited.

Two lines are near when one word inserted, deleted or replaced turns one into the other. Lines near
each other share what is left when the edited word is deleted: every line emits its deletion
neighbourhood as hashed keys, equal keys meet in a join, and the edit distance is verified on the words.

The edit leaves the first or the last half of a line as it is, so only lines that share a half
with another line emit their neighbourhood.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.tables import row_key, stored

# Shorter lines recur by chance or by custom; they always stay.
LEAST_WORDS = 4
# Shorter lines are dropped only if they are equal to an earlier one.
LEAST_WORDS_NEAR = 10
FULL, LESS, OTHER = range(3)


def half_keys(line: Column, n: Column) -> Column:
    """Hashes of a line's first and last words, for every half that a near line can share.

    Of two near lines, the shorter has ``m`` words, and they share the first or the last ``m // 2``.
    Each hash comes with the number of its words, below 0 for last words.
    """

    def half(size: Column) -> Column:
        words = F.call_function("substring_index", line, F.lit(" "), size)
        return F.struct(F.xxhash64(size, words).alias("half"), size.alias("size"))

    sizes = [F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")]
    return F.array_distinct(F.array(*(half(size * sign) for size in sizes for sign in (1, -1))))


def _pair(words: Column, i: Column, j: Column) -> Column:
    return F.xxhash64(F.get(words, i), F.get(words, j))


def whole_hash(padded: Column) -> Column:
    """A hash of the words between two empty ones: all pairs of neighbours, combined."""
    places = F.sequence(F.lit(0), F.size(padded) - 2)
    return F.aggregate(places, F.lit(0).cast("long"), lambda x, i: x.bitwiseXOR(_pair(padded, i, i + 1)))


def deletion_keys(padded: Column, whole: Column, head: Column, tail: Column) -> Column:
    """Keys of a line and of the lines that one deletion makes of it: key and role.

    The first ``head`` or the last ``tail`` words are shared with another line (null: neither are), so
    the deletion is beyond them. It changes three terms of the line's ``whole`` hash. ``FULL`` meets
    the ``LESS`` of a line with one more word. Two lines that differ in one word meet in ``OTHER``,
    whose key also holds the word's place.
    """
    n = F.size(padded) - 2
    places = F.filter(F.sequence(F.lit(1), n), lambda i: F.coalesce(i > head, F.lit(False)) | F.coalesce(i <= n - tail, F.lit(False)))

    def without(i: Column) -> Column:
        changed = _pair(padded, i - 1, i).bitwiseXOR(_pair(padded, i, i + 1)).bitwiseXOR(_pair(padded, i - 1, i + 1))
        return whole.bitwiseXOR(changed)

    def key(value: Column, role: int) -> Column:
        return F.struct(value.alias("key"), F.lit(role).cast("tinyint").alias("role"))

    return F.concat(
        F.array(key(F.xxhash64(whole, n), FULL)),
        F.transform(places, lambda i: key(F.xxhash64(without(i), n - 1), LESS)),
        F.transform(places, lambda i: key(F.xxhash64(without(i), n, i), OTHER)),
    )


def one_edit_apart(a: Column, b: Column) -> Column:
    """Whether at most one word inserted, deleted or replaced turns ``a`` into ``b`` (word arrays)."""

    def common(x: Column, y: Column) -> Column:
        differs = F.array_position(F.zip_with(x, y, lambda v, w: v.eqNullSafe(w)), False)
        return F.when(differs == 0, F.greatest(F.size(x), F.size(y))).otherwise(differs - 1)

    longer = F.greatest(F.size(a), F.size(b))
    return (F.abs(F.size(a) - F.size(b)) <= 1) & (common(a, b) + common(F.reverse(a), F.reverse(b)) >= longer - 1)


def _lines(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    """id, row, pos, line and n (words) of all lines long enough to be dropped."""
    rows = docs.select(F.col(id_col).alias("id"), row_key(id_col, text).alias("row"), F.posexplode(F.split(text, "\n")).alias("pos", "line"))
    words = F.length("line") - F.length(F.translate("line", " ", "")) + 1
    return rows.withColumn("n", words).where(F.col("n") >= LEAST_WORDS)


def _near_earlier_lines(distinct: DataFrame, lines: DataFrame) -> DataFrame:
    """The hash of each line that is near a line which first occurs earlier."""
    halves = distinct.select("line_hash", F.inline("keys"))
    shared = halves.groupBy("half").count().where("count > 1")
    size = F.col("size")
    close = (
        halves.join(shared, "half", "left_semi")
        .groupBy("line_hash")
        .agg(F.min(F.when(size > 0, size)).alias("head"), F.min(F.when(size < 0, -size)).alias("tail"))
        .join(distinct.select("line_hash", "first"), "line_hash")
    )
    words = F.split("line", " ")
    found = (
        lines.select("row", "pos", "line")
        .join(close.select("*", "first.row", "first.pos"), ["row", "pos"])
        .select(*close.columns, F.concat(F.array(F.lit("")), words, F.array(F.lit(""))).alias("words"))
        .dropDuplicates(["line_hash"])
    )
    close = stored(found.withColumn("whole", whole_hash(F.col("words"))), "lines")
    keys = close.select(
        "line_hash", "first", F.inline(deletion_keys(F.col("words"), F.col("whole"), F.col("head"), F.col("tail")))
    )
    role = F.col("role")
    earliest = keys.groupBy("key").agg(
        *(F.min(F.when(role == r, F.col("first"))).alias(name) for r, name in ((FULL, "full"), (LESS, "less"), (OTHER, "other")))
    )
    partner = F.when(role == FULL, F.col("less")).when(role == LESS, F.col("full")).otherwise(F.col("other"))
    pairs = keys.join(earliest, "key").select("line_hash", "first", partner.alias("partner")).where("partner < first")
    a = close.select("line_hash", F.col("words").alias("a"))
    b = close.select(F.col("first").alias("partner"), F.col("words").alias("b"))
    near = pairs.select("line_hash", "partner").distinct().join(a, "line_hash").join(b, "partner")
    return near.where(one_edit_apart(F.col("a"), F.col("b"))).select("line_hash").distinct()


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, gone): the places (from 0) of each document's lines that repeat an earlier one.

    Lines are ordered by document id, then by place; null ids come first. ``row`` is the
    document's ``row_key``. Documents without such lines have no row here.
    """
    lines = _lines(docs, id_col, text)
    n = F.col("n")
    places = stored(
        lines.select(
            "id", "row", "pos", F.xxhash64("line").alias("line_hash"), F.when(n >= LEAST_WORDS_NEAR, half_keys(F.col("line"), n)).alias("keys")
        ),
        "lines",
    )
    place = F.struct("id", "row", "pos")
    distinct = stored(
        places.groupBy("line_hash").agg(F.min(place).alias("first"), F.count("*").alias("copies"), F.any_value("keys").alias("keys")),
        "lines",
    )
    near = _near_earlier_lines(distinct, lines).withColumn("near", F.lit(True))
    marks = distinct.drop("keys").join(near, "line_hash", "left").where("near OR copies > 1")
    return (
        places.select("line_hash", "row", "pos", place.alias("place"))
        .join(marks, "line_hash")
        .where("near OR place <> first")
        .groupBy("row")
        .agg(F.collect_set("pos").alias("gone"))
    )


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text: str = "text", gone: str = "gone") -> DataFrame:
    """Documents with their repeated lines dropped, and ``gone``: the places (from 0) of those lines.

    The earliest of equal or near lines stays, where it is. Lines of fewer than ``LEAST_WORDS`` words
    all stay. A text whose lines all go becomes empty; a null text stays null. Rows that repeat both
    id and text are treated as one document. A column named as ``gone`` is replaced.
    """
    repeated = repeated_lines(docs, id_col, text).select(F.col("row").alias("_row"), F.col("gone").alias("_gone"))
    joined = docs.drop(gone).withColumn("_row", row_key(id_col, text)).join(repeated, "_row", "left")
    split = joined.withColumn("_lines", F.when(F.col("_gone").isNotNull(), F.split(text, "\n")))
    stay = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), F.col("_gone"))
    left = F.array_join(F.transform(stay, lambda i: F.get("_lines", i)), "\n")
    return (
        split.withColumn(text, F.when(F.col("_gone").isNull(), F.col(text)).otherwise(left))
        .withColumn(gone, F.array_sort(F.coalesce("_gone", F.array().cast("array<int>"))))
        .select(*(c for c in docs.columns if c != gone), gone)
    )
