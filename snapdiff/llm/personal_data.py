"""Personal data in texts: fixed patterns, and identifiers bootstrapped from their contexts.

Emails, IP addresses, payment cards and phone numbers are found by pattern. They are also the seeds
of a bootstrapping: what stands just before them becomes a lexical pattern, and the same patterns
stand before other values with digits. Patterns and values form a graph, over which
belief spreads in rounds: a pattern is as credible as the share of its values believed so far, and
a credible pattern lends its credibility to all of its values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapdiff.llm.tables import stored

# Possessive repeats and the conditions on what stands before keep matching linear in the text's
# length; ``\G`` lets a match begin where the last one ended. They don't change what is found.
BASE_KINDS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must have for a kind to occur in it.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": r"[0-9][\x20-]?[0-9]", "phone": r"\+[0-9]"}
# What may be an identifier: groups of digits with single spaces or hyphens between them, or any word with a digit,
# also of several parts. Their contexts decide.
_GROUPS = r"\(?[A-Z]{0,4}[0-9]{2,6}\)?(?:[\x20-][0-9]{2,7})++(?![^\s\x22'),;.!?])"
_WORD = r"(?=[A-Za-z_]*+(?:[-./][A-Za-z_]++)*+[-./]?[0-9])[A-Za-z0-9_]++(?:[-./][A-Za-z0-9_]++)*+(?![^\s\x22'),;.!?])"
MAY_BE_ID = rf"(?<![^\s\x22'=:(,;])(?:{_GROUPS}|{_WORD})"
# Values that hardly occur with another meaning: nine digits, or a word of eight characters with a letter and two digits.
# Others, like years, are identifiers only where their own context says so.
DISTINCT = r"^(?:(?:[^0-9]*+[0-9]){9}.*|(?=[0-9_]*+[A-Za-z])(?=(?:[A-Za-z_]*+[0-9]){2})[A-Za-z0-9_]{8,})$"
# What stands before a value: the last word and the signs after it.
CONTEXT = r"([\p{L}_]{1,24}[^\p{L}\p{N}]{1,4})$"
ROUNDS = 3
# A pattern counts once it has this many values and is at least this credible.
LEAST_VALUES = 5
CREDIBLE = 0.6
MATCHES = "array<struct<kind:string,start:int,end:int,value:string,context:string>>"
# Array functions work through lists of matches in blocks of this size, so that a text with very many stays cheap.
BLOCK = 256
_OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"


def _passes_luhn(digits: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    back = F.reverse(digits)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(back, i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(digit > 4, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _span(kind: Column, match: Column) -> Column:
    return F.struct(kind.alias("kind"), match["start"].alias("start"), match["end"].alias("end"))


def _holds(kind: str, value: Column) -> Column:
    """Whether a match of a kind's pattern is one of that kind."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _blocks(items: Column) -> Column:
    """An array cut into arrays of at most ``BLOCK`` items; an empty one is one empty block."""
    starts = F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK))
    return F.transform(starts, lambda i: F.slice(items, i, BLOCK))


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost matches that don't overlap: kind, start, end (code points, end exclusive), value and
    context.

    The stretches between matches give each one's place: starts are running sums of lengths. They are summed
    within blocks and over blocks, because appending to one long list would copy it for each match.
    """
    gaps = F.split(text, pattern, -1)
    raw = _with(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
        lambda values: F.arrays_zip(values.alias("value"), F.slice(gaps, 1, F.size(values)).alias("gap")),
    )

    def place(done: Column, m: Column) -> Column:
        start = done["at"] + F.length(m["gap"])
        end = start + F.length(m["value"])
        found = F.struct(
            F.lit(kind).alias("kind"),
            start.alias("start"),
            end.alias("end"),
            m["value"].alias("value"),
            F.lower(F.regexp_extract(F.right(m["gap"], F.lit(30)), CONTEXT, 1)).alias("context"),
        )
        return F.struct(end.alias("at"), F.concat(done["found"], F.array(found)).alias("found"))

    def place_block(done: Column, block: Column) -> Column:
        empty = F.struct(done["at"].alias("at"), F.array().cast(MATCHES).alias("found"))
        return _with(
            F.aggregate(block, empty, place),
            lambda b: F.struct(b["at"].alias("at"), F.concat(done["found"], F.array(b["found"])).alias("found")),
        )

    empty = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{MATCHES}>").alias("found"))
    return F.flatten(F.aggregate(_with(raw, _blocks), empty, place_block)["found"])


def _apart_from(items: Column, others: Column) -> Column:
    """The matches of ``items``, which are in order, that overlap none of ``others``."""

    def free(block: Column) -> Column:
        first, last = F.get(block, F.lit(0)), F.get(block, F.size(block) - 1)
        near = F.filter(others, lambda o: (o["start"] < last["end"]) & (first["start"] < o["end"]))
        return _with(
            near,
            lambda n: F.filter(block, lambda m: ~F.exists(n, lambda o: (o["start"] < m["end"]) & (m["start"] < o["end"]))),
        )

    return F.flatten(F.transform(_blocks(items), free))


def _value_key(m: Column) -> Column:
    """A number for a match's value: one wherever it occurs if it is distinct, else one for each context."""
    return F.when(m["value"].rlike(DISTINCT), F.xxhash64(m["value"])).otherwise(F.xxhash64(m["value"], m["context"]))


def believed_values(found: DataFrame) -> DataFrame:
    """Values that credible contexts reveal, from ``found``: context, value (its key), seed (boolean)."""
    edges = stored(
        found.where(F.col("context") != "")
        .groupBy("context", "value")
        .agg(F.max(F.col("seed").cast("double")).alias("belief")),
        "contexts",
    )
    for _ in range(ROUNDS):
        credit = (
            edges.groupBy("context")
            .agg(F.avg("belief").alias("credit"), F.count("*").alias("values"))
            .where((F.col("values") >= LEAST_VALUES) & (F.col("credit") >= CREDIBLE))
        )
        gained = edges.join(credit, "context").groupBy("value").agg(F.max("credit").alias("credit"))
        edges = stored(
            edges.join(gained, "value", "left").select(
                "context", "value", F.greatest("belief", F.coalesce("credit", F.lit(0.0))).alias("belief")
            ),
            "contexts",
        )
    return edges.where(F.col("belief") >= CREDIBLE).select("value").distinct()


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id_col``, base and more, two lists of spans (kind, start, end).

    ``base`` holds what the fixed patterns find, by kind (email, ip, card, phone) and start; a match
    that fails its kind's test is dropped. ``more`` holds spans of kind ``id``, by start, that
    contexts reveal. A null text counts as empty and has no spans; repeated rows each get theirs; an
    empty table gives none.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    none = F.array().cast(MATCHES)

    def held(kind: str, pattern: str) -> Column:
        found = F.filter(matches(t, kind, pattern), lambda m: _holds(kind, m["value"]))
        return F.when(t.rlike(NEEDS[kind]), found).otherwise(none)

    base = [held(kind, pattern) for kind, pattern in BASE_KINDS.items()]
    other = F.when(t.rlike("[0-9]"), matches(t, "id", MAY_BE_ID)).otherwise(none)
    found = docs.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_col).alias("id"),
        F.concat(*base).alias("base"),
        other.alias("other"),
    )
    # What a fixed pattern has found, or a part of it, is no further identifier.
    free = F.when(F.size("base") == 0, F.col("other")).otherwise(_apart_from(F.col("other"), F.col("base")))
    rows = stored(found.withColumn("other", free), "spans")
    seeds = rows.select(F.explode("base").alias("m"), F.lit(True).alias("seed"))
    others = rows.select(F.explode("other").alias("m"), F.lit(False).alias("seed"))
    believed = believed_values(seeds.unionByName(others).select("m.context", _value_key(F.col("m")).alias("value"), "seed"))
    more = (
        rows.select("row", F.explode("other").alias("m"))
        .withColumn("value", _value_key(F.col("m")))
        .join(believed, "value", "left_semi")
        .groupBy("row")
        .agg(F.collect_list(F.struct("m.start", "m.end")).alias("more"))
    )
    spans = F.sort_array(F.coalesce("more", F.array().cast("array<struct<start:int,end:int>>")))
    return rows.join(more, "row", "left").select(
        F.col("id").alias(id_col),
        F.transform("base", lambda m: _span(m["kind"], m)).alias("base"),
        F.transform(spans, lambda m: _span(F.lit("id"), m)).alias("more"),
    )
