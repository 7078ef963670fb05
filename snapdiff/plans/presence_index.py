"""An index of which entries each day had, to compare any two days without reading the history.

Every id gets a number that it keeps. A day is stored as bitmaps over ranges of these numbers: one bit per id, where
the history has a row with the id's text. Comparing two days is then an exclusive or of their bitmaps, and only ids that
differ are looked up by number. Repeated ids and rows without an id are kept as counts beside the bits, so a comparison of
neighbouring days gives the daily feed, row for row.

Both tables are updated in steps that readers never see half done. Numbers are stored first; a number that no
bitmap uses yet does no harm. So an update that dies midway can simply be repeated. Run one update at a time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType, TimestampNTZType

from snapdiff.functions.frames import broadcast_if_small, repeat_rows
from snapdiff.functions.timeaxis import after, day_of, instant
from snapdiff.operators.calendar import neighbours
from snapdiff.schema import CUTOFF, IMAGE_CREATED, IMAGE_DAY
from snapdiff.sources.tables import table_path
from snapdiff.sources.versions import append_rows, read_table, replace_partitions

NUMBERS_TABLE = "entry_numbers"
PRESENCE_TABLE = "presence_bitmaps"
NUMBERS_SCHEMA = StructType().add("id", "string").add("number", "long")
# ``part`` is a range of PART_IDS numbers, ``bits`` holds 64 of them in each element. ``repeated`` lists the places in the
# range whose ids have several rows. Rows without an id are counted at place 0 of part NO_ID.
REPEATED = ArrayType(StructType().add("place", "integer").add("copies", "long"))
PRESENCE_SCHEMA = (
    StructType().add("part", "long").add("bits", ArrayType(LongType())).add("repeated", REPEATED).add("day", TimestampNTZType())
)
WORD_BITS = 64
PART_WORDS = 64
PART_IDS = WORD_BITS * PART_WORDS
NO_ID = -1


def entry_numbers(spark: SparkSession, target: str) -> DataFrame:
    """``id, number`` of every id that was ever indexed."""
    return read_table(spark, table_path(target, NUMBERS_TABLE), NUMBERS_SCHEMA)


def presence_bitmaps(spark: SparkSession, target: str) -> DataFrame:
    """The stored bitmaps, a row per day and range of numbers."""
    return read_table(spark, table_path(target, PRESENCE_TABLE), PRESENCE_SCHEMA)


def _number_new(spark: SparkSession, ids: DataFrame, target: str) -> None:
    """Give the next free numbers to those of the distinct ``ids`` that have none."""
    known = entry_numbers(spark, target)
    # A row's place in its task is fixed once it is written; the tasks' sizes then make the places consecutive.
    place = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    new = ids.join(known, "id", "left_anti").select("id", F.spark_partition_id().alias("task"), place.alias("place")).checkpoint()
    sizes = new.groupBy("task").agg((F.max("place") + 1).alias("size"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("task", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("start"))
    highest = known.agg(F.max("number")).first()[0]
    first = 0 if highest is None else highest + 1
    # One row per task, so always small.
    numbered = new.join(F.broadcast(starts), "task").select("id", (F.lit(first) + F.col("start") + F.col("place")).alias("number"))
    if not new.isEmpty():
        append_rows(numbered.select("id", F.col("number").cast("long")), table_path(target, NUMBERS_TABLE))


def build_bitmaps(counts: DataFrame, numbers: DataFrame) -> DataFrame:
    """Bitmaps of ``counts`` (day, id, copies; one row per day and id)."""
    number = F.col("number")
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (number % WORD_BITS).cast("int"))
    several = F.struct((number % PART_IDS).cast("int").alias("place"), "copies")
    words = (
        counts.join(numbers, "id")
        .groupBy("day", F.floor(number / WORD_BITS).alias("word"))
        .agg(F.bit_or(bit).alias("bits"), F.collect_list(F.when(F.col("copies") > 1, several)).alias("repeated"))
    )
    held = F.map_from_entries(F.collect_list(F.struct((F.col("word") % PART_WORDS).cast("int"), "bits")))
    places = F.sequence(F.lit(0), F.lit(PART_WORDS - 1))
    parts = (
        words.groupBy("day", F.floor(F.col("word") / PART_WORDS).alias("part"))
        .agg(held.alias("held"), F.flatten(F.collect_list("repeated")).alias("repeated"))
        .select("part", F.transform(places, lambda i: F.coalesce(F.col("held")[i], F.lit(0).cast("long"))).alias("bits"), "repeated", "day")
    )
    unnamed = counts.where(F.col("id").isNull()).select(
        F.lit(NO_ID).cast("long").alias("part"),
        F.array_repeat(F.lit(0).cast("long"), PART_WORDS).alias("bits"),
        F.array(F.struct(F.lit(0).alias("place"), "copies")).alias("repeated"),
        "day",
    )
    return parts.unionByName(unnamed)


def index_days(
    spark: SparkSession, history: DataFrame, target: str, days: list[dt.date] | None = None, since: str | None = CUTOFF
) -> None:
    """Index the ``days`` of the history, or all of them, anew; other days stay as they are.

    Of a history that is stored by day, only these days are read. A day without rows any more leaves the index.
    """
    rows = after(history, since)
    if days is not None:
        rows = rows.where(F.to_date(IMAGE_CREATED).isin(days))
        if IMAGE_DAY in rows.columns:
            rows = rows.where(F.col(IMAGE_DAY).isin(days))
    counts = rows.groupBy(day_of(IMAGE_CREATED).alias("day"), "id").agg(F.count(F.lit(1)).alias("copies")).checkpoint()
    _number_new(spark, counts.select("id").where("id IS NOT NULL").distinct(), target)
    held = counts if days is None else spark.createDataFrame([(dt.datetime(d.year, d.month, d.day),) for d in days], "day TIMESTAMP_NTZ")
    if days is None:
        held = held.select("day").unionByName(presence_bitmaps(spark, target).select("day"))
    replaced = sorted(r[0] for r in held.select("day").distinct().collect())
    bitmaps = build_bitmaps(counts, entry_numbers(spark, target))
    replace_partitions(bitmaps, table_path(target, PRESENCE_TABLE), "day", replaced, within="part")


def _copies(repeated: Column, place: Column) -> Column:
    return F.coalesce(F.map_from_entries(repeated)[place], F.lit(1).cast("long"))


def compare_days(spark: SparkSession, target: str, pairs: DataFrame) -> DataFrame:
    """Changes from ``earlier`` to ``day`` for each of the ``pairs`` (day, earlier): ``day, id, is_added``.

    A row of either day whose id the other day hasn't is a change; rows without an id always count as
    added. Each day may occur once as ``day``. Days that aren't indexed are empty.
    """
    index = presence_bitmaps(spark, target)
    few = broadcast_if_small(pairs)
    now = index.join(few, "day").select("day", "part", "bits", "repeated", F.lit(True).alias("now"))
    was = index.withColumnRenamed("day", "earlier").join(few, "earlier").select("day", "part", "bits", "repeated", F.lit(False).alias("now"))

    def side(column: str, is_now: bool) -> Column:
        return F.max(F.when(F.col("now") == is_now, F.col(column)))

    empty = F.array_repeat(F.lit(0).cast("long"), PART_WORDS)
    none = F.array().cast(REPEATED)
    both = (
        now.unionByName(was)
        .groupBy("day", "part")
        .agg(
            F.coalesce(side("bits", True), empty).alias("now"),
            F.coalesce(side("bits", False), empty).alias("was"),
            F.coalesce(side("repeated", True), none).alias("repeated_now"),
            F.coalesce(side("repeated", False), none).alias("repeated_was"),
        )
    )
    named = both.where(F.col("part") != NO_ID)
    differing = F.zip_with("now", "was", lambda a, b: a.bitwiseXOR(b))
    word, place = F.col("word"), F.col("word") * WORD_BITS + F.col("bit")
    is_added = F.getbit(F.col("now")[word], F.col("bit")) == 1
    changed = (
        named.select("*", F.posexplode(differing).alias("word", "changed"))
        .where("changed <> 0")
        .select("*", F.explode(F.filter(F.sequence(F.lit(0), F.lit(WORD_BITS - 1)), lambda i: F.getbit("changed", i) == 1)).alias("bit"))
        .select(
            "day",
            (F.col("part") * PART_IDS + place).alias("number"),
            is_added.alias("is_added"),
            F.when(is_added, _copies(F.col("repeated_now"), place)).otherwise(_copies(F.col("repeated_was"), place)).alias("copies"),
        )
    )
    found = broadcast_if_small(changed).join(entry_numbers(spark, target), "number").select("day", "id", "is_added", "copies")
    unnamed = (
        both.where(F.col("part") == NO_ID)
        .select("day", F.explode(F.concat("repeated_now", "repeated_was")).alias("r"))
        .select("day", F.lit(None).cast("string").alias("id"), F.lit(True).alias("is_added"), F.col("r.copies").alias("copies"))
    )
    return repeat_rows(found.unionByName(unnamed), "copies")


def changes_between_days(spark: SparkSession, target: str, earlier: str, day: str) -> DataFrame:
    """What changed from one day to another, however far apart: see :func:`compare_days`."""
    return compare_days(spark, target, spark.range(1).select(instant(day).alias("day"), instant(earlier).alias("earlier")))


def neighbouring_days(spark: SparkSession, target: str) -> DataFrame:
    """Every indexed day but the first, with the indexed day before it."""
    days = neighbours(presence_bitmaps(spark, target).select("day"), "day")
    return days.where("prev IS NOT NULL").select("day", F.col("prev").alias("earlier"))


def days_apart(spark: SparkSession, target: str, least: int) -> DataFrame:
    """Every indexed day with the latest one that is at least ``least`` days earlier, where there is one."""
    days = presence_bitmaps(spark, target).select(F.to_date("day").alias("date"), "day").distinct()
    until = Window.orderBy(F.datediff("date", F.lit("1970-01-01").cast("date"))).rangeBetween(Window.unboundedPreceding, -least)
    return days.select("day", F.max("day").over(until).alias("earlier")).where("earlier IS NOT NULL")
