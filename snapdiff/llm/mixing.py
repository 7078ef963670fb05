"""Mixing sources to target weights, by entropy balancing.

Every source is to give a target number of words. Among all document rates that do, the balanced ones stay closest
to the documents' own base rates in relative entropy. They are the base rates times an exponential of one dual
variable per source, cut at the most copies allowed. Newton steps find these variables; each step is an aggregation
over groups of documents of equal base rates. Rates are then rounded to whole copies.

Rounding gives every document the whole part of its rate. The words still missing come from one more copy of some
documents, taken in a random but repeatable order in which a larger fraction of a copy comes earlier. Documents that
are too long for the words left are passed over, so that a source ends within a few words of its target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapdiff.functions.frames import broadcast_if_small
from snapdiff.llm.tables import stored

# The most copies of one document, and so the most words of a source as a multiple of its size.
MOST_COPIES = 3
# Weights of the sources in the order of their names, repeated as often as needed.
WEIGHTS = (1, 2, 3)
# Newton steps end once every source is this close to its target, as a share of it.
TOLERANCE = 1e-9
MOST_STEPS = 60
# The last words of a source are filled from the documents that hold this many words after the point where the rest
# no longer fit.
FILL_WORDS = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of words; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """One row per source: source, source_size and target, the words that it shall give.

    All targets together make up all words there are. They are in proportion to the weights, except that none is
    above ``most`` times its source's size; the others share what that leaves. Sources are weighted in the order
    of their code points, null last. An empty table has no sources.
    """
    sizes = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    # One row per source from here on, so windows over all of them are small.
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), place % len(weights) + 1).cast("double")
    limit = F.col("source_size") * F.lit(float(most))
    weighted = sizes.select("*", weight.alias("weight"), limit.alias("limit"))
    # In this order, the sources that reach their limit come first. The next one has the level of all others.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    everything = Window.partitionBy(F.lit(0))
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", F.when(F.col("limit") >= F.col("weight") * level, level))
    shared = F.coalesce(F.max("level").over(everything), F.lit(float("inf")))
    return levels.select("source", "source_size", F.least("limit", F.col("weight") * shared).alias("target"))


def _by_source(left: DataFrame, right: DataFrame) -> DataFrame:
    """Join on source, where null equals null; ``right`` has one row per source."""
    side = right.withColumnRenamed("source", "_source")
    return left.join(side, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")


def tilts(cells: DataFrame, targets: DataFrame, most: int = MOST_COPIES) -> DataFrame:
    """Add ``tilt`` to ``targets``: the exponential of the dual variable with which a source gives its target.

    ``cells`` has source, base and words: all words of a source's documents of one base rate. What a source gives
    is concave in its tilt. So the steps, which start where no limit would hold, approach the solution from below and
    reach it after at most one step for each base rate.
    """
    rate = F.col("base") * F.col("tilt")
    sums = cells.groupBy("source").agg(F.sum(F.col("words") * F.col("base")).alias("given"))
    start = F.coalesce(F.try_divide("target", "given"), F.lit(0.0))
    state = _by_source(targets, sums).select(*targets.columns, start.alias("tilt")).checkpoint()
    for _ in range(MOST_STEPS):
        given = (
            _by_source(cells, state.select("source", "tilt"))
            .groupBy("source")
            .agg(
                F.sum(F.col("words") * F.least(F.lit(float(most)), rate)).alias("given"),
                F.sum(F.when(rate < most, F.col("words") * F.col("base")).otherwise(0.0)).alias("slope"),
            )
        )
        gap = F.col("target") - F.col("given")
        step = F.when((gap > F.col("target") * TOLERANCE) & (F.col("slope") > 0), gap / F.col("slope")).otherwise(0.0)
        now = _by_source(state, given).select(*targets.columns, (F.col("tilt") + step).alias("tilt"), step.alias("step"))
        now = now.checkpoint()
        state = now.drop("step")
        if now.where("step > 0").isEmpty():
            break
    return state


def plan_mix(
    sized: DataFrame, id_col: str = "doc_id", weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES
) -> DataFrame:
    """Decide how often the mix takes each document; add source_size, target, rate and copies.

    ``sized`` is a narrow table with ``id_col``, source, size and base, the document's base rate (above zero).
    Null is a source like any other. Repeated rows each count; which of equal rows has one more copy makes
    no difference. An empty table stays empty. Runs over the same rows agree.
    """
    cells = sized.groupBy("source", "base").agg(F.sum("size").alias("words")).checkpoint()
    sources = tilts(cells, source_targets(sized, weights, most), most)
    # Rates a hair from a whole number are that number.
    rate = F.round(F.least(F.lit(float(most)), F.col("base") * F.col("tilt")), 9)
    rated = _by_source(sized, broadcast_if_small(sources)).withColumn("rate", rate).drop("tilt")
    part = F.col("rate") - F.floor("rate")
    draw = (F.xxhash64(F.lit("copies"), id_col).bitwiseAND(F.lit((1 << 52) - 1)) + 1) / float(1 << 52)
    keyed = rated.withColumns({"copies": F.floor("rate"), "_key": F.when((part > 0) & (F.col("size") > 0), draw / part)})
    spread = int(sized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = keyed.repartitionByRange(spread, "source", "_key", id_col, "size")
    rows = stored(ranged.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}), "rates")

    # Words before each document in the order of the keys: those of earlier parts, and those before it in its part.
    owed = rows.groupBy("source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("_owed"))
    parts = rows.where(F.col("_key").isNotNull()).groupBy("source", "_part").agg(F.sum("size").alias("_words"))
    earlier = Window.partitionBy("source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = broadcast_if_small(
        parts.select(
            F.col("source").alias("_source"), F.col("_part").alias("_of"), F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_start")
        )
    )
    within = Window.partitionBy("source", "_part").orderBy("_key", "_row").rowsBetween(Window.unboundedPreceding, -1)
    waiting = rows.where(F.col("_key").isNotNull()).select(
        "source", "size", "_part", "_key", "_row", F.coalesce(F.sum("size").over(within), F.lit(0)).alias("_inside")
    )
    match = F.col("source").eqNullSafe(F.col("_source")) & (F.col("_part") == F.col("_of"))
    placed = _by_source(waiting.join(starts, match).drop("_source", "_of"), broadcast_if_small(owed)).select(
        "source", "size", "_key", "_row", "_owed", (F.col("_start") + F.col("_inside")).alias("_before")
    )
    near = stored(placed.where(F.col("_before") <= F.col("_owed") + FILL_WORDS), "near")
    fits = F.col("_before") + F.col("size") <= F.col("_owed")
    one_more = near.where(fits).select("_row").unionByName(_fill(near, fits))
    return (
        rows.join(one_more.withColumn("_more", F.lit(1)), "_row", "left")
        .withColumn("copies", F.col("copies") + F.coalesce("_more", F.lit(0)))
        .select(*sized.columns, "source_size", "target", "rate", "copies")
    )


def _fill(near: DataFrame, fits: Column) -> DataFrame:
    """Rows of further documents that fit into the words still missing, tried in the order of their keys.

    Those tried hold at most ``FILL_WORDS`` words for each source, besides the first.
    """
    tried = F.when(~fits, F.struct("_key", "_row", "size"))
    left = F.first("_owed") - F.coalesce(F.sum(F.when(fits, F.col("size"))), F.lit(0))
    groups = near.groupBy("source").agg(left.alias("left"), F.sort_array(F.collect_list(tried)).alias("tried"))

    def take(done: Column, doc: Column) -> Column:
        passed = F.struct(doc["size"].alias("size"), doc["_row"].alias("row"))
        taken = F.struct(
            (done["left"] - doc["size"]).alias("left"),
            F.concat(done["rows"], F.array(doc["_row"])).alias("rows"),
            done["least"].alias("least"),
        )
        over = F.struct(done["left"].alias("left"), done["rows"].alias("rows"), F.least(done["least"], passed).alias("least"))
        return F.when(doc["size"] <= done["left"], taken).otherwise(over)

    def end(done: Column) -> Column:
        # The shortest document passed over may still bring the source nearer to its target than none.
        nearer = done["least"]["size"] < 2 * done["left"]
        return F.when(nearer, F.concat(done["rows"], F.array(done["least"]["row"]))).otherwise(done["rows"])

    start = F.struct(
        F.col("left").alias("left"),
        F.array().cast("array<bigint>").alias("rows"),
        F.lit(None).cast("struct<size:bigint,row:bigint>").alias("least"),
    )
    return groups.select(F.explode(F.aggregate("tried", start, take, end)).alias("_row"))


def mix(docs: DataFrame, id_col: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: every document as often as :func:`plan_mix` says, with the columns of ``docs``."""
    row = "row"
    while row in docs.columns:
        row += "_"
    kept = stored(docs.withColumn(row, F.monotonically_increasing_id()), "mix")
    sized = kept.select(
        F.col(row).alias("row"), F.col(id_col).alias("doc_id"), F.col(source).alias("source"),
        word_count(F.col(text)).alias("size"), F.lit(1.0).alias("base"),
    )
    plan = plan_mix(sized).where(F.col("copies") > 0).select(F.col("row").alias(row), F.expr("sequence(1, int(copies))").alias("_copies"))
    return kept.join(plan, row).withColumn("_copies", F.explode("_copies")).select(*docs.columns)
