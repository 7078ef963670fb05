"""Chat formatting: conversations become training windows within a token budget.

Prefix sums of turn tokens decide where windows begin, always between turns. Every window opens with
the conversation's system turn, repeats a limited history, and then holds its own new turns. Only new
assistant turns are targets; whatever a window repeats is masked, so each target is learnt once.

A turn reads ``<|turn|>role<|text|>text<|end|>``. Inside roles and texts a backslash follows every
``<``, ``[`` and backslash, so no control string of this or another template occurs there, and
removing those backslashes restores the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
# Tokens a window holds, and those of them that may repeat history.
BUDGET = 2048
HISTORY = 256
# Characters counted as one token.
TOKEN_CHARS = 4
SYSTEM, TARGET = "system", "assistant"


def escape(text: Column) -> Column:
    """``text`` without any control string; null becomes empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"([<\[\\])", r"$1\\")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"([<\[\\])\\", "$1")


def format_windows(
    turns: DataFrame,
    conv: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    text: str = "text",
    budget: int = BUDGET,
    history: int = HISTORY,
) -> DataFrame:
    """One row per window: ``conv``, window, n_tokens, repeated, text and targets.

    ``text`` is the formatted window, ``repeated`` the number of its turns that earlier windows
    hold, and ``targets`` lists start and end (code points, end exclusive) of its unmasked stretches.

    Turns are taken by turn number, then role, then text; null comes first. A null role or text
    counts as empty. Rows without a conversation id form one conversation of their own. The system
    turn is the first turn, if its role is ``system``. A window exceeds the budget only if it has a
    turn that alone is larger than its share; such a turn is kept whole, in a window of its own.
    """
    order = W.partitionBy("conv").orderBy("turn", "role", "text")
    sizes = turns.select(
        F.col(conv).alias("conv"),
        F.col(turn).alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    ).withColumn("n", F.ceil((F.length("role") + F.length("text")) / TOKEN_CHARS) + 1)
    placed = (
        sizes.withColumn("at", F.row_number().over(order))
        .withColumn("is_system", (F.col("at") == 1) & (F.col("role") == SYSTEM))
        .withColumn("system_n", F.max(F.when(F.col("is_system"), F.col("n")).otherwise(0)).over(W.partitionBy("conv")))
        .withColumn("start", F.sum("n").over(order.rowsBetween(W.unboundedPreceding, 0)) - F.col("n"))
    )
    # A window takes the turns that start within one stride. Its last turn may run over by up to one
    # stride, so a stride is half of what the system turn and the history leave.
    stride = F.greatest(F.lit(1), F.floor((F.lit(budget - history) - F.col("system_n")) / 2))
    long, stretch = F.col("n") > stride, F.floor(F.col("start") / stride)
    split = placed.withColumn("long", long).withColumn("stretch", stretch)
    begins = (
        F.col("long")
        | F.lag("long", 1, False).over(order)
        | (F.col("stretch") != F.lag("stretch", 1, -1).over(order))
    )
    spans = (
        split.withColumn("begins", begins)
        .withColumn("span", F.sum(F.col("begins").cast("int")).over(order.rowsBetween(W.unboundedPreceding, 0)))
        .withColumn("spans", F.max("span").over(W.partitionBy("conv")))
        .withColumn("span_end", F.max(F.col("start") + F.col("n")).over(W.partitionBy("conv", "span")))
    )
    near = (F.col("span_end") - F.col("start") <= history) & (F.col("span") < F.col("spans"))
    windows = (
        F.when(F.col("is_system"), F.sequence("span", "spans"))
        .when(near, F.array(F.col("span"), F.col("span") + 1))
        .otherwise(F.array("span"))
    )
    shown = F.concat(F.lit(TURN), escape(F.col("role")), F.lit(TEXT), escape(F.col("text")), F.lit(END))
    body = F.length(escape(F.col("text")))
    members = spans.select("conv", "at", "n", "role", "span", shown.alias("shown"), body.alias("body"), F.explode(windows).alias("window"))
    inside = members.withColumn(
        "stop", F.sum(F.length("shown")).over(W.partitionBy("conv", "window").orderBy("at").rowsBetween(W.unboundedPreceding, 0)) - len(END)
    )
    new = F.col("window") == F.col("span")
    target = F.when(
        new & (F.col("role") == TARGET), F.struct((F.col("stop") - F.col("body")).alias("start"), F.col("stop").alias("end"))
    )
    return (
        inside.groupBy("conv", "window")
        .agg(
            F.sum("n").alias("n_tokens"),
            F.sum((~new).cast("int")).alias("repeated"),
            F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "shown"))), lambda t: t["shown"]), "").alias("text"),
            F.sort_array(F.collect_list(target)).alias("targets"),
        )
        .withColumnRenamed("conv", conv)
    )


def read_windows(windows: DataFrame, conv: str = "conv_id") -> DataFrame:
    """Read conversations back from formatted windows: ``conv``, turns (role, text) and learnt.

    ``turns`` holds every turn once, in order; ``learnt`` is the text under the loss mask of all
    windows together. Both are unescaped.
    """
    parts = F.split("text", r"<\|end\|>", -1)
    shown = F.slice(parts, F.col("repeated") + 1, F.greatest(F.size(parts) - 1 - F.col("repeated"), F.lit(0)))
    fields = F.transform(shown, lambda t: F.split(F.substr(t, F.lit(len(TURN) + 1)), r"<\|text\|>", 2))
    turns = F.transform(fields, lambda f: F.struct(unescape(f[0]).alias("role"), unescape(f[1]).alias("text")))
    learnt = F.transform("targets", lambda s: unescape(F.substr(F.col("text"), s["start"] + 1, s["end"] - s["start"])))
    each = windows.select(F.col(conv).alias("conv"), "window", turns.alias("turns"), F.array_join(learnt, "").alias("learnt"))
    whole = F.sort_array(F.collect_list(F.struct("window", "turns", "learnt")))
    return (
        each.groupBy("conv")
        .agg(whole.alias("w"))
        .select(
            F.col("conv").alias(conv),
            F.flatten(F.transform("w", lambda x: x["turns"])).alias("turns"),
            F.array_join(F.transform("w", lambda x: x["learnt"]), "").alias("learnt"),
        )
    )
