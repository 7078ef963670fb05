"""Clean a corpus for training: filter, deduplicate and decontaminate documents, then encode them.

Each stage takes (spark, docs, folder) and returns documents for the next one; ``folder`` holds the tables
``documents``, ``labels`` and ``benchmark``. Every stage but the last returns the columns it got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm import byte_pairs, decontamination, jobs, line_dedup, near_duplicates, toxicity
from snapdiff.llm.tables import read_table, stored

# A document of which line deduplication leaves a smaller share than this is dropped.
LEAST_LEFT = 0.25


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model doesn't call toxic. Null and empty texts stay."""
    model = toxicity.fit(docs, jobs.training_labels(spark, folder))
    score = "toxicity_score"
    while score in docs.columns:
        score += "_"
    return toxicity.score(docs, model, out=score).where(F.col(score) < jobs.TOXIC_FROM).select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that repeat earlier ones.

    A document that loses most of its text goes altogether: what is left of a near copy is only the lines in which it
    differs. ``n_chars`` follows the text, where there is such a column. Null and empty texts stay.
    """
    gone, chars = "lines_gone", "chars_before"
    while {gone, chars} & set(docs.columns):
        gone, chars = f"{gone}_", f"{chars}_"
    measured = docs.withColumn(chars, F.length("text"))
    left = line_dedup.drop_repeated_lines(measured, gone=gone)
    left = left.where((F.size(gone) == 0) | (F.length("text") >= LEAST_LEFT * F.col(chars)))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.size(gone) == 0, F.col("n_chars")).otherwise(F.length("text").cast("long")))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of similar ones."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their token ids (``ids``) and how many there are (``n_tokens``)."""
    return byte_pairs.encode(docs).withColumn("n_tokens", (F.length("ids") / 4).cast("long"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the folder's documents through all stages, storing what each returns."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
