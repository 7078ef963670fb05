"""Words of the names and descriptions of all entries ever listed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapdiff.functions.timeaxis import after
from snapdiff.schema import CUTOFF, IMAGE_CREATED

WORD = r"[\p{L}\p{M}\p{Nd}]+"


def search_index(history: DataFrame, since: str | None = CUTOFF) -> DataFrame:
    """One row per word and entry: word, id, in_name, in_description, entries.

    Names and descriptions are those of the entry's last sighting; where its rows differ, each distinct text counts
    once. ``entries`` is the number of entries that have the word.
    """
    h = after(history, since).where(F.col("id").isNotNull())
    last = h.groupBy("id").agg(F.max(IMAGE_CREATED).alias(IMAGE_CREATED))
    newest = h.select("id", IMAGE_CREATED, "name", "description").join(last, ["id", IMAGE_CREATED], "left_semi")

    def words(column: str, in_name: int) -> DataFrame:
        texts = newest.select("id", F.col(column).alias("text")).where(F.col("text").isNotNull()).distinct()
        found = texts.select("id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
        counts = found.groupBy(F.lower("word").alias("word"), "id").agg(F.count("*").alias("n"))
        return counts.select(
            "word", "id", (F.col("n") * in_name).alias("in_name"), (F.col("n") * (1 - in_name)).alias("in_description")
        )

    both = words("name", 1).unionByName(words("description", 0))
    index = both.groupBy("word", "id").agg(F.sum("in_name").alias("in_name"), F.sum("in_description").alias("in_description"))
    index = index.checkpoint()
    return index.join(index.groupBy("word").agg(F.count("*").alias("entries")), "word")
