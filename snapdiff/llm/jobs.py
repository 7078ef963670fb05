"""Ready-to-run corpus jobs, each ``(spark, folder) -> DataFrame`` over a folder of tables.

The folder holds ``documents``, ``pages``, ``conversations``, ``benchmark`` and ``labels`` as
Parquet. Each job runs its operator over the whole table with production parameters and reduces
texts and token ids to digests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapdiff.llm import (
    byte_pairs,
    chat,
    collocations,
    conversation_repair,
    decontamination,
    exact_dedup,
    line_dedup,
    mixing,
    near_duplicates,
    personal_data,
    quality,
    toxicity,
    warc,
)
from snapdiff.llm.tables import read_table, stored
from snapdiff.sources.storage import workspace

# A mix repeats documents of fewer words half as often as others.
SHORT_WORDS = 100
# Documents whose toxicity score reaches this are called toxic.
TOXIC_FROM = 0.7


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with equal texts, and which of each group stays."""
    return exact_dedup.exact_groups(read_table(spark, folder, "documents"))


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the texts decoded from them."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return byte_pairs.decode(byte_pairs.encode(docs).drop("text")).select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _held_out() -> Column:
    """Whether a document's labels are kept from training: one in three, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that aren't held out."""
    return read_table(spark, folder, "labels").where(~_held_out())


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's toxicity, by a model trained on the labels that aren't held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.fit(docs, training_labels(spark, folder))
    return toxicity.score(docs, model).select(
        "doc_id",
        _held_out().alias("held_out"),
        "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's quality, by a model trained on the labels that aren't held out."""
    docs = read_table(spark, folder, "documents")
    measured = stored(docs.select("doc_id", quality.statistics(F.col("text")).alias("statistics")), "statistics")
    labels = training_labels(spark, folder).select("doc_id", "quality")
    model = quality.fit(measured.join(labels, "doc_id"), "quality")
    return measured.select(
        "doc_id", _held_out().alias("held_out"), quality.probability(F.col("statistics"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (conv_id, turn, role, text), read the windows back and digest both.

    turns_sha256 covers role, line feed, text, line feed of every turn; loss_sha256 the text under the
    loss mask.
    """
    windows = stored(chat.format_windows(turns), "windows")
    lengths = windows.groupBy("conv_id").agg(F.sum(F.length("text")).alias("formatted_chars"))
    line = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = chat.read_windows(windows).select(
        F.col("conv_id").alias("_conv"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
    )
    return read.join(lengths, F.col("_conv").eqNullSafe(F.col("conv_id"))).select(
        "conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", F.col("formatted_chars").cast("long")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, and its spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(read_table(spark, folder, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(count, personal_data.BASE_KINDS),
        F.sha2(listed(F.col("base")), 256).alias("base_sha256"),
        listed(F.concat("base", "more")).alias("spans"),
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files without repeated payloads, and describe what they hold.

    Sizes and digests are those of the payloads read back; a revisit has its response's.
    """
    path = workspace(spark, "warc")
    warc.write_archives(read_table(spark, folder, "pages"), path)
    measured = {"digest_read": F.sha1("payload"), "bytes_read": F.length("payload").cast("long")}
    records = stored(warc.read_archives(spark, path).withColumns(measured).drop("payload", "url", "payload_bytes"), "records")
    return warc.fill_revisits(records, list(measured)).select(
        "page_id", F.col("bytes_read").alias("payload_bytes"), F.col("digest_read").alias("payload_digest"), "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar documents, and which of each group stays."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def line_deduplication(spark: SparkSession, folder: str) -> DataFrame:
    """Every document after dropping lines that repeat earlier ones: which went, and what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_repeated_lines(docs).select(
        "doc_id",
        F.size("gone").alias("n_dropped"),
        F.array_join("gone", ",").alias("dropped"),
        F.length("text").alias("n_chars"),
        F.sha2("text", 256).alias("text_sha256"),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items that documents hold, in their own or in changed words."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return decontamination.benchmark_matches(docs, read_table(spark, folder, "benchmark")).drop("row")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all sources takes from each document to give every source its share."""
    docs = read_table(spark, folder, "documents")
    sized = stored(docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size")), "sizes")
    short = F.when(F.col("size") < SHORT_WORDS, 0.5).otherwise(1.0)
    return mixing.plan_mix(sized.withColumn("base", short)).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def repair_reports(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Repair conversations (conv_id, turn, role, text) and report on each of ``conversations`` (conv_id).

    One of which there are no turns has a report of zeros, without edits and with the digest of nothing.
    """
    found = conversation_repair.reports(stored(conversation_repair.repair(turns), "repairs"))
    empty = {"audit": F.lit(""), "repaired_sha256": F.sha2(F.lit("").cast("binary"), 256)}
    names = [c for c in found.columns if c != "conv_id"]
    every = conversations.select(F.col("conv_id").alias("_conv")).distinct()
    return every.join(found, F.col("_conv").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_conv").alias("conv_id"), *(F.coalesce(c, empty.get(c, F.lit(0))).alias(c) for c in names)
    )


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words occur together most exclusively."""
    return collocations.phrases(read_table(spark, folder, "documents"))
