"""Corpus jobs over a folder of tables, each with its production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerlake.llm import (
    caps, chat, decontamination, divergence, language, lines, mixing, phrases, sharding, simhash, suffix_tree, warc,
)
from offerlake.llm.text import word_count
from offerlake.plans.catalog import table
from offerlake.storage import run_dir

SHARDS = 16
MAX_REPEATS = 3


def drop_common_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that ten or more of them share, as digests."""
    cleaned = lines.drop_common_lines(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))


def source_weights(sources: list) -> dict:
    """Weights 1, 2, 3, repeating, over the sources by code point, a missing source last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: 1 + i % 3 for i, s in enumerate(ordered)}


def mixed_documents(docs: DataFrame) -> DataFrame:
    """How many words a mix by source weights takes from each document."""
    sized = docs.select("doc_id", "source", F.array("source").alias("sources"), word_count(F.col("text")).alias("size"))
    copies, figures = mixing.mix_sources(sized, source_weights, max_repeats=MAX_REPEATS)
    rows = [(s, *figures[s]) for s in figures]
    by_source = docs.sparkSession.createDataFrame(rows, "source string, source_size long, target double").withColumn(
        "pattern", F.to_json(F.array("source")))
    return copies.join(F.broadcast(by_source), "pattern").select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def mix_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return mixed_documents(table(spark, tables_dir, "documents"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of each document and its place there, with the figures to check it by."""
    docs = table(spark, tables_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    sized = docs.select("doc_id", F.crc32(text).alias("text_crc32"), (F.octet_length(text) + 1).cast("long").alias("size"))
    return sharding.assign_shards(sized, SHARDS, text_col="text_crc32").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat passages of the benchmark."""
    found = decontamination.find_contamination(
        table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.contaminated().alias("contaminated"), "near_items")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: three-word runs, three differing bits at most."""
    found = simhash.near_duplicates(table(spark, tables_dir, "documents"), shingle=3, radius=3)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate embeddings of the same label; the smallest id of each is kept."""
    found = caps.near_duplicate_vectors(table(spark, tables_dir, "embeddings"), threshold=0.93)
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations given turn by turn and reads them back, as digests.

    Every turn replies to the one before it. Turns with equal numbers follow each other by
    role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    replies = turns.select("conv_id", "role", "text", F.row_number().over(order).alias("message_id"))
    replies = replies.withColumns({"parent_id": F.nullif(F.col("message_id") - 1, F.lit(0)), "score": F.lit(0.0)})
    formatted = chat.format_conversations(replies)
    back = formatted.select("conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_loss(F.col("formatted"), F.col("loss")).alias("trained"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(whole, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the pages to WARC archives and reads them back."""
    warc.register(spark)
    folder = run_dir(spark, "archives")
    warc.archive_records(table(spark, tables_dir, "pages")).write.format("warc").mode("append").save(folder)
    records = spark.read.format("warc").load(folder)
    response = F.col("record_type") == "response"
    return records.select(
        warc.page_of("record_id").cast("long").alias("page_id"),
        F.when(response, F.octet_length("payload")).otherwise(F.col("payload_length")).cast("long").alias("payload_bytes"),
        F.when(response, F.sha2("payload", 256)).otherwise(
            F.substring_index("payload_digest", ":", -1)).alias("payload_digest"),
        "record_type", warc.page_of("refers_to").cast("long").alias("refers_to"))


def _fold(folds: int) -> Column:
    """Stable number of a document's fold."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def identify_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, learned from four fifths of them."""
    docs = table(spark, tables_dir, "documents")
    model = language.train_language_model(docs.where(_fold(5) != 0))
    found = docs.select("doc_id", (_fold(5) == 0).alias("held_out"), model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each document is under a model learned from six sevenths of them."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", (_fold(7) != 2).alias("train"))
    return suffix_tree.score_texts(docs, "train").withColumn("held_out", _fold(7) == 2).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that belong together most, for each language."""
    return phrases.mine_phrases(table(spark, tables_dir, "documents"))


def audit_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the wording of each source is from the others of its language, and its own terms."""
    return divergence.source_divergence(table(spark, tables_dir, "documents")).select(
        "lang", "source", "part", "item", "value", "rank")
