"""From raw documents to training shards.

Each stage takes all documents that the one before has kept:

1. language: documents without a recognisable language go.
2. near duplicates: one document of each group of near-copies stays.
3. decontamination: documents that repeat benchmark passages go.
4. mix: documents are taken as often as their source's weight asks for, up to three times.
5. shards: each row gets its shard and its place there.

    corpus_pipeline.run(spark, "/path/to/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlake.llm import decontamination, jobs, language, mixing, sharding, simhash
from offerlake.llm.text import attach, stored_tidily, version, word_count
from offerlake.plans.catalog import table
from offerlake.storage import stored


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       version(F.coalesce("text", F.lit(""))).alias("version"))


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps documents whose language is recognised; null, empty and letterless texts go. If no
    document has a language to learn from, all stay."""
    model = language.train_language_model(docs)
    if not model.languages:
        return docs
    found = docs.select(F.struct("*").alias("row"), model.predict(F.col("text")).alias("found"))
    return found.where(F.col("found.lang") != language.UNKNOWN).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group, and one of repeated rows. Documents
    without an id stay only if no other has their fingerprint."""
    groups = stored(simhash.near_duplicates(docs, shingle=3, radius=3), "near_duplicates")
    group = F.struct("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("alone"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), F.col("doc_id").alias("id"), "version"))
    best = groups.groupBy(group).agg(first.alias("first"), F.count(F.lit(1)).alias("size"))
    kept = attach(_keyed(docs), best.select("first.id", "first.version", "size")).where(F.col("size").isNotNull())
    rows = groups.groupBy("doc_id", "version").count().where(F.col("count") > 1)
    if not rows.isEmpty():
        kept = kept.dropDuplicates(["id", "version"])
    return kept.select("row.*")


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents of which a twentieth or more is benchmark text."""
    found = decontamination.find_contamination(docs, table(spark, sf_dir, "benchmark"))
    tainted = found.where(decontamination.contaminated()).select(F.col("doc_id").alias("id"), "version", F.lit(True).alias("bad"))
    # Once its size is known, Spark needn't shuffle all texts to leave out a few.
    tainted = stored_tidily(tainted, "contaminated_documents")
    return attach(_keyed(docs), tainted).where(F.col("bad").isNull()).select("row.*")


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats or leaves out documents so that sources reach the shares their weights ask for.
    Rows with equal id and text are taken equally often."""
    keyed = _keyed(docs)
    sized = keyed.select(F.struct("id", "version").alias("doc"), F.array("row.source").alias("sources"),
                         word_count(F.col("row.text")).alias("size"))
    copies, _ = mixing.mix_sources(sized, jobs.source_weights, id_col="doc", max_repeats=jobs.MAX_REPEATS)
    taken = copies.groupBy("doc").agg(F.max("copies").alias("copies")).where(F.col("copies") > 0)
    times = F.explode(F.sequence(F.lit(1), F.col("copies")))
    return attach(keyed, taken.select("doc.*", "copies")).where(F.col("copies") > 0).select("row", times).select("row.*")


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Adds shard, grown_shard and slot."""
    return sharding.assign_shards(docs, jobs.SHARDS)


STAGES = [
    ("language", identify_language),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("mix", mix),
    ("shards", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents, each written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline_" + name.replace(" ", "_"))
    return docs
