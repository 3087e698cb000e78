"""Learning the France Travail work-study flag from title and description text.

Spark ML pipeline: words, hashed term counts, IDF weights and a logistic
regression, trained on labelled France Travail records outside a fixed 20% hold-out
(chosen by a hash of the record's file and position) and applied to the hold-out
and to foreign records, which carry no source flag. With fewer than two classes
to learn from, every record gets the training share of work-study offers.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerlake.storage import stored

HOLDOUT_PERCENT = 20


def held_out() -> F.Column:
    return F.pmod(F.xxhash64("file_name", "pos"), F.lit(100)) < HOLDOUT_PERCENT


def predict_work_study_flag(harmonized: DataFrame, features: int = 1 << 18) -> DataFrame:
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("description", F.lit("")))
    rows = harmonized.select(
        "file_name", "pos", "offer_id", "is_foreign", "is_work_study", text.alias("text"), held_out().alias("holdout")
    )
    rows = stored(rows, "labelled_offers")
    labelled = rows.where(~F.col("is_foreign") & F.col("is_work_study").isNotNull())
    train = labelled.where(~F.col("holdout")).withColumn("label", F.col("is_work_study").cast("double"))
    targets = rows.where(F.col("is_foreign") | (F.col("holdout") & ~F.col("is_foreign") & F.col("is_work_study").isNotNull()))
    classes = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if len(classes) < 2:
        prior = classes.get(1.0, 0) / sum(classes.values()) if classes else 0.5
        p = F.lit(float(prior))
        return targets.select("file_name", "pos", "offer_id", p.alias("p_work_study"), (p >= 0.5).alias("predicted"))
    pipeline = Pipeline(stages=[
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True),
        HashingTF(inputCol="words", outputCol="tf", numFeatures=features, binary=True),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(targets)
    p = vector_to_array("probability").getItem(1)
    return scored.select("file_name", "pos", "offer_id", p.cast("double").alias("p_work_study"), (p >= 0.5).alias("predicted"))
