"""What the collected offers say about themselves and their sources: rejected offers and
why, how long offers stay listed, typical skill stacks, pay, outages and field changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerlake import storage
from offerlake.functions import json as J
from offerlake.functions.offers import classify_zone
from offerlake.functions.text import missing_to_null, norm, search_text, split_skills, word_pattern
from offerlake.operators import matching, screening
from offerlake.operators.reports import named_employers
from offerlake.rules import DEFAULT_RULES, Rules
from offerlake.sources import responses

_AMOUNT = r"([0-9]+(?:[.,][0-9]+)?)"
_SALARY = rf"^(horaire|mensuel|annuel) de {_AMOUNT} euros(?: à {_AMOUNT} euros)?"

# JSON type of each scalar type that parsed JSON can hold.
_JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null"}


def rejected_offers(harmonized: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Records with an offer id that screening drops, with the names of all rules that drop them."""
    failed = [F.when(~F.coalesce(rule(rules), F.lit(False)), F.lit(rule.__name__)) for rule in screening.RULES]
    return harmonized.where(F.col("offer_id").isNotNull()).select(
        "file_name", "pos", "offer_id", F.array_compact(F.array(*failed)).alias("failed")
    ).where(F.size("failed") > 0)


def rule_counts(rejected: DataFrame) -> DataFrame:
    """Per rule: records it rejects, and records that no other rule rejects."""
    each = rejected.select(F.explode("failed").alias("rule"), (F.size("failed") == 1).alias("alone"))
    return each.groupBy("rule").agg(F.count(F.lit(1)).alias("rejected"), F.count_if("alone").alias("rejected_alone"))


def listing_spans(snapshot_rows: DataFrame) -> DataFrame:
    """Each offer's first and last appearance, days between them, and latest zone and employer."""
    latest = F.max_by(
        F.struct(classify_zone("localisation").alias("zone"), missing_to_null("nom_entreprise").alias("employer")),
        F.struct("created_at", "snapshot_file", "row_no"),
    )
    spans = snapshot_rows.where(missing_to_null("id_offre").isNotNull()).groupBy(F.col("id_offre").alias("offer_id")).agg(
        F.min("created_at").alias("first_seen"), F.max("created_at").alias("last_seen"), latest.alias("latest"))
    days = F.date_diff(F.to_date("last_seen"), F.to_date("first_seen"))
    return spans.select("offer_id", "first_seen", "last_seen", days.alias("days"), "latest.zone", "latest.employer")


def offer_lifetime(spans: DataFrame) -> DataFrame:
    """Mean and greatest number of days that offers stay listed, per zone and employer."""
    return spans.groupBy("zone", "employer").agg(
        F.count(F.lit(1)).alias("offers"), F.avg("days").alias("avg_days"), F.max("days").alias("max_days"))


def employer_repost_rate(stored: DataFrame) -> DataFrame:
    """Share of each named employer's offers that were posted under more than one id."""
    clusters = matching.offer_repost_clusters(stored).select(F.col("offer_id").alias("id_offre"), "cluster_size")
    counts = named_employers(stored).select("id_offre", "nom_entreprise").join(clusters, "id_offre").groupBy(
        F.col("nom_entreprise").alias("employer")
    ).agg(F.count(F.lit(1)).alias("offers"), F.count_if(F.col("cluster_size") > 1).alias("reposted"))
    return counts.withColumn("repost_rate", F.col("reposted") / F.col("offers"))


def skill_cooccurrence(stored: DataFrame) -> DataFrame:
    """Pairs of different skills that one offer lists, with the number of such offers."""
    skills = stored.select(F.array_distinct(split_skills("competences_tech")).alias("skills"))
    pairs = skills.select("skills", F.explode("skills").alias("skill_a")).select(
        "skill_a", F.explode(F.filter("skills", lambda s: s > F.col("skill_a"))).alias("skill_b"))
    return pairs.groupBy("skill_a", "skill_b").agg(F.count(F.lit(1)).alias("offers"))


def salary_by_skill(stored: DataFrame) -> DataFrame:
    """Mean lowest and highest pay per skill and pay period, where the salary text states them."""
    text = matching.norm_text(F.col("salaire"))
    paid = stored.select(text.alias("salary"), F.array_distinct(split_skills("competences_tech")).alias("skills"))
    amounts = [F.regexp_replace(F.regexp_extract("salary", _SALARY, i), ",", ".").try_cast("double") for i in (2, 3)]
    read = paid.where(F.col("salary").rlike(_SALARY)).select(
        F.explode("skills").alias("skill"), F.regexp_extract("salary", _SALARY, 1).alias("pay_period"),
        amounts[0].alias("low"), F.coalesce(amounts[1], amounts[0]).alias("high"))
    return read.groupBy("skill", "pay_period").agg(
        F.count(F.lit(1)).alias("offers"), F.avg("low").alias("avg_low"), F.avg("high").alias("avg_high"))


def source_outages(api_responses: DataFrame) -> DataFrame:
    """Longest runs of days on which a source delivered no offer, within the days of the table.

    Responses are reduced to one row per source and day first, so that the calendar work
    grows with the days only.
    """
    source, day = F.col("source"), F.to_date("batch_ts").alias("day")
    offers = responses.offer_array(source, J.parse_json_document("body"))
    delivers = responses.is_success(source, F.col("status")) & (F.size(offers) > 0)
    landed = api_responses.select(
        "source", "batch_ts", "request_no", "status", F.sha2("body", 256).alias("digest"),
        F.coalesce(delivers, F.lit(False)).alias("delivers"),
    ).distinct()
    daily = landed.groupBy("source", day).agg(F.count(F.lit(1)).alias("responses"), F.bool_or("delivers").alias("delivers"))
    dates = api_responses.agg(F.to_date(F.min("batch_ts")).alias("first"), F.to_date(F.max("batch_ts")).alias("last"))
    calendar = dates.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.explode(F.array(*[F.lit(s) for s in responses.SOURCES])).alias("source"))
    silent = calendar.join(daily, ["source", "day"], "left").where(~F.coalesce("delivers", F.lit(False)))
    place = F.row_number().over(Window.partitionBy("source").orderBy("day"))
    runs = silent.withColumn("place", place).groupBy("source", F.date_sub("day", F.col("place")).alias("run")).agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"),
        F.coalesce(F.sum("responses"), F.lit(0)).alias("responses"))
    return runs.drop("run")


def source_field_profile(api_responses: DataFrame) -> DataFrame:
    """Fields of each source's offers, nested ones as dotted paths, with their JSON types.

    Records are first counted by their whole schema; only one record of each schema is then
    opened, level by level.
    """
    elements = responses.unwrap_elements(api_responses).where(J.is_object(F.col("element")))
    shapes = storage.stored(
        elements.groupBy("source", F.schema_of_variant("element").alias("shape")).agg(
            F.count(F.lit(1)).alias("records"), F.min("batch_ts").alias("first_batch"),
            F.max("batch_ts").alias("last_batch"), F.any_value(F.to_json("element")).alias("record")),
        "record_shapes")
    about = ["source", "shape", "records", "first_batch", "last_batch"]
    level = shapes.select(*about, F.lit("").alias("prefix"), F.parse_json("record").alias("value"))
    found = None
    while not level.isEmpty():
        inner = level.select(*about, "prefix", F.explode(F.try_variant_get("value", "$", "map<string,variant>")))
        inner = inner.select(*about, F.concat("prefix", "key").alias("field"), "value", F.schema_of_variant("value").alias("type"))
        json_type = F.when(F.col("type").startswith("OBJECT"), "object").when(F.col("type").startswith("ARRAY"), "array")
        for name, json_name in _JSON_TYPES.items():
            json_type = json_type.when(F.col("type") == name, json_name)
        typed = inner.select(*about, "field", json_type.otherwise("number").alias("json_type"))
        found = typed if found is None else found.unionByName(typed)
        level = inner.where(F.col("type").startswith("OBJECT")).select(
            *about, F.concat("field", F.lit(".")).alias("prefix"), "value")
    if found is None:
        found = shapes.select(*about, F.lit("").alias("field"), F.lit("").alias("json_type"))
    return found.distinct().groupBy("source", "field", "json_type").agg(
        F.sum("records").alias("records"), F.min("first_batch").alias("first_batch"), F.max("last_batch").alias("last_batch"))


def suggest_new_skills(harmonized: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Words that offers name right next to a known skill, with the share of their offers that do.

    Texts are cut into known terms and other words; longer terms are tried first, so the
    words of 'power bi' are no words of their own there.
    """
    known = "|".join(word_pattern(t) for t in sorted(rules.skills, key=len, reverse=True))
    pieces = F.regexp_extract_all(search_text("title", "description"), F.lit(rf"{known}|[\p{{L}}\p{{N}}_]+"), F.lit(0))
    texts = harmonized.where(F.col("offer_id").isNotNull()).select("offer_id", pieces.alias("pieces")).select(
        "offer_id", "pieces", F.transform("pieces", lambda p: p.isin(*rules.skills)).alias("known"))
    words = F.transform("pieces", lambda p, i: F.struct(
        p.alias("term"), F.get("known", i).alias("known"),
        (F.coalesce(F.get("known", i - 1), F.lit(False)) | F.coalesce(F.get("known", i + 1), F.lit(False))).alias("beside")))
    each = texts.select("offer_id", F.explode(F.array_distinct(words)).alias("word")).where(~F.col("word.known"))
    by_offer = each.groupBy("offer_id", "word.term").agg(F.bool_or("word.beside").alias("beside"))
    counts = by_offer.groupBy("term").agg(F.count(F.lit(1)).alias("offers"), F.count_if("beside").alias("beside"))
    return counts.where(F.col("beside") > 0).withColumn("share", F.col("beside") / F.col("offers"))


def review_employer_blocklist(harmonized: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """How many of each employer's offers read like a school's, beside the blocklist fragments in its name.

    Unlisted employers with a high share are missing from the blocklist; listed ones with a low share may be
    blocked by mistake. Offers are counted by id, so copies change nothing, and an employer with many is
    counted by id first."""
    rows = harmonized.where(F.col("offer_id").isNotNull() & F.col("employer").isNotNull())
    school = F.coalesce(~screening.drop_school_descriptions(rules), F.lit(False))
    offers = rows.groupBy("employer", "offer_id").agg(F.max(school).alias("school"))
    found = F.array_compact(F.array(*[F.when(norm("employer").contains(f), F.lit(f)) for f in rules.school_employers]))
    counted = offers.groupBy("employer").agg(
        F.count(F.lit(1)).alias("offers"), F.count_if("school").alias("school_offers"))
    return counted.select("employer", found.alias("fragments"), "offers", "school_offers",
                          (F.col("school_offers") / F.col("offers")).alias("share"))
