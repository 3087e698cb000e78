"""New-offer alerts: pending offers, Markdown messages, channel routing, the ledger
of sent alerts and delivery-receipt analysis.

The ledger holds one (offer, channel) pair per alert sent; an outbox row is written
per pending pair before the offers table moves, so a failed send can be retried and
a second run adds nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions.text import missing_to_null
from offerlake.operators.joins import without_known
from offerlake.rules import DEFAULT_RULES, NOT_PROVIDED, NOT_PROVIDED_FEMININE, Rules

# Alert message: heading, then one labelled line per field, the id in backticks and
# the link on its own line. Each field's text replaces its {placeholder}.
MESSAGE_TEMPLATE = (
    "🚨 *NOUVELLE OFFRE DATA (24 MOIS)* 🚨\n\n"
    "📌 *Poste* : {title}\n"
    "🏢 *Entreprise* : {employer}\n"
    "📍 *Lieu* : {location}\n"
    "📜 *Contrat* : {contract}\n"
    "💻 *Skills* : {skills}\n"
    "🔑 *ID Offre* : `{offer_id}`\n\n"
    "🔗 *Postuler directement* :\n{url}\n"
)


def _template_parts(template: str):
    """Split the template into literal text and placeholder names, in order."""
    parts, rest = [], template
    while "{" in rest:
        head, tail = rest.split("{", 1)
        name, rest = tail.split("}", 1)
        parts.append(("text", head))
        parts.append(("field", name))
    parts.append(("text", rest))
    return parts


def render_message(fields: dict[str, Column], template: str = MESSAGE_TEMPLATE) -> Column:
    """Concatenate the template's literal text with field Columns (values verbatim)."""
    pieces = [F.lit(v) if kind == "text" else fields[v] for kind, v in _template_parts(template) if v != "" or kind == "field"]
    return F.concat(*pieces)


def message_fields(rules: Rules = DEFAULT_RULES) -> dict[str, Column]:
    """Message fields from Silver columns (missing spellings already NULL), with defaults."""
    c = F.col
    return {
        "title": F.coalesce(c("titre_poste"), F.lit(NOT_PROVIDED)),
        "employer": F.coalesce(c("nom_entreprise"), F.lit(NOT_PROVIDED_FEMININE)),
        "location": F.coalesce(c("localisation"), F.lit(NOT_PROVIDED_FEMININE)),
        "contract": F.coalesce(c("duree_contrat"), c("type_contrat"), F.lit(rules.default_contract)),
        "skills": F.coalesce(c("competences_tech"), F.lit(NOT_PROVIDED)),
        "offer_id": c("id_offre"),
        "url": F.coalesce(c("url_offre"), F.concat(F.lit(rules.france_travail_link), c("id_offre"))),
    }


def render_alerts(rows: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One message per Silver row (offer_id, message)."""
    return rows.select(
        F.col("id_offre").alias("offer_id"), render_message(message_fields(rules)).alias("message")
    )


def route_alerts(messages: DataFrame, channels=None, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per message and channel; Discord bold needs every '*' doubled."""
    chans = list(channels if channels is not None else rules.channels)
    routed = messages.withColumn("channel", F.explode(F.array(*[F.lit(ch) for ch in chans])))
    text = F.when(F.col("channel") == "discord", F.replace(F.col("message"), F.lit("*"), F.lit("**"))).otherwise(
        F.col("message")
    )
    return routed.select("offer_id", "channel", text.alias("message"))


def pending_alerts(new_rows: DataFrame, ledger: DataFrame) -> DataFrame:
    """New offers not yet in the ledger on any channel, first row per id.

    ``new_rows`` has offer_id and row_no. Ids are reduced to one row each before
    the anti join, so the join shuffles one row per id.
    """
    first = (
        new_rows.where(F.col("offer_id").isNotNull() & (F.col("offer_id") != ""))
        .groupBy("offer_id")
        .agg(F.min("row_no").alias("row_no"))
    )
    alerted = ledger.select(F.col("id_offre").alias("offer_id"))
    return without_known(first, alerted, ["offer_id"])


def unsent_pairs(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Routed messages whose (offer, channel) pair the ledger does not hold."""
    sent = ledger.select(F.col("id_offre").alias("offer_id"), "channel")
    return messages.join(sent, ["offer_id", "channel"], "left_anti")


def record_alerts(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """The ledger after folding in successful receipts: one row per pair, earliest time."""
    sent = ledger.select(F.col("id_offre").alias("offer_id"), "channel", "sent_at")
    delivered = receipts.where(F.col("ok") & (F.col("id_offre") != "")).select(
        F.col("id_offre").alias("offer_id"), "channel", F.col("attempted_at").alias("sent_at")
    )
    return sent.unionByName(delivered).groupBy("offer_id", "channel").agg(F.min("sent_at").alias("sent_at"))


def new_ledger_pairs(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pairs delivered successfully that the ledger lacks: what an append must add."""
    sent = ledger.select(F.col("id_offre").alias("offer_id"), "channel")
    delivered = receipts.where(F.col("ok") & (F.col("id_offre") != "")).groupBy(
        F.col("id_offre").alias("offer_id"), "channel"
    ).agg(F.min("attempted_at").alias("sent_at"))
    return delivered.join(sent, ["offer_id", "channel"], "left_anti")


def retry_failed_alerts(receipts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pairs whose every attempt failed and which the ledger does not hold."""
    r = receipts.where(F.col("id_offre") != "")
    per_pair = r.groupBy(F.col("id_offre").alias("offer_id"), "channel").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.max(F.col("ok").cast("int")).alias("any_ok"),
        F.max_by(F.struct("attempted_at", "error"), F.struct("attempted_at", "receipt_id")).alias("last"),
    )
    due = per_pair.where(F.col("any_ok") == 0)
    sent = ledger.select(F.col("id_offre").alias("offer_id"), "channel")
    return due.join(sent, ["offer_id", "channel"], "left_anti").select(
        "offer_id", "channel", "attempts",
        F.col("last.attempted_at").alias("last_attempt_at"),
        F.col("last.error").alias("last_error"),
    )


def reconcile_ledger(ledger: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pairs on which the ledger and successful receipts disagree."""
    recorded = ledger.select(F.col("id_offre").alias("offer_id"), "channel").distinct().withColumn(
        "recorded", F.lit(True)
    )
    delivered = (
        receipts.where(F.col("ok") & (F.col("id_offre") != ""))
        .select(F.col("id_offre").alias("offer_id"), "channel")
        .distinct()
        .withColumn("delivered", F.lit(True))
    )
    both = recorded.join(delivered, ["offer_id", "channel"], "full_outer")
    status = (
        F.when(F.col("delivered") & F.col("recorded").isNull(), F.lit("sent_not_recorded"))
        .when(F.col("recorded") & F.col("delivered").isNull(), F.lit("recorded_not_sent"))
    )
    return both.select("offer_id", "channel", status.alias("status")).where(F.col("status").isNotNull())


def alert_delivery_stats(receipts: DataFrame) -> DataFrame:
    """Per channel and day: attempts, deliveries, failures, timeouts, offers, success rate."""
    day = F.to_date(F.col("attempted_at"))
    stats = receipts.groupBy("channel", day.alias("day")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("ok")).alias("delivered"),
        F.count_if(F.col("http_status").isNull()).alias("timeouts"),
        F.count_distinct("id_offre").alias("offers"),
    )
    return stats.select(
        "channel", "day", "attempts", "delivered",
        (F.col("attempts") - F.col("delivered")).alias("failed"),
        "timeouts", "offers",
        (F.col("delivered") / F.col("attempts")).cast("double").alias("success_rate"),
    )
