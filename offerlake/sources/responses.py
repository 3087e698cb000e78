"""Landed API responses: one HTTP response per row, unwrapped into offer records.

Each source wraps its offers differently; all three are unwrapped in one scan and
one de-duplication of landed-twice responses, then exploded with their position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions import json as J

FRANCE_TRAVAIL = "france_travail"
LINKEDIN = "linkedin"
ADZUNA = "adzuna"
SOURCES = (FRANCE_TRAVAIL, LINKEDIN, ADZUNA)

RECORD_COLUMNS = ["source", "batch_ts", "request_no", "pos", "offer_id", "record"]


def is_success(source: Column, status: Column) -> Column:
    """Statuses that carry offers: 200 or 206 for France Travail, 200 for the others."""
    return F.when(source == FRANCE_TRAVAIL, status.isin(200, 206)).otherwise(status == 200)


def distinct_responses(responses: DataFrame) -> DataFrame:
    """Responses landed twice (identical rows) count once."""
    return responses.select("source", "batch_ts", "request_no", "status", "body").dropDuplicates()


def offer_array(source: Column, doc: Column) -> Column:
    """The offer array carried by a parsed response body of ``source``, else NULL.

    France Travail: the ``resultats`` array. LinkedIn: a bare array, or the value of
    the first key present among jobs, data, items. Adzuna: the ``results`` array.
    """
    linkedin = (
        F.when(J.array_of(doc).isNotNull(), J.array_of(doc))
        .when(J.present(doc, "jobs"), J.array_of(doc, "$.jobs"))
        .when(J.present(doc, "data"), J.array_of(doc, "$.data"))
        .when(J.present(doc, "items"), J.array_of(doc, "$.items"))
    )
    return (
        F.when(source == FRANCE_TRAVAIL, J.array_of(doc, "$.resultats"))
        .when(source == LINKEDIN, linkedin)
        .when(source == ADZUNA, J.array_of(doc, "$.results"))
    )


def offer_id_of(source: Column, element: Column) -> Column:
    """Offer id as text: France Travail and Adzuna ``id``; LinkedIn ``jobId`` then ``id``."""
    linkedin = J.as_text(J.first_non_null(J.field(element, "$.jobId"), J.field(element, "$.id")))
    return F.when(source == LINKEDIN, linkedin).otherwise(J.as_text(J.field(element, "$.id")))


def record_key(source: Column, element: Column) -> Column:
    """Per-run de-duplication key as text.

    France Travail ``id``; LinkedIn first non-null of jobId, id, url; Adzuna id, else
    redirect_url. JSON numbers give their digits, so 4012 and "4012" are one key.
    """
    def f(path):
        return J.field(element, path)

    linkedin = J.first_non_null(f("$.jobId"), f("$.id"), f("$.url"))
    adzuna = J.first_non_null(f("$.id"), f("$.redirect_url"))
    key = (
        F.when(source == FRANCE_TRAVAIL, f("$.id"))
        .when(source == LINKEDIN, linkedin)
        .when(source == ADZUNA, adzuna)
    )
    return J.as_text(key)


def unwrap_elements(responses: DataFrame, sources=SOURCES) -> DataFrame:
    """Offer elements of successful, distinct responses of ``sources``.

    Columns: source, batch_ts, request_no, pos, element (variant).
    """
    ok = responses.where(F.col("source").isin(*sources) & is_success(F.col("source"), F.col("status")))
    docs = distinct_responses(ok).select(
        "source", "batch_ts", "request_no",
        offer_array(F.col("source"), J.parse_json_document(F.col("body"))).alias("offers"),
    )
    return docs.select(
        "source", "batch_ts", "request_no", F.posexplode("offers").alias("pos", "element")
    )


def _records(elements: DataFrame) -> DataFrame:
    return elements.select(
        "source", "batch_ts", "request_no", "pos",
        offer_id_of(F.col("source"), F.col("element")).alias("offer_id"),
        F.to_json("element").alias("record"),
    )


def unwrap_france_travail(responses: DataFrame) -> DataFrame:
    """Offers in ``resultats`` of France Travail responses with status 200 or 206."""
    return _records(unwrap_elements(responses, (FRANCE_TRAVAIL,)))


def unwrap_linkedin(responses: DataFrame) -> DataFrame:
    """Offers of LinkedIn responses with status 200, whichever envelope carries them."""
    return _records(unwrap_elements(responses, (LINKEDIN,)))


def unwrap_adzuna(responses: DataFrame) -> DataFrame:
    """Offers in ``results`` of Adzuna responses with status 200."""
    return _records(unwrap_elements(responses, (ADZUNA,)))


def union_sources(responses: DataFrame) -> DataFrame:
    """Bag union of the offers of all requests and sources; duplicates stay.

    Computed in one scan of the responses rather than as a union of three scans;
    the rows are those of the three unwrap functions together.
    """
    return _records(unwrap_elements(responses))
