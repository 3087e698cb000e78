"""One flat offer schema out of France Travail, LinkedIn and Adzuna records.

Records arrive as variants (see :mod:`offerlake.sources.bronze`). All keys a record
may use are read in one variant-to-struct extraction; the shape is told by keys,
never by file name, and fields are read by fallback chains. The harmonized fields
are built as one struct and expanded with ``inline``, so they are computed once per
record and later filters read plain columns instead of re-deriving them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlake.functions import json as J
from offerlake.functions.text import blank_to_null, contains_any, search_text
from offerlake.rules import DEFAULT_RULES, Rules

FOREIGN_KEYS = ("jobTitle", "title", "redirect_url")

# Every top-level key read from a record, either shape.
RECORD_KEYS = (
    "id", "jobId", "intitule", "jobTitle", "title", "description", "snippet", "entreprise",
    "companyName", "company", "lieuTravail", "location", "typeContrat", "typeContratLibelle",
    "natureContrat", "salaire", "dateCreation", "alternance", "url", "redirect_url", "link",
)

HARMONIZED_COLUMNS = [
    "offer_id", "title", "description", "employer", "location", "contract_type",
    "contract_label", "contract_nature", "salary", "published_raw", "url", "is_work_study",
]


def _rec(name: str) -> Column:
    return F.col("_rec").getField(name)


def _text(v: Column) -> Column:
    return blank_to_null(J.as_text(v))


def _first_text(*vs: Column) -> Column:
    """Text of the first non-null value (a JSON null counts as absent)."""
    return blank_to_null(F.coalesce(*[J.as_text(v) for v in vs]))


def _display(v: Column) -> Column:
    return blank_to_null(J.display_text(v))


def _nested(v: Column, path: str) -> Column:
    return J.field(v, path)


def _is_foreign() -> Column:
    keyed = None
    for k in FOREIGN_KEYS:
        c = _rec(k).isNotNull()
        keyed = c if keyed is None else (keyed | c)
    return F.when(F.col("_rec").isNotNull(), keyed)


def _with_record(elements: DataFrame) -> DataFrame:
    keep = [c for c in elements.columns if c != "element"]
    return elements.select(*keep, J.fields(F.col("element"), RECORD_KEYS).alias("_rec"))


def is_foreign(element: Column) -> Column:
    """True for an object with a jobTitle, title or redirect_url key (even null),
    false for any other object, NULL when the record is not an object."""
    rec = J.fields(element, FOREIGN_KEYS)
    keyed = None
    for k in FOREIGN_KEYS:
        c = rec.getField(k).isNotNull()
        keyed = c if keyed is None else (keyed | c)
    return F.when(rec.isNotNull(), keyed)


def with_shape(elements: DataFrame) -> DataFrame:
    return elements.withColumn("is_foreign", is_foreign(F.col("element")))


def work_study_wording(title: Column, description: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """True when lower-cased title and description hold a work-study stem."""
    return contains_any(search_text(title, description), rules.work_study_stems)


def _harmonized_struct(rules: Rules) -> Column:
    fo = F.col("_foreign")
    employer_raw = F.when(
        fo, F.coalesce(J.non_null(_rec("companyName")), J.non_null(_rec("company")))
    ).otherwise(_nested(_rec("entreprise"), "$.nom"))
    location_raw = F.when(fo, _rec("location")).otherwise(_nested(_rec("lieuTravail"), "$.libelle"))
    title = F.when(fo, _first_text(_rec("jobTitle"), _rec("title"))).otherwise(_text(_rec("intitule")))
    description = F.when(fo, _first_text(_rec("description"), _rec("snippet"))).otherwise(
        _text(_rec("description"))
    )

    def ft(col: Column) -> Column:
        return F.when(~fo, col)

    return F.struct(
        F.when(fo, _first_text(_rec("id"), _rec("jobId"))).otherwise(_text(_rec("id"))).alias("offer_id"),
        title.alias("title"),
        description.alias("description"),
        _display(employer_raw).alias("employer"),
        _display(location_raw).alias("location"),
        ft(_text(_rec("typeContrat"))).alias("contract_type"),
        ft(_text(_rec("typeContratLibelle"))).alias("ft_label"),
        ft(_text(_rec("natureContrat"))).alias("contract_nature"),
        ft(_text(_nested(_rec("salaire"), "$.libelle"))).alias("salary"),
        ft(_text(_rec("dateCreation"))).alias("published_raw"),
        F.when(fo, _first_text(_rec("url"), _rec("redirect_url"), _rec("link"))).alias("url"),
        ft(J.as_boolean(_rec("alternance"))).alias("ft_flag"),
    )


def harmonize_fields(elements: DataFrame, rules: Rules = DEFAULT_RULES, keep_others: bool = False) -> DataFrame:
    """Map object records (``element`` variant column) of either shape onto the flat schema.

    Non-object records are dropped, or stay with NULL in every field and ``is_foreign`` if
    ``keep_others`` is set. Blank text becomes NULL; other text is kept byte
    for byte. Other input columns (file_name, pos, ...) are carried along.
    """
    keep = [c for c in elements.columns if c not in ("element", "is_foreign")]
    rec = _with_record(elements)
    if not keep_others:
        rec = rec.where(F.col("_rec").isNotNull())
    rec = rec.withColumn("_foreign", _is_foreign())
    flat = rec.select(
        *keep, F.col("_foreign").alias("is_foreign"), F.inline(F.array(_harmonized_struct(rules)))
    )
    wording = work_study_wording(F.col("title"), F.col("description"), rules)
    label = F.when(wording, F.lit(rules.foreign_work_study_label)).otherwise(F.lit(rules.foreign_other_label))
    return flat.select(
        *keep, "is_foreign", "offer_id", "title", "description", "employer", "location", "contract_type",
        F.when(F.col("is_foreign"), label).otherwise(F.col("ft_label")).alias("contract_label"),
        "contract_nature", "salary", "published_raw", "url",
        F.when(F.col("is_foreign"), wording).otherwise(F.col("ft_flag")).alias("is_work_study"),
    )


def harmonize_files(parsed: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Parsed Bronze files as flat rows that every step of a run can read.

    One row per record, and one with NULL ``pos`` for a file without records, so that unreadable files and
    their ``reason`` stay. ``is_foreign`` is NULL on rows that hold no object record.
    """
    elements = parsed.select("file_name", "modified_at", "reason", F.posexplode_outer("offers").alias("pos", "element"))
    return harmonize_fields(elements, rules, keep_others=True)


def unwrap_display_name(elements: DataFrame) -> DataFrame:
    """Employer and location of object records: text itself or an object's display_name."""
    return harmonize_fields(elements).select(
        *[c for c in elements.columns if c not in ("element", "is_foreign")], "employer", "location"
    )


FLAT_PATHS = (
    ("id", "$.id"), ("intitule", "$.intitule"), ("description", "$.description"),
    ("dateCreation", "$.dateCreation"), ("typeContrat", "$.typeContrat"),
    ("typeContratLibelle", "$.typeContratLibelle"), ("natureContrat", "$.natureContrat"),
    ("entreprise_nom", "$.entreprise.nom"), ("lieuTravail_libelle", "$.lieuTravail.libelle"),
    ("salaire_libelle", "$.salaire.libelle"),
)


def flatten_nested(elements: DataFrame) -> DataFrame:
    """France Travail object records as fixed flat columns with real NULLs.

    Leaves that are objects or arrays give their JSON text.
    """
    keep = [c for c in elements.columns if c not in ("element", "is_foreign")]
    shaped = with_shape(elements).where(F.col("is_foreign") == F.lit(False))
    e = F.col("element")
    return shaped.select(
        *keep,
        *[_text(J.field(e, path)).alias(name) for name, path in FLAT_PATHS],
        J.as_boolean(J.field(e, "$.alternance")).alias("alternance"),
    )


def classify_work_study(harmonized: DataFrame) -> DataFrame:
    """Foreign records with their inferred work-study flag and synthetic label."""
    return harmonized.where(F.col("is_foreign")).drop(
        "offer_id", "title", "description", "employer", "location", "contract_type",
        "contract_nature", "salary", "published_raw", "url", "is_foreign",
    )
