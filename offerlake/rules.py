"""Business rules of offer screening, tagging, linking and alerting.

The defaults are the rules of the original collection service. Every operator
takes a ``Rules`` value, so other vocabularies can be supplied without code changes.
"""

from __future__ import annotations

from dataclasses import dataclass

# Text the upstream tools wrote for a missing value, besides a real NULL.
MISSING_SPELLINGS: tuple[str, ...] = ("", "nan", "None", "Non renseigné")

# Display label for a missing value.
NOT_PROVIDED = "Non renseigné"
NOT_PROVIDED_FEMININE = "Non renseignée"

# Work-study stems looked for in foreign titles and descriptions.
WORK_STUDY_STEMS = ("alternan", "apprentissage", "professionnalisation")

# Contract natures that mark work-study when the source flag is absent.
WORK_STUDY_NATURES = ("apprentissage", "professionnalisation")

# Title fragments of the targeted roles.
TARGET_TITLES = ("data", "business analyst", "qualité et de la performance")

# Employer fragments of schools, training bodies and course sellers.
SCHOOL_EMPLOYERS = (
    "iscod", "kaischool", "openclassrooms", "studi", "pigier", "epitech", "cfa", "ecole",
    "école", "campus", "euridis", "mbway", "formation", "imc", "cesi", "wild code school",
    "ironhack", "jedha", "albert school", "datascientest", "efrei", "esme", "epita", "ece",
    "essec", "hec", "escp", "skema", "edhec", "audencia", "neoma", "kedge", "tbs",
    "grenoble em", "emlyon", "igsub", "esg", "insee", "isep", "estaca", "supinfo",
    "devinci", "iim", "esd", "digital school", "ionis", "afpa", "greta", "cnam",
    "la plateform", "m2i", "simplon", "adrar", "doranco", "cegos", "le wagon",
)

# Description phrases of a school or recruiter posting on someone's behalf.
SCHOOL_PHRASES = (
    "école partenaire", "ecole partenaire", "centre de formation", "spécialiste de la formation",
    "dans le cadre d'une formation", "pour le compte d'une école", "école de commerce",
    "cabinet de recrutement", "titre rncp", "organisme de formation", "ecole de commerce",
)

# Department numbers and place names of the Paris region and the Lille area.
TARGET_LOCATIONS = (
    "75", "77", "78", "91", "92", "93", "94", "95", "île-de-france", "ile-de-france", "paris",
    "59", "lille", "villeneuve", "roubaix", "tourcoing", "seclin", "nord",
)

# Duration patterns (Java regex, on lower-cased text) for the contract label,
# and for title or description.
DURATION_LABEL_PATTERNS = (r"24\s*mois",)
DURATION_TEXT_PATTERNS = (r"24\s*mois", r"2\s*ans", r"24\s*months", r"2\s*years")

# Skill vocabulary, in output order.
SKILLS = (
    "python", "sql", "spark", "pyspark", "airflow", "docker", "snowflake", "bigquery", "dbt",
    "tableau", "power bi", "powerbi", "excel", "aws", "gcp", "azure", "git", "scala", "kafka",
    "r", "java", "c++", "nosql", "mongodb",
)

# Offer page links built from an id.
LINKEDIN_LINK = "https://www.linkedin.com/jobs/view/"
FRANCE_TRAVAIL_LINK = "https://candidat.francetravail.fr/offres/recherche/detail/"

# Zone rules: the first zone whose case-sensitive fragment occurs in the location wins.
ZONE_RULES = (("Lille / Nord", ("59", "Lille")),)
DEFAULT_ZONE = "Île-de-France"

# Labels given to foreign offers by the work-study wording test.
FOREIGN_WORK_STUDY_LABEL = "CDD - 24 Mois"
FOREIGN_OTHER_LABEL = "Autre"

# Alert channels and the contract text used when an offer names none.
CHANNELS = ("telegram", "discord")
DEFAULT_CONTRACT = "24 mois"


@dataclass(frozen=True)
class Rules:
    """All tunable vocabularies and labels in one immutable value."""

    work_study_stems: tuple[str, ...] = WORK_STUDY_STEMS
    work_study_natures: tuple[str, ...] = WORK_STUDY_NATURES
    permanent_title_word: str = "cdi"
    target_titles: tuple[str, ...] = TARGET_TITLES
    school_employers: tuple[str, ...] = SCHOOL_EMPLOYERS
    school_phrases: tuple[str, ...] = SCHOOL_PHRASES
    target_locations: tuple[str, ...] = TARGET_LOCATIONS
    duration_label_patterns: tuple[str, ...] = DURATION_LABEL_PATTERNS
    duration_text_patterns: tuple[str, ...] = DURATION_TEXT_PATTERNS
    skills: tuple[str, ...] = SKILLS
    linkedin_link: str = LINKEDIN_LINK
    france_travail_link: str = FRANCE_TRAVAIL_LINK
    zone_rules: tuple[tuple[str, tuple[str, ...]], ...] = ZONE_RULES
    default_zone: str = DEFAULT_ZONE
    foreign_work_study_label: str = FOREIGN_WORK_STUDY_LABEL
    foreign_other_label: str = FOREIGN_OTHER_LABEL
    channels: tuple[str, ...] = CHANNELS
    default_contract: str = DEFAULT_CONTRACT
    missing_spellings: tuple[str, ...] = MISSING_SPELLINGS


DEFAULT_RULES = Rules()
