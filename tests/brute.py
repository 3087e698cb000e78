"""Row-by-row Python statements of the JSON-side rules, used only to check the Spark jobs.

They read the test tables with DuckDB and apply ``json`` and ``re`` to each row,
independently of the Spark code paths.
"""

from __future__ import annotations

import json
import re

import duckdb

from offerlake import rules as R

_WS = "[ \t\n\r\f\v]*"


def _load(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    return con.execute(sql.replace("{d}", tables_dir)).fetchall()


def parse_exact(text):
    """The JSON value of text when it is exactly one value, else a sentinel."""
    if text is None:
        return _BAD
    try:
        return json.loads(text)
    except ValueError:
        return _BAD


_BAD = object()


def _text(v):
    if v is None:
        return None
    if isinstance(v, bool):
        s = "true" if v else "false"
    elif isinstance(v, str):
        s = v
    elif isinstance(v, int):
        s = str(v)
    elif isinstance(v, float):
        s = repr(v)
    else:
        s = json.dumps(v, separators=(",", ":"), ensure_ascii=False, sort_keys=True)
    return None if s.strip() == "" else s


def _get(obj, *path):
    for k in path:
        if not isinstance(obj, dict):
            return None
        obj = obj.get(k)
    return obj


def _first(*vals):
    for v in vals:
        if v is not None:
            return v
    return None


def _display(v):
    if isinstance(v, dict):
        return _text(v.get("display_name"))
    return _text(v)


def union_sources(tables_dir):
    rows = _load(tables_dir, "SELECT DISTINCT source, batch_ts, request_no, status, body FROM '{d}/api_responses.parquet'")
    out = []
    for source, ts, req, status, body in rows:
        ok = status in (200, 206) if source == "france_travail" else status == 200
        if not ok or source not in ("france_travail", "linkedin", "adzuna"):
            continue
        doc = parse_exact(body)
        if doc is _BAD:
            continue
        arr = None
        if source == "france_travail":
            arr = doc.get("resultats") if isinstance(doc, dict) else None
        elif source == "adzuna":
            arr = doc.get("results") if isinstance(doc, dict) else None
        elif isinstance(doc, list):
            arr = doc
        elif isinstance(doc, dict):
            for k in ("jobs", "data", "items"):
                if k in doc:
                    arr = doc[k]
                    break
        if not isinstance(arr, list):
            continue
        for pos, e in enumerate(arr):
            if source == "linkedin":
                oid = _text(_first(_get(e, "jobId"), _get(e, "id"))) if isinstance(e, dict) else None
            else:
                raw = _get(e, "id")
                oid = None if raw is None else ("" if raw == "" else _text(raw))
            out.append((source, ts, req, pos, oid, e))
    return out


def read_bronze(tables_dir):
    rows = _load(tables_dir, "SELECT file_name, content FROM '{d}/bronze_files.parquet'")
    out = []
    for name, content in rows:
        doc = parse_exact(content)
        if doc is _BAD:
            continue
        if isinstance(doc, dict) and "resultats" in doc:
            arr = doc["resultats"]
        elif isinstance(doc, list):
            arr = doc
        else:
            arr = None
        if isinstance(arr, list):
            out.extend((name, pos, e) for pos, e in enumerate(arr))
    return out


def harmonize(record):
    if not isinstance(record, dict):
        return None
    foreign = any(k in record for k in ("jobTitle", "title", "redirect_url"))
    if foreign:
        title = _text(_first(record.get("jobTitle"), record.get("title")))
        desc = _text(_first(record.get("description"), record.get("snippet")))
        text = (title or "").lower() + " " + (desc or "").lower()
        ws = any(s in text for s in R.WORK_STUDY_STEMS)
        return {
            "is_foreign": True,
            "offer_id": _text(_first(record.get("id"), record.get("jobId"))),
            "title": title, "description": desc,
            "employer": _display(_first(record.get("companyName"), record.get("company"))),
            "location": _display(record.get("location")),
            "contract_type": None,
            "contract_label": R.FOREIGN_WORK_STUDY_LABEL if ws else R.FOREIGN_OTHER_LABEL,
            "contract_nature": None, "salary": None, "published_raw": None,
            "url": _text(_first(record.get("url"), record.get("redirect_url"), record.get("link"))),
            "is_work_study": ws,
        }
    alt = record.get("alternance")
    return {
        "is_foreign": False,
        "offer_id": _text(record.get("id")),
        "title": _text(record.get("intitule")),
        "description": _text(record.get("description")),
        "employer": _display(_get(record, "entreprise", "nom")),
        "location": _display(_get(record, "lieuTravail", "libelle")),
        "contract_type": _text(record.get("typeContrat")),
        "contract_label": _text(record.get("typeContratLibelle")),
        "contract_nature": _text(record.get("natureContrat")),
        "salary": _text(_get(record, "salaire", "libelle")),
        "published_raw": _text(record.get("dateCreation")),
        "url": None,
        "is_work_study": alt if isinstance(alt, bool) else None,
    }


def _n(x):
    return (x or "").lower()


def _word(term, text):
    return re.search(r"(?<![\w])" + re.escape(term) + r"(?![\w])", text) is not None


def passes(h):
    if h["offer_id"] is None:
        return False
    ws = h["is_work_study"]
    if ws is None:
        ws = any(n in _n(h["contract_nature"]) for n in R.WORK_STUDY_NATURES)
    title, desc = _n(h["title"]), _n(h["description"])
    dur = [p.replace(r"\s*", _WS) for p in R.DURATION_TEXT_PATTERNS]
    return (
        ws
        and not _word("cdi", title)
        and any(t in title for t in R.TARGET_TITLES)
        and not any(t in _n(h["employer"]) for t in R.SCHOOL_EMPLOYERS)
        and not any(t in desc for t in R.SCHOOL_PHRASES)
        and any(t in _n(h["location"]) for t in R.TARGET_LOCATIONS)
        and (
            re.search("24" + _WS + "mois", _n(h["contract_label"])) is not None
            or any(re.search(p, title) or re.search(p, desc) for p in dur)
        )
    )


def skills(h):
    text = _n(h["title"]) + " " + _n(h["description"])
    return tuple(t for t in R.SKILLS if _word(t, text))


def resolve(url, oid):
    if url is not None and url not in R.MISSING_SPELLINGS and "francetravail" not in url.lower():
        return url
    if re.fullmatch(r"[0-9]{9,}", oid):
        return R.LINKEDIN_LINK + oid
    return R.FRANCE_TRAVAIL_LINK + oid


def curate(tables_dir):
    out = []
    for name, pos, rec in read_bronze(tables_dir):
        h = harmonize(rec)
        if h is None or not passes(h):
            continue
        out.append((
            name, pos, h["offer_id"], h["title"], h["employer"], h["location"], h["contract_type"],
            h["contract_label"], h["contract_nature"], h["salary"], h["published_raw"], skills(h),
            resolve(h["url"], h["offer_id"]),
        ))
    return out
