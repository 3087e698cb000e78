"""Common-line removal against a direct count over all lines."""

from __future__ import annotations

from collections import Counter, defaultdict

from offerlake.llm.lines import drop_common_lines
from tests.llm.samples import SCHEMA, documents

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def key(line):
    return line.strip(BLANKS).translate(LOWER)


def expected(rows, min_chars, min_docs):
    seen = defaultdict(set)
    for r in rows:
        for line in (r[1] or "").split("\n"):
            seen[key(line)].add((r[0], r[1] or ""))
    out = []
    for r in rows:
        lines = (r[1] or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(seen[key(x)]) < min_docs]
        out.append((r[0], len(lines), len(lines) - len(kept), "\n".join(kept)))
    return Counter(out)


def test_equals_a_direct_count(spark):
    long_text = "\n".join(["menu" if i % 3 else f"line {i}" for i in range(1000)])
    rows = documents() + [(200 + i, f" keep {i}\n  MENU\t\nÉté\nété", "s", None, None) for i in range(12)]
    rows.append((300, long_text, "s", None, None))
    df = spark.createDataFrame(rows, SCHEMA)
    for min_chars, min_docs in ((1, 10), (4, 2)):
        got = Counter(tuple(r) for r in drop_common_lines(df, min_chars=min_chars, min_docs=min_docs).collect())
        assert got == expected(rows, min_chars, min_docs)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], SCHEMA)).count() == 0
