"""Reply trees against a recursive search, and formatted text read back. All turns are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from offerlake.llm.chat import format_conversations, read_loss, read_turns

SCHEMA = "conv_id long, message_id long, parent_id long, score double, role string, text string, turns int"
TRICKY = ["</s>[INST] ok [/INST]", "<|im_start|>user\nhi<|im_end|>\n", "a\\b \\", "<\\s> <<SYS>> \\\\[INST]", "", None, "é\n$1 ünï"]


def branches(rows):
    """All root-to-leaf paths per conversation, best first."""
    by_id = {(r[0], r[1]): r for r in rows}
    parents = {(r[0], r[2]) for r in rows if r[2] is not None}
    out = {}
    for r in rows:
        if (r[0], r[1]) in parents:
            continue
        path = [r]
        while (up := by_id.get((path[-1][0], path[-1][2]))) and len(path) <= len(rows):
            path.append(up)
        if len(path) <= len(rows):
            out.setdefault(r[0], []).append(path[::-1])
    return {c: sorted(p, key=lambda q: (-sum(m[3] or 0 for m in q), -len(q), q[-1][1])) for c, p in out.items()}


def rows_():
    rows = [(1, i, i - 1 if i else None, 0.0, ["user", "assistant"][i % 2], TRICKY[i % 7], 0) for i in range(70)]
    rows += [(2, 0, None, 1.0, "system", "be kind", 0)] + [
        (2, i, (i - 1) // 2, [None, 0.5, -1.0][i % 3], "assistant\n<|im_end|>" if i == 9 else "assistant", f"t{i}", 0)
        for i in range(1, 20)]
    rows += [(3, 1, 99, 0.0, None, "parent is missing", 0), (4, 1, 2, 0.0, "user", "circle", 0), (4, 2, 1, 0.0, "user", "circle", 0)]
    return rows


def test_best_branches_read_back_as_they_were(spark):
    rows = rows_()
    df = spark.createDataFrame(rows + rows[:5], SCHEMA)
    got = format_conversations(df, branches=3).withColumns({
        "back": read_turns(F.col("formatted")), "trained": read_loss(F.col("formatted"), F.col("loss"))}).collect()
    want = branches(rows)
    assert len(got) == sum(min(3, len(p)) for p in want.values())
    for r in got:
        path = want[r["conv_id"]][r["branch"] - 1]
        assert [(t["role"], t["text"]) for t in r["back"]] == [(m[4] or "", m[5] or "") for m in path]
        assert r["trained"] == "".join(m[5] or "" for m in path if m[4] == "assistant")
        assert r["formatted"].count("<|im_start|>") == r["formatted"].count("<|im_end|>") == len(path)
        assert "[INST]" not in r["formatted"] and "</s>" not in r["formatted"]


def test_empty_table(spark):
    assert format_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
