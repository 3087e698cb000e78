"""Small tables made up for the tests, with nulls, repeats, odd blanks and long texts."""

from __future__ import annotations

import random

WORDS = "red green blue Éclair straße 42 tide moor finch quartz lamp over under the of a".split()


def made_up_text(rng: random.Random, n: int) -> str:
    return "".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", "\t", ", "]) for _ in range(n))


def documents(seed: int = 1, n: int = 60) -> list[tuple]:
    """(doc_id, text, source, pos, id): the last two are extra columns with clashing names."""
    rng = random.Random(seed)
    rows = [(i, made_up_text(rng, rng.randrange(60)), rng.choice(["a", "b", "ab", None]), "x", 1) for i in range(n)]
    rows += [(100, None, "a", None, None), (101, "", None, "y", 2), (102, " \n\n\t", "a", "y", 2),
             (103, made_up_text(rng, 9000), "b", None, 3), (None, "red\nGreen ", "b", None, None)]
    return rows + [rows[3], rows[3], (3, "another text\nunder a used id", "a", None, None)]


SCHEMA = "doc_id long, text string, source string, pos string, id int"
