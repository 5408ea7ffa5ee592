"""Small documents made up for the tests; no name, number or address in them is real."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def vocabulary(size: int, seed: int = 1) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(size)]


def prose(rng: random.Random, words: list[str], n: int) -> str:
    out = [rng.choice(words) + ("." if i % 11 == 10 else "") for i in range(n)]
    return "".join(w + ("\n" if i % 29 == 28 else " ") for i, w in enumerate(out)).strip()


def odd_documents() -> list[tuple]:
    """Nulls in every column, empty and wordless texts, repeated rows, repeated ids with other
    texts, one word without end, and one very long text."""
    rng, words = random.Random(3), vocabulary(300)
    plain = [(i, prose(rng, words, rng.randint(5, 160)), "en", f"s{i % 3}", 1) for i in range(40)]
    return plain + [
        (100, None, "en", "s0", None), (101, "", "en", "s0", 0), (102, " \n\t ", None, None, 4),
        (103, "…", "en", None, 1), (None, plain[3][1], "en", "s1", 1), (None, "alone without an id", None, "s1", 1),
        plain[5], plain[5], (7, "another text under a known id", "en", "s2", 1),
        (104, "x" * 60_000, "en", "s0", 60_000), (105, prose(rng, words, 30_000), "en", "s1", 1),
        (106, "日本語 текст ñandú ▁   naïve 1.2.3.4", "xx", "s9", 1)]


def documents(spark, rows):
    """A documents table with more columns, named like those that operators add."""
    return spark.createDataFrame(
        [(*r, "x", "y", 1, "z") for r in rows],
        SCHEMA + ", row string, key string, start int, component_id string")
