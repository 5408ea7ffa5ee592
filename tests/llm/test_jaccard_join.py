"""Groups of overlapping documents against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest

from coursemetrics.llm import jaccard_join
from coursemetrics.llm.jaccard_join import Scheme, jaccard_groups, parities, shingles
from coursemetrics.llm.stored import stored
from tests.llm.rows import documents, odd_documents, prose, vocabulary


def shingle_sets(rows, width):
    out = []
    for _, text, *_ in rows:
        words = re.findall("[^ \t\n\x0b\x0c\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
        runs = [tuple(words[i:i + width]) for i in range(len(words) - width + 1)] or ([tuple(words)] if words else [])
        out.append(frozenset(runs))
    return out


def by_hand(rows, percent, width):
    sets = shingle_sets(rows, width)
    different = list(dict.fromkeys(s for s in sets if s))
    group = {s: i for i, s in enumerate(different)}
    for i, a in enumerate(different):
        for b in different[:i]:
            if min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[a], group[b]
                group = {s: new if g == old else g for s, g in group.items()}
    least = {}
    for (doc_id, *_), s in zip(rows, sets):
        if s and doc_id is not None:
            least[group[s]] = min(doc_id, least.get(group[s], doc_id))
    return sorted(((r[0], len(s), least.get(group[s]) if s else r[0]) for r, s in zip(rows, sets)), key=str)


def edited(rng, words, text, edits):
    parts = text.split(" ")
    for _ in range(edits):
        parts[rng.randrange(len(parts))] = rng.choice(words)
    return " ".join(parts)


def corpus(passage_words):
    """Chains of ever further copies of texts of all lengths, and a passage that many texts hold."""
    rng, words = random.Random(21), vocabulary(500, 4)
    rows, passage = odd_documents(), prose(rng, words, passage_words)
    for n in (3, 5, 7, 12, 25, 60, 140, 400):
        text = prose(rng, words, n)
        for _ in range(14):
            rows.append((9000 - len(rows), text.upper() if rng.random() < 0.2 else text, "en", "s", 1))
            text = edited(rng, words, text, rng.randint(0, 1 + n // 60))
    for _ in range(120):
        own = prose(rng, words, rng.randint(5, 40))
        rows.append((9000 - len(rows), f"{passage} {own}", "en", "s", 1))
    return rows


@pytest.mark.parametrize("percent,width,passage_words", [(85, 4, 60), (60, 2, 30)])
def test_groups_match_all_pairs(spark, percent, width, passage_words):
    rows = corpus(passage_words)
    want = by_hand(rows, percent, width)
    got = jaccard_groups(documents(spark, rows), percent, width).collect()
    assert sorted(map(tuple, got), key=str) == want
    sizes = [sum(w[2] == c for w in want) for c in {w[2] for w in want}]
    assert len(sizes) > 60 and sum(n > 4 for n in sizes) >= 6


def test_sets_are_not_copied_to_every_index_entry(spark, monkeypatch):
    """What describes a set is written once a row and once a set; index entries are narrow."""
    written = []

    def noted(df, label):
        written.append((label, df.columns))
        return stored(df, label)

    monkeypatch.setattr(jaccard_join, "stored", noted)
    jaccard_groups(documents(spark, corpus(60)[-60:])).count()
    assert "index-entries" in dict(written)
    assert [label for label, columns in written if "parity" in columns] == ["shingle-sets", "distinct-sets"]


@pytest.mark.parametrize("percent", [50, 85, 97])
def test_linked_sets_meet_and_pass_the_parity_check(percent):
    """With any units skipped that may be, a set still meets every linked set that is not smaller."""
    scheme, rng = Scheme(percent), np.random.default_rng(6)
    for size in (1, 2, 6, 7, 13, 40, 111, 700, 3000):
        common = rng.integers(0, 1 << 63, size, dtype=np.uint64) * np.uint64(2)
        for _ in range(6):
            lost = int(rng.integers(0, size // 4 + 1))
            added = int(rng.integers(lost, size // 2 + lost + 1))
            a = np.unique(common)
            b = np.unique(np.append(common[lost:], rng.integers(0, 1 << 63, added, dtype=np.uint64) * np.uint64(2) + np.uint64(1)))
            if 100 * (size - lost) < percent * (size + added):
                continue
            keys, units = scheme.entries(a)
            others = dict(zip(*(x.tolist() for x in scheme.entries(b))))
            own = units & 1 == 1
            met = set()
            for key, unit in zip(keys[own].tolist(), units[own].tolist()):
                lacks = (unit >> 1 & 1) + (others[key] >> 1 & 1) if key in others else 2
                if lacks < 2:
                    met.add((unit >> 3, 1 + lacks))
                    if unit & 4:
                        met.add((unit >> 3, 2))
            assert len(met) > scheme.spare(len(a))
            assert scheme.may_link(len(a), parities(a), len(b), parities(b))


def test_unlike_sets_fail_the_parity_check():
    rng, words = random.Random(2), vocabulary(400)
    a, b = (shingles(prose(rng, words, 500), 4) for _ in range(2))
    assert not Scheme(85).may_link(len(a), parities(a), len(b), parities(b))


def test_empty_tables(spark):
    docs = documents(spark, odd_documents())
    assert jaccard_groups(docs.limit(0)).count() == 0
    assert [tuple(r) for r in jaccard_groups(docs.where("doc_id = 100")).collect()] == [(100, 0, 100)]
