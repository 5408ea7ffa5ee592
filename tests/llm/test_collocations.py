"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from coursemetrics.llm.collocations import Grouping, collocations
from tests.llm.rows import documents, odd_documents, prose, vocabulary


def by_hand(rows, least, top):
    totals, counts = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for n in (1, 2, 3):
                counts.update((lang, tuple(words[i:i + n])) for i in range(len(words) - n + 1))
    candidates = {key: a for key, a in counts.items() if len(key[1]) > 1 and a >= least}
    inside = Counter()
    for (lang, words), a in candidates.items():
        if len(words) == 3:
            for part in (words[:2], words[1:]):
                inside[lang, part] = max(inside[lang, part], a)
    out = {}
    for (lang, words), a in candidates.items():
        if inside[lang, words] * 100 >= 50 * a:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        out.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return sorted((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
                  for lang, found in out.items()
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1))


@pytest.mark.parametrize("group_suffixes", [1_000_000, 300, 20])
def test_phrases_match_a_plain_count(spark, group_suffixes):
    """Small groups lengthen the prefixes by a second and a third word."""
    rng, words = random.Random(8), vocabulary(12, 3)
    rows = odd_documents() + [
        (300 + i, prose(rng, words, 90) + " The Big  red\tdog, the big red cat; É É é", ("en", "fr", None)[i % 3], "s", 1)
        for i in range(40)]
    got = collocations(documents(spark, rows), top=60, group_suffixes=group_suffixes).collect()
    want = by_hand(rows, 10, 60)
    assert sorted(map(tuple, got)) == want
    assert {r[0] for r in want} == {"en", "fr", "und"} and any(r[2].count(" ") == 2 for r in want)


def test_large_counts_stay_exact(spark):
    """One phrase so often that the products of its counts pass 64 bits when squared again."""
    rows = [(1, "up down " * 400_000 + "down", "en", "s", 1)]
    got = {r.phrase: tuple(r)[3:] for r in collocations(documents(spark, rows)).collect()}
    assert got == {r[2]: r[3:] for r in by_hand(rows, 10, 60)}


def test_groups_hold_about_as_much_as_asked():
    rng = np.random.default_rng(1)
    sizes = rng.integers(0, 50, 1 << 16)
    sizes[77] = 90_000
    grouping = Grouping.of_slots(sizes, 10_000)
    first = np.repeat(np.arange(1 << 16), sizes).astype(np.uint64)
    second = rng.integers(0, 1 << 62, len(first)).astype(np.uint64)
    filled = np.bincount(grouping.cells(first, second), minlength=len(grouping.group_parts))
    assert filled.max() < 11_000 and np.median(filled) > 8_000


def test_no_phrases(spark):
    docs = documents(spark, odd_documents())
    assert collocations(docs.limit(0)).count() == 0
    assert collocations(docs.where("doc_id in (100, 101, 102)")).count() == 0
