"""Resampling towards a target text against a plain count of all n-grams."""

import hashlib
import math
import random
import re
import zlib

import pytest

from coursemetrics.llm.importance_sampling import resample
from tests.llm.rows import documents, odd_documents, prose, vocabulary

BUCKETS = 10_000


def features(text, longest):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lowered)
    grams = [" ".join(words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
    return len(words), [zlib.crc32(g.encode()) % BUCKETS for g in grams]


def by_hand(rows, target, percent, least_words, longest):
    corpus, wanted = [0] * BUCKETS, [0] * BUCKETS
    for texts, counts in (((r[1] for r in rows), corpus), (target, wanted)):
        for text in texts:
            for bucket in features(text, longest)[1]:
                counts[bucket] += 1
    all_s, all_t = sum(corpus) + BUCKETS, sum(wanted) + BUCKETS
    out = []
    for doc_id, text, *_ in rows:
        n_words, found = features(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * all_s / ((corpus[b] + 1) * all_t))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out.append([doc_id, len(found), weight, score, None, n_words >= least_words])
    able = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, row in enumerate(able[:percent * len(able) // 100], 1):
        row[4] = place
    return [tuple(r[:5]) for r in out]


@pytest.mark.parametrize("percent,longest", [(25, 2), (70, 3), (100, 1)])
def test_draws_match_a_plain_count(spark, percent, longest):
    rng, words = random.Random(4), vocabulary(150)
    rows = odd_documents() + [(200 + i, prose(rng, words[i % 3 * 40:], 60), "en", "s", 1) for i in range(60)]
    target = [prose(rng, words[80:], 90) for _ in range(8)] + [None, ""]
    got = resample(documents(spark, rows), spark.createDataFrame([(t,) for t in target], "text string"),
                   percent, longest=longest).collect()
    want = by_hand(rows, target, percent, 20, longest)
    # Of rows that are equal in everything, either may take the better rank.
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert sum(r[4] is not None for r in want) >= 20


def test_documents_like_the_target_are_drawn_more_often(spark):
    rng, words = random.Random(5), vocabulary(400)
    rows = [(i, prose(rng, words[:200] if i % 4 else words[200:], 80), "en", "s", 1) for i in range(200)]
    target = spark.createDataFrame([(prose(rng, words[200:], 4000),)], "text string")
    found = resample(documents(spark, rows), target).collect()
    alike = [r for r in found if r.doc_id % 4 == 0]
    assert min(r.weight for r in alike) > max(r.weight for r in found if r.doc_id % 4)
    assert sum(r.rank is not None for r in found) == 50
    # Chance alone would draw 12 or 13 of them.
    assert sum(r.rank is not None for r in alike) >= 25


def test_empty_tables(spark):
    docs = documents(spark, odd_documents())
    assert resample(docs.limit(0), docs.select("text")).count() == 0
    able = sum(features(r[1], 1)[0] >= 20 for r in odd_documents())
    assert resample(docs, docs.select("text").limit(0)).where("rank is not null").count() == able // 4
