"""Misspellings against a comparison of all pairs of words."""

import random
from collections import Counter

from coursemetrics.operators.spelling import LONG, misspelled_terms

LETTERS = "abcdef"


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(last + (x != y), row[j] + 1, row[j - 1] + 1)
    return row[-1]


def slip(rng, word):
    """The word with one letter lost, added or changed."""
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1:], word[:i] + rng.choice(LETTERS) + word[i:],
                       word[:i] + rng.choice(LETTERS) + word[i + 1:]])


def test_every_misspelling_is_found(spark):
    rng, words = random.Random(9), []
    for size in (4, 5, 6, 7, 9, 12, *range(LONG - 3, LONG + 5), 40, 300):
        for _ in range(4):
            right = "".join(rng.choice(LETTERS) for _ in range(size))
            words += [right] * rng.choice([19, 20, 45, 100])
            for _ in range(6):
                wrong = slip(rng, right)
                words += [slip(rng, wrong) if rng.random() < 0.7 else wrong] * rng.choice([1, 1, 2, 5])
    n = Counter(w for w in words if len(w) >= 5)
    want = {}
    for word, count in n.items():
        near = [(distance(word, w), -m, w) for w, m in n.items() if m >= 20 * count and abs(len(w) - len(word)) < 3]
        near = [x for x in near if 1 <= x[0] <= 2]
        if near:
            edits, less, right = min(near)
            want[word] = (count, right, -less, edits)
    lines = [(" ".join(w.title() + "'" for w in words[i:i + 9]),) for i in range(0, len(words), 9)]
    got = {r.word: tuple(r)[1:] for r in misspelled_terms(spark.createDataFrame(lines, "line string")).collect()}
    assert got == want
    assert {len(w) for w in want} >= {5, 8, LONG - 1, LONG, LONG + 2, 40, 300}
