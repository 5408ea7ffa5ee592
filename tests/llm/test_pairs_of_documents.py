"""Near-duplicate groups and repeated passages against brute force."""

import random
import re

import pytest
import xxhash
from pyspark.sql import functions as F

from coursemetrics.llm import few
from coursemetrics.llm.near_duplicates import connected, drop_near_duplicates, linked_points, near_duplicate_groups
from coursemetrics.llm.near_duplicates import build_tree, shards_of
from coursemetrics.llm.repeated_passages import COVERS, remove_repeated_passages
from tests.llm.rows import documents, odd_documents, prose, vocabulary

WORD = re.compile("[^ \t\n\x0b\x0c\r]+")


def simhash(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    if not words:
        return 0
    grams = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(points, reach):
    group = {p: p for p in points}
    changed = True
    while changed:
        changed = False
        for a in points:
            for b in points:
                if (a ^ b).bit_count() <= reach and group[b] < group[a]:
                    group[a], changed = group[b], True
    return group


def near_copies():
    rng, words = random.Random(11), vocabulary(400, 2)
    rows = []
    for i in range(12):
        text = prose(rng, words, 260).split(" ")
        for j in range(5):
            copy = list(text)
            for _ in range(j * 2):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((1000 - len(rows), " ".join(copy), "en", "s", 1))
    return rows


def test_groups_match_brute_force(spark):
    rows = odd_documents() + near_copies()
    prints = {r[1]: simhash(r[1]) for r in rows}
    group = components(sorted(set(prints.values())), 3)
    least = {}
    for doc_id, text, *_ in rows:
        root = group[prints[text]]
        if doc_id is not None:
            least[root] = min(doc_id, least.get(root, doc_id))
    want = sorted(((r[0], f"{prints[r[1]]:016x}", least.get(group[prints[r[1]]])) for r in rows), key=str)
    got = near_duplicate_groups(documents(spark, rows)).select("doc_id", "fingerprint", "component_id").collect()
    assert sorted(map(tuple, got), key=str) == want
    assert len({w[2] for w in want}) < len(want) - 10


def test_one_document_of_each_group_stays(spark):
    rows = near_copies() + near_copies()[:7]
    kept = drop_near_duplicates(documents(spark, rows))
    groups = near_duplicate_groups(documents(spark, rows)).select("component_id").distinct()
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r[0] for r in groups.collect())
    assert kept.columns == documents(spark, rows).columns


def test_one_document_stays_where_ids_are_missing_or_repeated(spark):
    rng, words = random.Random(12), vocabulary(300)
    texts = [prose(rng, words, 400) for _ in range(3)]
    ids = [(None, None, None), (5, 5, 5), (None, 9, 9)]
    rows = [(i, f"{text} {end}", "en", "s", 1) for text, own in zip(texts, ids) for i, end in zip(own, ("", "x", "y"))]
    docs = documents(spark, rows)
    assert near_duplicate_groups(docs, reach=12).select("component_id").distinct().count() == 3
    kept = [(r.doc_id, next(i for i, t in enumerate(texts) if r.text.startswith(t)))
            for r in drop_near_duplicates(docs, reach=12).collect()]
    assert sorted(kept, key=lambda r: r[1]) == [(None, 0), (5, 1), (9, 2)]


def test_tree_brings_every_linked_pair_together():
    import numpy as np

    rng = np.random.default_rng(2)
    base = rng.integers(0, 2 ** 63, 3000, dtype=np.uint64)
    near = base[:400] ^ (np.uint64(1) << rng.integers(0, 64, 400, dtype=np.uint64)) ^ np.uint64(6)
    points = np.unique(np.concatenate([base, near]))
    tree = build_tree(points[::5], 3, 64)
    shards = [set(part.tolist()) for _, part in shards_of(tree, points, 3)]
    assert len(shards) > 4
    for a, b in zip(base[:400].tolist(), near.tolist()):
        assert any(a in s and b in s for s in shards)
    links = {frozenset(p) for a, b in linked_points(points, 3) for p in zip(a.tolist(), b.tolist())}
    assert {frozenset(p) for p in zip(base[:400].tolist(), near.tolist()) if p[0] != p[1]} <= links


def test_long_chains_join_into_one_component(spark):
    links = [(i, i + 1) for i in range(60)] + [(101, 100), (102, 101), (7, 7)]
    got = {r.node: r.root for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 61)} | {101: 100, 102: 100}


@pytest.mark.parametrize("period", COVERS)
def test_covers_give_every_difference(period):
    cover = COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def kept_words(rows, width):
    texts = [(doc_id, WORD.findall(text or "")) for doc_id, text, *_ in rows]
    first = {}
    for doc_id, words in texts:
        for i in range(len(words) - width + 1) if doc_id is not None else ():
            window = tuple(words[i:i + width])
            first[window] = min(doc_id, first.get(window, doc_id))
    out = []
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - width + 1) if doc_id is not None else ():
            if first[tuple(words[i:i + width])] < doc_id:
                gone.update(range(i, i + width))
        out.append((doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)))
    return sorted(out, key=str)


@pytest.mark.parametrize("width", [50, 12])
def test_repeated_passages_match_brute_force(spark, width):
    rng, words = random.Random(5), vocabulary(200, 9)
    passages = [prose(rng, words, n) for n in (width - 1, width, width + 1, 3 * width)]
    rows = odd_documents()
    for i in range(60):
        parts = [prose(rng, words, rng.randint(0, 70)), rng.choice(passages), prose(rng, words, rng.randint(0, 40)),
                 rng.choice(passages)]
        rows.append((500 - i, " ".join(parts), "en", "s", 1))
    got = remove_repeated_passages(documents(spark, rows), width).collect()
    want = kept_words(rows, width)
    assert sorted(map(tuple, got), key=str) == want
    assert sum(w[2] for w in want) > 1000


def test_only_texts_with_a_repeated_passage_are_shuffled(spark):
    """All others of a partition stay together."""
    rng, words = random.Random(12), vocabulary(300)
    passage = prose(rng, words, 60)
    rows = [(i, prose(rng, words, 80) + (" " + passage if i % 10 == 0 else ""), "en", "s", 1) for i in range(120)]
    table = documents(spark, rows).repartitionByRange(4, "doc_id").localCheckpoint()
    read_in = {r.doc_id: r.part for r in table.select("doc_id", F.spark_partition_id().alias("part")).collect()}
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        got = remove_repeated_passages(table).withColumn("part", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert [r.doc_id for r in sorted(got) if r.n_removed] == list(range(10, 120, 10))
    moves = {(read_in[r.doc_id], r.part) for r in got if not r.n_removed}
    assert len(moves) == len({part for _, part in moves}) == 4


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("places", [64, 1 << 26])
def test_join_of_few_rows_is_a_join(spark, monkeypatch, how, places):
    """With NULL and repeated keys, and whether or not the bit map tells keys apart."""
    monkeypatch.setattr(few, "PLACES", places)
    texts = spark.createDataFrame([(i % 90 if i % 7 else None, i % 3, f"text {i}") for i in range(300)], "a long, b int, text string")
    some = spark.createDataFrame([(i % 20 * 5, i % 3, i) for i in range(40)] + [(None, 1, 99)], "a long, b int, n long")
    got, want = few.join_few(texts, some, ["a", "b"], how), texts.join(some, ["a", "b"], how)
    assert got.columns == want.columns and sorted(map(repr, got.collect())) == sorted(map(repr, want.collect()))
    assert few.join_few(texts, some.limit(0), ["a", "b"], how).count() == (300 if how == "left" else 0)


def test_empty_tables(spark):
    empty = documents(spark, odd_documents()).limit(0)
    assert near_duplicate_groups(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
