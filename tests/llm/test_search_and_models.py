"""Vector search, language identification and quality scores on made-up rows."""

import math
import random

import numpy as np
from pyspark.sql import functions as F

from coursemetrics.llm.language_id import fit_language_model, predicted_language
from coursemetrics.llm.quality_model import score_quality
from coursemetrics.llm.vector_search import nearest_neighbours
from tests.llm.rows import documents, odd_documents, prose, vocabulary

VECTORS = "vec_id long, embedding array<float>, label int, id string, list int"


def vectors(n=1500, width=24):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((6, width)) * 2
    rows = [(i, (centres[i % 6] + rng.standard_normal(width)).astype(np.float32).tolist(), 0, "", 0)
            for i in range(n)]
    common = rows[7][1]
    rows += [(n + i, common, 0, "", 0) for i in range(300)] + [rows[20], rows[21]]
    return rows + [(90001, None, 0, "", 0), (90002, [0.0] * width, 0, "", 0), (None, common, 0, "", 0),
                   (90003, [None] + common[1:], 0, "", 0), (90004, [math.nan] + common[1:], 0, "", 0),
                   (90000, [math.inf] + common[1:], 0, "", 0), (90006, [1.0, 2.0], 0, "", 0), (90007, [], 0, "", 0)]


def test_neighbours_against_brute_force(spark):
    rows = vectors()
    table = spark.createDataFrame(rows, VECTORS)
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, lists=24).collect()
    usable = {r[0]: np.array(r[1], float) for r in rows if r[0] is not None and r[0] < 90000}
    ids, matrix = np.array(list(usable)), np.stack(list(usable.values()))
    found = {}
    for r in got:
        assert r.vec_id != r.query_id
        assert math.isclose(r.score, np.linalg.norm(usable[r.vec_id] - usable[r.query_id]), abs_tol=1e-12)
        found.setdefault(r.query_id, []).append((r["rank"], r.score, r.vec_id))
    assert sorted(found) == [i for i in sorted(usable) if i % 20 == 0]
    hits = 0
    for query, near in found.items():
        near.sort()
        assert [n[0] for n in near] == list(range(1, 11))
        assert [n[1:] for n in near] == sorted(n[1:] for n in near)
        distance = np.linalg.norm(matrix - usable[query], axis=1)
        distance[ids == query] = np.inf
        hits += len({n[2] for n in near} & set(ids[np.lexsort((ids, distance))[:10]].tolist()))
    assert hits / (10 * len(found)) >= 0.95


def test_outliers_have_all_their_neighbours(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((20, 16)) * 20
    rows = [(i, centres[i % 20] + rng.standard_normal(16) * 0.1) for i in range(1200)]
    rows += [(2000 + i, rng.standard_normal(16) * 300) for i in range(60)]
    rows += [(3000, rows[0][1] + 0.001 * i) for i in range(15)]
    table = spark.createDataFrame([(i, v.tolist(), 0, "", 0) for i, v in rows], VECTORS)
    got = nearest_neighbours(table, F.col("vec_id").isin(0, *range(2000, 2060)), lists=100)
    assert {r.query_id: r["count"] for r in got.groupBy("query_id").count().collect()} == dict.fromkeys(
        [0, *range(2000, 2060)], 10)


def test_recall_on_a_table_sorted_by_cluster(spark):
    rng = np.random.default_rng(9)
    dense = np.repeat(rng.standard_normal((4, 24)) * 30, 100, axis=0) + rng.standard_normal((400, 24)) * 0.01
    matrix = np.concatenate([dense, rng.standard_normal((1600, 24))])
    table = spark.createDataFrame([(i, v.tolist(), 0, "", 0) for i, v in enumerate(matrix)], VECTORS.replace("float", "double"))
    got = nearest_neighbours(table.coalesce(1), F.col("vec_id") % 20 == 0, lists=24).collect()
    hits = 0
    for query in range(0, 2000, 20):
        distance = np.linalg.norm(matrix - matrix[query], axis=1)
        distance[query] = np.inf
        hits += len({r.vec_id for r in got if r.query_id == query} & set(np.argsort(distance)[:10].tolist()))
    assert hits / 1000 >= 0.95


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame(vectors(), VECTORS)
    few = table.where("vec_id in (0, 20, 21)")
    assert nearest_neighbours(few, F.col("vec_id") == 0).count() == 2
    assert nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert nearest_neighbours(table.where("vec_id = 90001"), F.lit(True)).count() == 0


def test_languages_of_held_out_texts(spark):
    rng = random.Random(8)
    letters = {"aa": "abcdefg", "bb": "efghijk", "cc": "абвгдеж"}
    words = {lang: ["".join(rng.choice(own) for _ in range(rng.randint(2, 8))) for _ in range(300)]
             for lang, own in letters.items()}
    rows = [(i, prose(rng, words[lang], rng.randint(8, 120)), lang, "s", 1)
            for i in range(400) for lang in [("aa", "aa", "bb", "cc")[i % 4]]]
    table = documents(spark, rows)
    model = fit_language_model(table.where("doc_id % 3 <> 1"))
    held = table.where("doc_id % 3 = 1").select("lang", predicted_language(model, "text").alias("p")).collect()
    assert sum(r.lang == r.p.lang_pred for r in held) / len(held) > 0.97
    assert not any(r.p.rejected for r in held)
    odd = spark.createDataFrame([(None,), ("",), ("12 34 …",), ("ΩΨΦΞ ΔΘΛ " * 60,)], "text string")
    got = [r.p for r in odd.select(predicted_language(model, "text").alias("p")).collect()]
    assert [g.lang_pred for g in got[:3]] == ["und"] * 3
    assert all(g.rejected for g in got)


def test_an_unlearned_language_in_the_same_letters_is_rejected(spark):
    """The languages are made up; the unlearned one shares a third of its words with a learned one."""
    rng = random.Random(8)

    def words(letters, n=300):
        return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n)]

    learned = {"aa": words("abcdefg"), "bb": words("efghijk")}
    other = learned["aa"][:100] + words("abcdefghijk", 200)
    rows = [(i, prose(rng, learned[lang], rng.randint(8, 120)), lang, "s", 1)
            for i in range(400) for lang in [("aa", "bb")[i % 2]]]
    rows += [(400, "zq xv " * 40, "aa", "s", 1)] + [(500 + i, prose(rng, learned["aa"], 60), "few", "s", 1) for i in (0, 1)]
    model = fit_language_model(documents(spark, [r for r in rows if r[0] % 3 != 2]))
    assert not any(model.predict([r[1] for r in rows if r[0] % 3 == 2 and r[0] < 400])[2])
    rejected = model.predict([prose(rng, other, rng.randint(40, 120)) for _ in range(60)])[2]
    assert sum(rejected) >= 57


def test_copies_of_a_text_count_once_in_training(spark):
    rng, words = random.Random(5), vocabulary(300)
    texts = [prose(rng, words, 40) for _ in range(40)]
    once = fit_language_model(documents(spark, [(i, t, "en", "s", 1) for i, t in enumerate(texts)]))
    copied = fit_language_model(documents(spark, [(i, t, "en", "s", 1) for i, t in enumerate(texts + texts[:1] * 500)]))
    assert np.array_equal(once.idf, copied.idf)


def test_language_model_without_labels(spark):
    model = fit_language_model(documents(spark, odd_documents()).where("lang = 'none'"))
    assert predicted_language(model, F.lit("words")) is not None
    assert model.predict(["words", None])[0] == ["und", "und"]


def test_quality_of_held_out_texts(spark):
    rng, words = random.Random(2), vocabulary(400)
    rows, labels = odd_documents(), [(100, 1, "x"), (5, None, "x"), (None, 1, "x")]
    for i in range(1000, 1600):
        good = i % 4 != 0
        text = prose(rng, words, rng.randint(10, 200))
        rows.append((i, text if good else " | ".join(text.split()), "en", "s", 1))
        labels.append((i, int(good), "x"))
    table = documents(spark, rows)
    scored = score_quality(table, spark.createDataFrame(labels, "doc_id long, quality int, label string"),
                           F.col("doc_id") % 5 != 0).collect()
    assert len(scored) == len(rows)
    assert all(0 <= r.score <= 1 for r in scored)
    held = [r for r in scored if r.doc_id and r.doc_id >= 1000 and r.doc_id % 5 == 0]
    assert sum((r.score >= 0.5) == (r.doc_id % 4 != 0) for r in held) / len(held) > 0.97
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_quality(table, none, F.lit(True)).collect()} == {0.5}
