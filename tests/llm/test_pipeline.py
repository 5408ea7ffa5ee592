"""All stages of the corpus pipeline in turn."""

import random

import corpus_pipeline
from tests.llm.rows import documents, odd_documents, prose, vocabulary


def test_documents_without_labels_reach_the_end_in_an_order_that_can_be_restored(spark, tmp_path):
    rng, words = random.Random(31), vocabulary(400)
    rows = [(i, t, None, s, n) for i, t, _, s, n in odd_documents()]
    rows += [(500 + i, prose(rng, words, 120), None, f"s{i % 2}", 1) for i in range(120)]
    documents(spark, rows).repartition(4).write.parquet(str(tmp_path / "documents.parquet"))
    got = corpus_pipeline.run(spark, str(tmp_path)).orderBy("mix_position").collect()
    assert {r.doc_id for r in got} > set(range(500, 620)) and all(0 <= r.mix_position <= 1 for r in got)
    # Every part of the order holds both large sources.
    quarters = [got[i * len(got) // 4:(i + 1) * len(got) // 4] for i in range(4)]
    assert all(sum(r.source == s for r in q) > len(q) // 6 for q in quarters for s in ("s0", "s1"))


def test_an_empty_table_passes_all_stages(spark, tmp_path):
    documents(spark, odd_documents()).limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
