"""Tokenizer rules, stop-word matching, rankings and the approximate top words."""

from __future__ import annotations

from collections import Counter

import pytest

from coursemetrics.functions.text import explode_tokens
from coursemetrics.operators import keywords as kw
from coursemetrics.operators import subtitles
from coursemetrics.operators.sketches import top_frequent
from coursemetrics.plans import keywords as plans

LINE_SCHEMA = "line_id long, course_id long, chapter_id long, line_no int, line string"


def lines_df(spark, texts, course=1, chapter=10):
    rows = [(i + 1, course, chapter, i + 1, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def stop_df(spark, words):
    return spark.createDataFrame([(w,) for w in words], "word string")


def tokens_of(spark, text):
    return [r.word for r in explode_tokens(lines_df(spark, [text])).collect()]


@pytest.mark.parametrize("text,expected", [
    ("Don't stop-words, HTML5!", ["dont", "stopwords", "html"]),
    ("00:00:01,000 --> 00:00:04,000", []),
    ("café  über", ["caf", "ber"]),
    ("a\tb \t c\t", ["a\tb", "c\t"]),
    ("The Spark the SPARK", ["the", "spark", "the", "spark"]),
    ("line with a carriage return\r", ["line", "with", "a", "carriage", "return\r"]),
    ("<i>Italic</i> text", ["iitalici", "text"]),
    ("", []),
    ("   ", []),
])
def test_tokenizer_cases(spark, text, expected):
    assert tokens_of(spark, text) == expected


def test_stop_words_match_exactly(spark):
    lines = lines_df(spark, ["The Spark the SPARK"])
    assert [tuple(r) for r in kw.top_keywords(lines, stop_df(spark, ["the"])).collect()] == [(2, "spark")]
    # "The" never equals a cleaned token, so nothing is removed and ties rank by word
    assert [tuple(r) for r in kw.top_keywords(lines, stop_df(spark, ["The"])).collect()] == \
        [(2, "spark"), (2, "the")]


def test_repeated_lines_count_again_and_counts_sum_to_tokens(spark):
    lines = lines_df(spark, ["alpha beta", "alpha beta", "gamma"])
    counts = {r.word: r.n for r in kw.word_counts(explode_tokens(lines)).collect()}
    assert counts == {"alpha": 2, "beta": 2, "gamma": 1}


def test_top_k_ranks_by_count_then_code_point(spark):
    # made-up words chosen to tie
    lines = lines_df(spark, ["b a B Z z", "a b", "ä"])
    ranked = [tuple(r) for r in kw.top_keywords(lines, stop_df(spark, []), k=3).collect()]
    assert ranked == [(3, "b"), (2, "a"), (2, "z")]


def test_derived_stop_words_are_in_every_course(spark):
    rows = [(1, 1, 10, 1, "common alpha"), (2, 2, 20, 1, "common beta"), (3, 3, 30, 1, "Common gamma")]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    assert [r.word for r in kw.derive_stopwords(lines).collect()] == ["common"]
    auto = [tuple(r) for r in kw.top_keywords_auto_stop(lines).collect()]
    assert auto == [(1, "alpha"), (1, "beta"), (1, "gamma")]


def test_stop_list_check_flags_unmatchable_entries(spark):
    # made-up list with a byte-order mark, capitals, padding, an apostrophe and a CR
    entries = ["\ufeffwe", "the", "the", "The", " so", "", "it's", "okay\r"]
    result = {r.word: (r.copies, r.matchable) for r in kw.stop_list_check(stop_df(spark, entries)).collect()}
    assert result == {"\ufeffwe": (1, False), "the": (2, True), "The": (1, False), " so": (1, False),
                      "": (1, False), "it's": (1, False), "okay\r": (1, True)}


def test_vocabulary_size_counts_lines_without_tokens(spark):
    rows = [(1, 1, 10, 1, "1"), (2, 1, 10, 2, "alpha alpha the"), (3, 1, 11, 1, "beta"),
            (3, 1, 11, 1, "beta")]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {(r.course_id, r.chapter_id): (r.lines, r.tokens, r.distinct_words)
           for r in kw.course_vocabulary_size(lines, stop_df(spark, ["the"])).collect()}
    assert got == {(1, 10): (2, 2, 1), (1, 11): (2, 2, 1), (1, None): (4, 4, 2)}


def test_approx_top_keywords_error_bound(spark, mid_dir):
    exact = {r.word: r.n for r in plans.word_counts(spark, mid_dir).collect()}
    total = sum(exact.values())
    approx = plans.approx_top_keywords(spark, mid_dir, k=10, eps=0.00025).collect()
    assert len(approx) <= 10
    kth = sorted(exact.values(), reverse=True)[9]
    for r in approx:
        assert abs(r.est_n - exact[r.word]) <= 0.0005 * total
        assert exact[r.word] >= kth - 0.001 * total
    listed = {r.word for r in approx}
    for word, n in exact.items():
        if n > kth + 0.001 * total:
            assert word in listed


def test_frequent_items_keep_their_bound_with_far_fewer_slots_than_words(spark, small_dir):
    tokens = explode_tokens(spark.read.parquet(f"{small_dir}/subtitle_lines.parquet"))
    exact = Counter(r.word for r in tokens.collect())
    slack = 0.02 * sum(exact.values())
    found = top_frequent(tokens.repartition(4), "word", 10, 0.02, "word", "est_n").collect()
    est = {r.word: r.est_n for r in found}
    kth = exact.most_common(10)[-1][1]
    assert len(est) == 10
    assert all(exact[word] <= n <= exact[word] + slack for word, n in est.items())
    assert all(word in est for word, n in exact.items() if n > kth + slack)
    assert top_frequent(tokens.where("false"), "word", 10, 0.02, "word", "est_n").count() == 0


def test_subtitle_cues_match_a_plain_parse(spark, small_dir):
    lines = spark.read.parquet(f"{small_dir}/subtitle_lines.parquet")
    cues = subtitles.subtitle_cues(lines)
    rows = sorted({(r.line_id, r.course_id, r.chapter_id, r.line_no, r.line) for r in lines.collect()},
                  key=lambda r: (r[1], r[2], r[3], r[0]))
    expected = {}
    current = {}
    for _, course, chapter, _, text in rows:
        text = text.rstrip("\r")
        key = (course, chapter)
        if text.strip() == "":
            current.pop(key, None)
            continue
        if key not in current:
            current[key] = [text]
            expected.setdefault(key, []).append(current[key])
        else:
            current[key].append(text)
    got = {}
    for r in cues.orderBy("course_id", "chapter_id", "cue_index").collect():
        got.setdefault((r.course_id, r.chapter_id), []).append(r)
    assert set(got) == set(expected)
    for key, cue_lines in expected.items():
        assert len(got[key]) == len(cue_lines)
        for row, parts in zip(got[key], cue_lines):
            assert row.text == "\n".join(parts[2:])
            if parts[0].strip().isdigit():
                assert row.cue_number == int(parts[0].strip())


def test_cue_times_are_parsed(spark):
    lines = lines_df(spark, ["1", "00:01:02,345 --> 00:01:04,000", "Hello there", "", "x", "bad", "text"])
    cues = subtitles.subtitle_cues(lines).orderBy("cue_index").collect()
    assert (cues[0].cue_number, cues[0].start_ms, cues[0].end_ms, cues[0].text) == (1, 62345, 64000, "Hello there")
    assert (cues[1].cue_number, cues[1].start_ms, cues[1].text) == (None, None, "text")


def test_word_course_frequency_counts_spread(spark):
    rows = [(1, 1, 10, 1, "a b"), (2, 1, 11, 1, "a"), (3, 2, 20, 1, "a a")]
    lines = spark.createDataFrame(rows, LINE_SCHEMA)
    got = {r.word: (r.courses, r.chapters, r.n) for r in kw.word_course_frequency(lines).collect()}
    assert got == {"a": (2, 3, 4), "b": (1, 1, 1)}


def test_flag_stopwords_ignores_repeats(spark):
    words = spark.createDataFrame([("the",), ("spark",)], "word string")
    flagged = {r.word: r.is_stopword for r in
               kw.flag_stopwords(words, stop_df(spark, ["the", "the", " the"])).collect()}
    assert flagged == {"the": True, "spark": False}


def test_keyword_plan_uses_one_top_k_pass(spark, small_dir):
    plan = plans.top_keywords(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "TakeOrderedAndProject" in plan
    assert "CartesianProduct" not in plan and "BatchEvalPython" not in plan


def test_search_index_finds_a_word_and_its_first_moment(spark, tmp_path):
    # made-up subtitle file: a word before any time line, then in two cues; "the" is a stop word
    text = ["Graphs", "00:00:01,500 --> 00:00:04,000", "the graphs and graphs", "",
            "00:01:00,000 --> 00:01:02,000", "trees, graphs"]
    lines = spark.createDataFrame([(i, 1, 10, i, line) for i, line in enumerate(text)],
                                  "line_id long, course_id long, chapter_id long, line_no int, line string")
    path = str(tmp_path / "index")
    subtitles.write_search_index(
        subtitles.search_index(lines, spark.createDataFrame([("the",)], "word string")), path)
    assert [tuple(r) for r in subtitles.look_up(spark, path, "graphs").collect()] == [("graphs", 1, 10, 4, 1500)]
    assert subtitles.look_up(spark, path, "trees").first()["first_ms"] == 60000
    assert subtitles.look_up(spark, path, "the").count() == 0
