"""Cleaning, token counts, encoding, personal data and mixtures on made-up rows."""

import base64
import collections
import math
import os
import random
import re

import pytest
import sentencepiece
import tiktoken

from coursemetrics.llm import queries
from coursemetrics.llm.byte_bpe import SPLIT_PATTERN, ByteBpe
from coursemetrics.llm.line_rules import clean_lines
from coursemetrics.llm.personal_data import KINDS, find_personal_data, formatted, redact_personal_data
from coursemetrics.llm.source_mix import mix_sources, mixture_plan
from coursemetrics.llm.token_counts import count_tokens
from tests.llm.rows import documents, odd_documents, prose, vocabulary

WORD = re.compile("[^ \t\n\x0b\x0c\r]+")
TOKENIZERS = os.environ["TOKENIZER_DIR"]


def by_text(table, result_rows, rows):
    """Results in the order of the input, matched by id where ids are unique."""
    found = {r.doc_id: r for r in result_rows}
    seen = collections.Counter(r[0] for r in rows)
    return [(r, found[r[0]]) for r in rows if seen[r[0]] == 1]


def test_line_figures_match_brute_force(spark):
    rng, words = random.Random(6), vocabulary(40)
    rows = odd_documents() + [(900 + i, prose(rng, words[:rng.randint(2, 40)], 150), "en", "s", 1) for i in range(30)]
    rows += [(950, "one two\none two\n\n\none  two\none two\r\na#b $5 <i>", "en", "s", 1)]
    got = clean_lines(documents(spark, rows)).collect()
    assert len(got) == len(rows)
    for (_, text, *_), r in by_text(None, got, rows):
        text = text or ""
        words_ = WORD.findall(text)
        windows = [tuple(words_[i:i + 5]) for i in range(len(words_) - 4)]
        often = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(5)}
        lines = text.split("\n")
        dup = sum(bool(WORD.search(line)) and line in set(lines[:i]) for i, line in enumerate(lines))
        want = (len(words_), sum(map(len, words_)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(words_) < 10 or 100 * len(repeated) > 20 * len(words_))


def test_lines_that_break_a_rule_go(spark):
    rng, words = random.Random(7), vocabulary(300)
    good = prose(rng, words, 60)
    menu = "Home | News | About | Contact | Help"
    notice = "All rights reserved."
    others = [(100 + i, f"{prose(rng, words, 60)}\n{notice}", None, None, 1) for i in range(9)]
    rows = [(1, f"{good}\n{menu}\n{notice}", None, None, 1), (2, "\n".join([good[:60]] + [menu + str(i) for i in range(9)]), None, None, 1),
            (3, good.replace(" ", "!!! "), None, None, 1)]
    got = {r.doc_id: r for r in clean_lines(documents(spark, rows + others)).collect()}
    assert got[1].kept and got[1].clean_text == good
    assert not got[2].kept and not got[3].kept


def test_prose_of_any_script_is_kept_and_its_notices_go(spark):
    """Sentences in scripts with combining marks, and site notices in several languages."""
    rng = random.Random(8)
    spoken = {
        "hi": "नदी के किनारे बच्चे हर सुबह खेलते हैं और शाम को दादी उन्हें पुरानी कहानियाँ सुनाती हैं।",
        "ta": "ஆற்றின் கரையில் குழந்தைகள் தினமும் காலையில் விளையாடுகிறார்கள் பிறகு பள்ளிக்குச் செல்கிறார்கள்.",
        "th": "เด็ก ๆ เล่น ที่ ริมแม่น้ำ ทุกเช้า และ ตอนเย็น คุณยาย เล่า นิทาน เก่า ให้ ฟัง",
        "es": "Los niños juegan cada mañana junto al río y por la tarde la abuela les cuenta historias viejas.",
    }
    notices = {"hi": "सर्वाधिकार सुरक्षित 2019", "ta": "அனைத்து உரிமைகளும் பாதுகாக்கப்பட்டவை",
               "th": "สงวนลิขสิทธิ์ทั้งหมด", "es": "Todos los derechos reservados"}
    rows, clean = [], {}
    for lang, text in spoken.items():
        words = [a + b for a in text.split() for b in text.split()]  # invented, in the same script
        for i in range(12):
            clean[len(rows)] = " ".join(rng.sample(words, 12))
            rows.append((len(rows), f"{notices[lang].replace('2019', str(2000 + i))}\n{clean[len(rows)]}", lang, "s", 1))
    got = clean_lines(documents(spark, rows)).collect()
    assert all(r.kept for r in got) and {r.doc_id: r.clean_text for r in got} == clean


def test_lines_of_copies_are_no_boilerplate(spark):
    """Forty near-copies share all lines but one."""
    rng, words = random.Random(9), vocabulary(300)
    text = [prose(rng, words, 12).replace("\n", " ") for _ in range(30)]
    rows = [(i, "\n".join([*text[:i % 30], prose(rng, words, 12).replace("\n", " "), *text[i % 30 + 1:]]), "en", "s", 1)
            for i in range(40)]
    assert all(r.kept and not r.n_lines_removed for r in clean_lines(documents(spark, rows)).collect())


def test_texts_are_not_shuffled_to_lose_their_boilerplate(spark):
    """Nor does the result depend on whether tasks can be told all boilerplate lines."""
    rng, words = random.Random(10), vocabulary(300)
    rows = odd_documents() + [(900 + i, f"{prose(rng, words, 40)}\nMade-up notice number {i % 2}", "en", "s", 1) for i in range(60)]
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        cleaned = clean_lines(documents(spark, rows))
        plan = cleaned._jdf.queryExecution().executedPlan().toString()
        got = cleaned.collect()
        joined = clean_lines(documents(spark, rows), told_lines=0).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "Exchange" not in plan and "Join" not in plan
    assert sum(r.n_lines_removed for r in got) >= 60
    assert sorted(map(repr, got)) == sorted(map(repr, joined))


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts_and_cache(spark, tmp_path, name):
    rows = odd_documents() + [(800, "a▁b  c <s> </s>", None, None, 1), (801, "a b  c <s> </s>", None, None, 1)]
    path, cache = os.path.join(TOKENIZERS, name), str(tmp_path / "counts")
    table = documents(spark, rows)
    got = count_tokens(table, path, cache).collect()
    if name.endswith(".model"):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        count = lambda t: len(library.encode(t))
    else:
        from tokenizers import Tokenizer
        library = Tokenizer.from_file(path)
        count = lambda t: len(library.encode(t, add_special_tokens=False).ids)
    want = sorted(((r[0], len((r[1] or "").encode()), count(r[1] or "")) for r in rows), key=str)
    assert sorted(map(tuple, got), key=str) == want
    stored = spark.read.parquet(cache).count()
    assert stored == spark.read.parquet(cache).select("content").distinct().count() < len(rows)
    again = documents(spark, rows + [(802, "one text more", None, None, 1)])
    assert count_tokens(again, path, cache).count() == len(rows) + 1
    assert spark.read.parquet(cache).count() == stored + 1
    assert count_tokens(table.limit(0), path, str(tmp_path / "none")).count() == 0


def test_encoding_matches_the_library_and_round_trips(spark):
    path = os.path.join(TOKENIZERS, "byte_bpe_multi_50k.tiktoken")
    rng = random.Random(1)
    wild = "".join(chr(rng.choice((rng.randrange(32, 127), rng.randrange(160, 0x2FFF), 0x1F600, 10, 32))) for _ in range(4000))
    rows = odd_documents() + [(700, wild, None, None, 1), (701, "don't  we'll\r\n\t 12³ <|endoftext|>", None, None, 1)]
    codec = ByteBpe(spark, path)
    got = (documents(spark, rows).withColumn("ids", codec.encode("text"))
           .withColumn("back", codec.decode("ids")).withColumn("both", codec.round_trip("text"))
           .select("text", "ids", "back", "both").collect())
    with open(path, "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert len(got) == len(rows)
    for r in got:
        assert r.ids == library.encode_ordinary(r.text or "")
        assert bytes(r.back) == bytes(r.both.decoded) == (r.text or "").encode()
        assert r.both.ids == r.ids
    decoded = spark.createDataFrame([(None,), ([],)], "ids array<int>").select(codec.decode("ids").alias("b"))
    assert [bytes(r.b) for r in decoded.collect()] == [b"", b""]


FORMATS = (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
           r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]")


def plain_formats(text):
    def fits(kind, match):
        digits = re.sub("[^0-9]", "", match)
        if kind == 1:
            return all(int(p) <= 255 for p in match.split("."))
        if kind == 2:
            total = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(map(int, reversed(digits))))
            return 12 <= len(digits) <= 19 and total % 10 == 0
        return kind == 0 or 9 <= len(digits) <= 15
    return sorted((m.start(), kind, m.end()) for kind, pattern in enumerate(FORMATS)
                  for m in re.finditer(pattern, text) if fits(kind, m[0]))


def test_formats_match_plain_patterns():
    """Random strings over the characters that matter; none is anybody's data."""
    rng = random.Random(12)
    for alphabet in ("a@.b_ ", "0129. ", "4 -10+()", "a1@.+- 9"):
        for _ in range(3000):
            text = "".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40)))
            assert formatted(text) == plain_formats(text), text


def luhn_number(rng, valid=True):
    body = [rng.randrange(10) for _ in range(15)]
    check = -sum(d if i % 2 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(body))) % 10
    return "".join(map(str, body + [check if valid else (check + 1) % 10]))


def test_identifiers_learned_from_contexts(spark):
    """Made-up card numbers: valid ones after 'card' teach that mistyped ones there count too."""
    rng = random.Random(3)

    def number(valid):
        return luhn_number(rng, valid)

    rows = odd_documents() + [(2000 + i, f"paid by card {number(i % 20 != 0)} and thanked", None, None, 1) for i in range(200)]
    rows += [(3000 + i, f"parcel code {number(i % 10 == 0)} was sent", None, None, 1) for i in range(100)]
    table = documents(spark, rows)
    got = find_personal_data(table).collect()
    assert len(got) == len(rows)
    learned = {r.doc_id for r in got if r.learned}
    assert learned == {2000 + i for i in range(0, 200, 20)}
    marked = {r.doc_id: r.text for r in redact_personal_data(table).collect()}
    assert redact_personal_data(table).columns == table.columns
    assert marked[2000] == marked[2001] == "paid by card [CARD] and thanked"
    assert marked[3001].startswith("parcel code ") and "[" not in marked[3001]
    assert marked[100] is None and marked[106].endswith("[IP]")
    assert find_personal_data(table.limit(0)).count() == 0


def test_new_forms_of_identifiers_are_learned_from_the_words_around_them(spark):
    """All names and numbers are made up for the test."""
    rng = random.Random(4)
    forms = {
        "please call {} today": (lambda i: f"+1 (415) 555-{i:04}", ["(415) 555-0123", "415 555 0124", "415.555.0125"]),
        "write to {} soon": (lambda i: f"user{'abcdefghij'[i % 10]}{i}@example.org",
                             ["jo (at) example (dot) org", "jo at example dot org", "jo@localhost"]),
        "login from {} failed": (lambda i: f"10.{i % 7}.{i % 9}.{i}", ["10.1.2.300", "fe80::1ff:fe23:4567:890a"]),
        "charged card {} twice": (lambda i: "4111 1111 1111 1111" if i == 0 else luhn_number(rng),
                                  ["4111 1111 1111 1112", "4111-1111-1111-1113"])}
    rows, expected = [], {}
    for sentence, (known, new) in forms.items():
        rows += [(len(rows) + i, sentence.format(known(i)), None, None, 1) for i in range(60)]
        for token in new:
            expected[len(rows)] = token
            rows.append((len(rows), sentence.format(token), None, None, 1))
    expected[len(rows)] = "+1 (884) 555-3918"
    rows.append((len(rows), "please call +1 (884) 555-3918 63.51.224.77 today", None, None, 1))
    rows += [(len(rows) + i, f"order number {5550000000 + 37 * i} shipped", None, None, 1) for i in range(30)]
    got = find_personal_data(documents(spark, rows)).collect()
    found = {r.doc_id: [rows[r.doc_id][1][s.start:s.end] for s in r.learned] for r in got if r.learned}
    assert found == {i: [token] for i, token in expected.items()}


def test_mixture_meets_its_limit_and_budget(spark):
    rng, words = random.Random(5), vocabulary(200)
    sizes = {"big": 900, "mid": 300, "small": 60, None: 30}
    rows = [(i, prose(rng, words, 20), "en", source, 1) for source, n in sizes.items() for i in range(n)]
    rows = [(i, *r[1:]) for i, r in enumerate(rows)] + [(None, None, None, "wordless", None)]
    table = documents(spark, rows)
    plan = mixture_plan(table, max_repetition=3.0)
    used = mix_sources(table, plan)
    times = {r.source: r["count"] / sizes[r.source] for r in used.groupBy("source").count().collect()}
    assert times["big"] == pytest.approx(1, abs=0.02) and times[None] == pytest.approx(3, abs=0.1)
    assert times["big"] < times["mid"] < times["small"] < times[None]
    half = mixture_plan(table, target_entropy=1.2, budget=6000)
    weights = [r.weight for r in half.collect()]
    assert -sum(w * math.log(w) for w in weights) == pytest.approx(1.2, abs=1e-4)
    assert 20 * mix_sources(table, half).count() == pytest.approx(6000, rel=0.05)
    first = used.where("mix_position < 0.5").groupBy("source").count().collect()
    assert {r.source: r["count"] for r in first}["big"] == pytest.approx(450, abs=60)
    assert mix_sources(table.limit(0), mixture_plan(table.limit(0))).count() == 0


def test_queries_count_findings_by_kind(spark, small_dir):
    got = queries.personal_data_spans(spark, small_dir).collect()
    for r in got:
        kinds = collections.Counter(s.split(":")[0] for s in r.spans.split(",") if s)
        assert all(r[f"n_{k}"] <= kinds[k] for k in KINDS)
    assert sum(r.n_email for r in got) != sum(r.n_card + r.n_ip + r.n_phone for r in got)
