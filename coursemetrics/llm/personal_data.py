"""Personal data in texts: fixed formats, and identifiers learned from their contexts.

E-mail addresses, IP addresses, card numbers and phone numbers are found by format. They seed a
search for identifiers that the formats miss, such as phone numbers without a dialling code,
spelled-out addresses and mistyped card numbers: a lexical pattern is the words around an
identifier, its shape, or both. Patterns and identifiers form a graph; for each kind, a pattern
is scored by the share of personal data among its identifiers that could be of that kind, an
identifier by its best pattern, in turns. Identifiers met through a pattern of high confidence
are added to the findings.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coursemetrics.llm.stored import stored

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match never starts within a run of digits that was passed over: it would fail there as well.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
# Groups of digits with or without dialling and area code, or else a word with a digit, taken
# together with the codes before it.
_IDENTIFIER = re.compile(
    r"(?<!\S)[\"'<\[]*+("
    r"(?:\+?[0-9]{1,3}[ -]?)?(?:\([0-9]{1,5}\)[ -]?)?[0-9]{1,8}(?:[ -][0-9]{1,8}){1,8}(?=[.,;:!?\"')>\]]*(?:\s|$))"
    r"|(?:(?:\+?[0-9]{1,3} ?)?\([0-9]{1,5}\) ?)?[^\s0-9]*[0-9]\S*)")
# The @ of an address, also spelled out, and the names on both sides.
_AT = re.compile(r"@| ?[(\[{<] ?at ?[)\]}>] ?| at (?=[\w-]+ dot )", re.IGNORECASE)
_USER = re.compile(r"[\w.%+-]+$")
_HOST = re.compile(r"[\w-]+(?:(?:\.| ?[(\[{<] ?dot ?[)\]}>] ?| dot )[\w-]+)*", re.IGNORECASE)
_GROUPS = re.compile(r"[0-9A-Fa-f]{0,4}(?:[^\w\s]{1,3}[0-9A-Fa-f]{0,4}){3,8}")
_DATE = re.compile(r"(?:19|20)[0-9]{2}([-./ ])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([-./ ])[0-9]{1,2}\2(?:19|20)[0-9]{2}")
_NOT_DIGITS = str.maketrans("", "", " ().+-")


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def _emails(text: str):
    """Leftmost addresses: at each @, all address characters before it since the last match."""
    at, free = text.find("@"), 0
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def formatted(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything that has one of the fixed formats, in order."""
    found = [(start, 0, end) for start, end in _emails(text)]
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].translate(_NOT_DIGITS)
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 9 <= len(m[0].translate(_NOT_DIGITS)) <= 15]
    return sorted(found)


def shape(token: str) -> str:
    """Digits as 9, letters as a; of other characters the first of a run."""
    marks = re.sub(r"[^\W\d_]", "a", re.sub(r"[0-9]", "9", token))
    return re.sub(r"([^9a])\1+", r"\1", marks) if len(marks) <= 64 else f"long{len(marks)}"


def possible_kinds(token: str) -> list[int]:
    """Kinds that a token without an @ could be of, by a coarse look at its digits."""
    digits = len(_DIGIT.findall(token))
    numeric = 2 * sum(map(str.isalpha, token)) < digits and not _DATE.fullmatch(token)
    return [kind for kind, fits in ((1, digits >= 4 and _GROUPS.fullmatch(token)), (2, numeric and digits >= 12),
                                    (3, numeric and 7 <= digits <= 15)) if fits]


def _addresses(text: str):
    """Everything like an e-mail address, whatever its form."""
    free = 0
    for at in _AT.finditer(text):
        user = _USER.search(text[max(free, at.start() - 64):at.start()])
        host = _HOST.match(text, at.end())
        if user and host:
            yield at.start() - len(user[0]), host.end()
            free = host.end()


def _apart(spans: list[tuple], taken: list[tuple]) -> list[tuple]:
    """The spans that touch none of the taken ones; both in order."""
    out, ends, at = [], 0, 0
    for span in spans:
        while at < len(taken) and taken[at][0] < span[1]:
            ends = max(ends, taken[at][-1])
            at += 1
        if ends <= span[0]:
            out.append(span)
    return out


def identifiers(text: str, found: list[tuple[int, int, int]]) -> list[tuple]:
    """Findings, and what else could be personal data: (start, end, token, kind or None,
    possible kinds, patterns). What a finding touches is left out."""
    addresses = _apart([(start, end) for start, end in _addresses(text)], found)
    numbers = []
    for m in _IDENTIFIER.finditer(text) if _DIGIT.search(text) else ():
        token = m[1].rstrip(".,;:!?\"')>]")
        if kinds := possible_kinds(token):
            numbers.append((m.start(1), m.start(1) + len(token), None, kinds))
    spans = [(start, end, kind, sorted({kind, *possible_kinds(text[start:end])} if kind else {0}))
             for start, kind, end in found]
    spans += [(*a, None, [0]) for a in addresses]
    spans += _apart(_apart(numbers, found), addresses)
    return [(start, end, text[start:end], kind, kinds, _patterns(text, start, end)) for start, end, kind, kinds in spans]


def _patterns(text: str, start: int, end: int) -> list[str]:
    before = ["^", "^", *map(_plain, text[max(0, start - 40):start].split()[-2:])]
    after = _plain((text[end:end + 40].split() or ["$"])[0])
    own = shape(text[start:end])
    return [f"{before[-1]} _", f"{before[-2]} {before[-1]} _", f"_ {after}", f"{before[-1]} _ {after}",
            f"{before[-1]} {own} _", f"_ {own} {after}", f"_ {own} _"]


def _plain(word: str) -> str:
    return shape(word) if _DIGIT.search(word) else word.lower().strip(".,;:!?\"'()[]<>") or word[:1]


_SPAN = pa.struct([("start", pa.int32()), ("kind", pa.int32()), ("end", pa.int32())])
_SEEN = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("token", pa.string()),
                   ("kind", pa.int32()), ("kinds", pa.list_(pa.int32())), ("patterns", pa.list_(pa.string()))])
_SPAN_DDL = "struct<start:int,kind:int,end:int>"
_TOLD = (f"found array<{_SPAN_DDL}>, "
         "seen array<struct<start:int,end:int,token:string,kind:int,kinds:array<int>,"
         "patterns:array<string>>>")


def known_identifiers(seen: DataFrame, confidence: float, support: int, turns: int) -> DataFrame:
    """``token, kind, score`` of the identifiers to trust, by scoring the graph in turns.

    ``seen`` has a ``token``, its ``kind`` where a format gave one, the ``kinds`` that it could
    be of, and its ``patterns``.
    """
    edges = stored(seen.select("token", F.col("kind").alias("given"), "patterns", F.explode("kinds").alias("kind"))
                   .select("token", "given", "kind", F.explode("patterns").alias("pattern")).distinct(), "contexts")
    links = edges.select("pattern", "kind", "token").distinct()
    sizes = links.groupBy("pattern", "kind").agg(F.count("*").alias("size")).where(F.col("size") >= support)
    seeds = (edges.where("given is not null").groupBy("token")
             .agg(F.min("given").alias("kind"), F.lit(1.0).alias("score")))
    known = seeds
    for _ in range(turns):
        # Stored, so that Spark can split the identifiers of a very common pattern when it joins them.
        trusted = stored(links.join(known, ["token", "kind"]).groupBy("pattern", "kind").agg(F.sum("score").alias("held"))
                   .join(sizes, ["pattern", "kind"])
                   .select("pattern", "kind", (F.col("held") / F.col("size")).alias("trust"))
                   .where(F.col("trust") >= confidence), "trusted-patterns")
        learned = (links.join(trusted, ["pattern", "kind"]).groupBy("token", "kind").agg(F.max("trust").alias("score"))
                   .groupBy("token").agg(F.max_by("kind", F.struct("score", "kind")).alias("kind"),
                                         F.max("score").alias("score"))
                   .join(seeds, "token", "left_anti"))
        known = stored(seeds.unionByName(learned), "identifiers")
    return known


def find_personal_data(docs: DataFrame, confidence: float = 0.8, support: int = 5, turns: int = 3,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col, text_hash, found, learned`` of every row.

    ``found`` holds the spans of the fixed formats and ``learned`` the added ones, as structs
    of start, kind (its place in ``KINDS``) and end, in code points, end exclusive, in order.
    A pattern counts for a kind from ``support`` different identifiers on that could be of it,
    and is trusted when at least the share ``confidence`` of them is personal data of that kind. NULL and empty texts have no spans;
    repeated rows have the same ones; ``text_hash`` tells apart repeated ids. An empty table
    gives an empty result; other columns are ignored.
    """
    @F.arrow_udf(_TOLD)
    def scanned(texts: pa.Array) -> pa.Array:
        texts = [t or "" for t in texts.to_pylist()]
        found = [formatted(t) for t in texts]
        return pa.StructArray.from_arrays(
            [pa.array(found, pa.list_(_SPAN)),
             pa.array([identifiers(t, f) for t, f in zip(texts, found)], pa.list_(_SEEN))], ["found", "seen"])

    told = stored(docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_hash"),
                              scanned(text_col).alias("r")).select("id", "text_hash", "r.*"), "formats")
    seen = told.select("id", "text_hash", F.explode("seen").alias("s")).select("id", "text_hash", "s.*")
    span = F.struct("start", F.col("as_kind").alias("kind"), "end")
    learned = (seen.where("kind is null")
               .join(known_identifiers(seen, confidence, support, turns)
                     .select("token", F.col("kind").alias("as_kind")), "token")
               .groupBy(F.col("id").alias("of"), F.col("text_hash").alias("of_hash"))
               .agg(F.array_sort(F.collect_set(span)).alias("learned")))
    return (told.join(learned, F.col("id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_hash")), "left")
            .select(F.col("id").alias(id_col), "text_hash", "found",
                    F.coalesce("learned", F.array().cast(f"array<{_SPAN_DDL}>")).alias("learned")))


def redact_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **settings) -> DataFrame:
    """The rows with every finding in ``text_col`` replaced by its kind, as in ``[EMAIL]``.

    Where findings overlap, one mark replaces them all. All other columns stay as they are.
    """
    spans = (find_personal_data(docs, id_col=id_col, text_col=text_col, **settings)
             .select(F.col(id_col).alias("_of"), F.col("text_hash").alias("_hash"),
                     F.array_sort(F.concat("found", "learned")).alias("_spans"))
             .where(F.size("_spans") > 0).dropDuplicates(["_of", "_hash"]))

    @F.arrow_udf("string")
    def marked(texts: pa.Array, spans: pa.Array) -> pa.Array:
        out = []
        for text, found in zip(texts.to_pylist(), spans.to_pylist()):
            parts, done = [], 0
            for span in found or []:
                if span["start"] >= done:
                    parts += [text[done:span["start"]], f"[{KINDS[span['kind']].upper()}]"]
                done = max(done, span["end"])
            out.append(text if text is None else "".join(parts) + text[done:])
        return pa.array(out, pa.string())

    joined = docs.join(spans, docs[id_col].eqNullSafe(spans["_of"])
                       & (F.xxhash64(docs[text_col]) == spans["_hash"]), "left")
    return joined.withColumn(text_col, marked(text_col, "_spans")).drop("_of", "_hash", "_spans")
