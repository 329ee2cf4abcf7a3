"""Personal data in texts: fixed formats, and identifiers found by their context.

Fixed formats (e-mail, IP address, payment card, phone number) and long random
secrets are the seeds.  What introduces a seed forms a pattern: a label with its
sign ("token =") or the two words before it ("passport no.").  Patterns and
the strings they introduce make a graph, on which confidence travels back and
forth: a pattern is as good as the share of known identifiers it introduces,
and a string as good as the patterns that introduce it.  Strings introduced by
confident patterns are identifiers, although no format describes them.
"""

from __future__ import annotations

import re
from bisect import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridrollup.llm.common import salted_lookup, staged

KINDS = ("email", "ip", "card", "phone", "secret")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# A string that may be an identifier: six or more characters, one a digit.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*[0-9])[A-Za-z0-9_-]{6,}")
SIGNS = "=:#"
# Characters between a string and what introduces it.
GAP = frozenset("\"'( \t\n\r\x0b\x0c\xa0")
SECRET = re.compile(r"(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Za-z].*[A-Za-z].*[A-Za-z])[A-Za-z0-9_-]{24,}")
SPAN = T.StructType([T.StructField("kind", T.IntegerType()), T.StructField("start", T.IntegerType()),
                     T.StructField("end", T.IntegerType())])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from each @: a search from every letter would take
    quadratic time on long runs of letters."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        match = DOMAIN.match(text, at) if start < at else None
        if match:
            done = match.end()
            yield start, done
        at = text.find("@", match.end() if match else at + 1)


def _passes_luhn(digits: str) -> bool:
    doubled = (2 * int(d) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def known_formats(text: str) -> list[tuple[int, int, int]]:
    """Spans (index in ``KINDS``, start, end) of the fixed formats, by start, then kind."""
    spans = [(0, *span) for span in _emails(text)] if "@" in text else []
    spans += [(1, *m.span()) for m in IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4
                                                               for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", m[0])
        if 14 <= len(digits) <= 19 and _passes_luhn(digits):
            spans.append((2, *m.span()))
    if "+" in text:
        spans += [(3, *m.span()) for m in PHONE.finditer(text) if 10 <= sum("0" <= c <= "9" for c in m[0]) <= 15]
    return sorted(spans, key=lambda s: (s[1], s[0]))


def context_before(text: str, at: int) -> str | None:
    """What introduces a string at ``at``: a label with its sign ("token ="), or the two words before it.

    However far the words are, only the gap before the string is read.
    """
    def gap(end: int) -> int:
        while end and text[end - 1] in GAP:
            end -= 1
        return end

    def word(end: int) -> int:
        while end and text[end - 1] not in GAP and text[end - 1] not in SIGNS:
            end -= 1
        return end

    end = gap(at)
    sign = text[end - 1] if end and text[end - 1] in SIGNS else ""
    if sign:
        start = end = gap(end - 1)
        while start and text[start - 1].isalpha():
            start -= 1
        return f"{text[start:end].lower()} {sign}" if start < end else None
    if end == at:  # the string is the rest of a longer one
        return None
    start = word(end)
    before = gap(start)
    first = word(before)
    words = text[first:before], text[start:end]
    if not all(any(c.isalpha() for c in w) for w in words) or any(c.isdigit() for w in words for c in w):
        return None
    return " ".join(words).lower()


def mentions(text: str, known: list[tuple[int, int, int]]) -> list[tuple[str, str, int | None, int, int]]:
    """Identifier-like strings with the pattern before them: pattern, string, seed kind, start, end."""
    found = []
    others = [(4 if SECRET.fullmatch(m[0]) else None, *m.span()) for m in CANDIDATE.finditer(text)]
    inside = [bisect(known, m[1], key=lambda s: s[1]) for m in others]
    others = [m for m, i in zip(others, inside, strict=True) if not i or known[i - 1][2] <= m[1]]
    for kind, start, end in known + others:
        pattern = context_before(text, start)
        if pattern:
            found.append((pattern, text[start:end], kind, start, end))
    return found


def _scan(docs: DataFrame) -> DataFrame:
    """doc_id with its fixed-format spans and its mentions."""
    mention = T.StructType([T.StructField("pattern", T.StringType()), T.StructField("value", T.StringType()),
                            *SPAN.fields])
    schema = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("row", T.StringType()),
                           T.StructField("known", T.ArrayType(SPAN)), T.StructField("mentions", T.ArrayType(mention))])
    types = [pa.list_(pa.struct([(n, pa.int32()) for n in ("kind", "start", "end")])),
             pa.list_(pa.struct([("pattern", pa.string()), ("value", pa.string()),
                                 *((n, pa.int32()) for n in ("kind", "start", "end"))]))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, context = [], []
            for text in batch.column(2):
                text = text.as_py() or ""
                if not any(c in text for c in "@0123456789"):
                    text = ""
                spans = known_formats(text)
                known.append([dict(zip(("kind", "start", "end"), s, strict=True)) for s in spans])
                context.append([dict(zip(("pattern", "value", "kind", "start", "end"), m, strict=True))
                                for m in mentions(text, spans)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(known, types[0]), pa.array(context, types[1])],
                names=schema.names)

    # Repeated doc_ids stay apart by the digest of their text.
    return docs.select("doc_id", F.md5(F.coalesce("text", F.lit(""))).alias("row"), "text").mapInArrow(scan, schema)


def confident_patterns(seen: DataFrame, rounds: int = 3, least: float = 0.8, support: int = 5) -> DataFrame:
    """Patterns that introduce identifiers, with the kind they introduce.

    ``seen`` has pattern, value and kind (null where unknown).  Every distinct
    string counts once for a pattern.  A pattern needs ``support`` strings and
    a mean confidence of ``least``; one that introduces several kinds keeps the
    most frequent.  A pattern without known identifiers takes the kind of the
    strings that it shares with other patterns.
    """
    edges = staged(seen.groupBy("pattern", "value").agg(F.max("kind").alias("kind")), "mentions")
    score = edges.select("pattern", "value", F.col("kind").alias("seed"), "kind", F.col("kind").isNotNull().cast("double").alias("p"))
    most = F.array_max(F.array(*(F.struct(F.count_if(F.col("seed") == k).alias("seeds"), F.count_if(F.col("kind") == k).alias("all"),
                                          F.lit(k).alias("kind")) for k in range(len(KINDS)))))
    patterns = None
    for _ in range(rounds):
        patterns = staged(score.groupBy("pattern").agg(F.avg("p").alias("confidence"), F.count("*").alias("n"), most.alias("most"))
                          .select("pattern", "confidence", "n", F.when(F.col("most.all") > 0, F.col("most.kind")).alias("found_kind")),
                          "patterns")
        values = salted_lookup(edges, patterns, ["pattern"], F.col("value")).groupBy("value").agg(
            F.max(F.when(F.col("n") >= support, F.struct("confidence", "found_kind"))).alias("best"))
        score = edges.join(values, "value").select(
            "pattern", "value", F.col("kind").alias("seed"), F.coalesce("kind", "best.found_kind").alias("kind"),
            F.when(F.col("kind").isNotNull(), 1.0).otherwise(F.coalesce("best.confidence", F.lit(0.0))).alias("p"))
    return patterns.where((F.col("n") >= support) & (F.col("confidence") >= least)).select("pattern", "found_kind")


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data in ``docs`` (doc_id, text).

    Returns doc_id, ``known`` (spans of the fixed formats) and ``spans`` (those
    and the ones found by secrets' form or context), each an array of kind
    (index in ``KINDS``), start and end in code points, by start, then kind.
    A null text has none; every row of ``docs`` gives a row.
    """
    scanned = staged(_scan(docs), "personal-data")
    seen = scanned.select("doc_id", "row", F.explode("mentions").alias("m")).select("doc_id", "row", "m.*")
    learned = confident_patterns(seen.select("pattern", "value", "kind"))
    by_context = salted_lookup(seen.where("kind IS NULL"), learned, ["pattern"], F.col("row"), "inner").select(
        "doc_id", "row", F.struct(F.col("found_kind").alias("kind"), "start", "end").alias("span"))
    found = by_context.groupBy(F.col("doc_id").alias("d"), F.col("row").alias("r")).agg(
        F.collect_set("span").alias("extra"))
    secrets = F.transform(F.filter("mentions", lambda m: m["kind"] == KINDS.index("secret")),
                          lambda m: F.struct(m["kind"].alias("kind"), m["start"].alias("start"), m["end"].alias("end")))
    every = F.concat("known", secrets, F.coalesce("extra", F.array().cast(T.ArrayType(SPAN))))
    by_start = F.array_sort(F.transform(every, lambda s: F.struct(s["start"].alias("start"), s["kind"].alias("kind"),
                                                                  s["end"].alias("end"))))
    return scanned.join(found, F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("row") == F.col("r")), "left").select(
        "doc_id", "known", F.transform(by_start, lambda s: F.struct(
            s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
