"""Document quality by weak supervision, in Spark SQL expressions only.

Each rule votes good (1), bad (-1) or abstains (0) on a document.  Expectation
maximisation estimates each rule's accuracy from how the votes agree, and a
document's verdict is its posterior probability of being good, rather than
passing every rule.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gridrollup.llm.common import WHITE_SPACE, staged

SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# A word as prose has it: letters with their marks and joiners, only the first a
# capital, and perhaps a stop (also an Arabic or Devanagari one).
PLAIN_WORD = (r"(?<![^ \t-\r])\p{L}[\p{Ll}\p{Lo}\p{Lm}\p{M}\x{200C}\x{200D}]*+"
              r"[.,;:?\x{60C}\x{61B}\x{61F}\x{6D4}\x{964}\x{965}]?(?![^ \t-\r])")
# Scripts without spaces between words: Thai to Burmese, Khmer, kana and Chinese characters.
UNSPACED = r"[\x{E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{30FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{20000}-\x{3FFFF}]"
WINDOW = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once."""
    return F.transform(F.array(value), body)[0]


def _count_of(text: Column, characters: str) -> Column:
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")


def _total(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0), lambda total, n: total + n)


def repeated_words(words: Column) -> Column:
    """Words inside 5-word windows that occur twice or more in ``words``, first ones included."""

    def covered(hashes: Column) -> Column:
        ranked = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        again = _let(ranked, lambda r: F.filter(r, lambda x, k: F.coalesce(
            (F.get(r, k - 1)["h"] == x["h"]) | (F.get(r, k + 1)["h"] == x["h"]),
            F.get(r, k - 1)["h"] == x["h"], F.get(r, k + 1)["h"] == x["h"], F.lit(False))))
        starts = F.array_sort(F.transform(again, lambda x: x["i"]))
        return _let(starts, lambda s: _total(F.transform(s, lambda p, k: F.least(
            F.lit(WINDOW), F.coalesce(F.get(s, k + 1) - p, F.lit(WINDOW))))))

    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - WINDOW),
                           lambda i: F.xxhash64(*(F.get(w, i + j) for j in range(WINDOW))))

    return _let(words, lambda w: F.when(F.size(w) <= WINDOW, 0).otherwise(_let(
        windows(w), lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h))))).cast("long")


def text_statistics(text: Column) -> dict[str, Column]:
    """Counts over a whole text; words are separated by space and tab to carriage return.

    n_plain_words is null for texts written without spaces, so that its rule abstains.
    """
    blank = r"[ \t-\r]+"
    words = F.array_remove(F.split(text, blank), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    # Each character of those scripts takes three bytes or more, which is quicker to rule out.
    spaced = (F.octet_length(text) <= 2 * F.length(text)) | (2 * F.regexp_count(text, F.lit(UNSPACED)) <= F.length(text))
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.translate(text, WHITE_SPACE, "")).cast("long"),
        "n_symbols": _count_of(text, SYMBOLS),
        "n_dup_lines": _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(words),
        "n_capitals": _count_of(text, CAPITALS),
        "n_exclamations": _count_of(text, "!"),
        "n_plain_words": F.when(spaced, F.regexp_count(text, F.lit(PLAIN_WORD))).cast("long"),
    }


@dataclass(frozen=True)
class Rule:
    """Compares a count per word with two bounds.

    Votes bad from ``bad`` on and good up to ``good``, if there is such a
    bound; ``fewer_is_bad`` turns both comparisons round.
    """

    name: str
    count: str
    bad: float
    good: float | None = None
    fewer_is_bad: bool = False

    def vote(self) -> Column:
        sign = -1 if self.fewer_is_bad else 1
        share = sign * F.col(self.count) / F.greatest("n_words", F.lit(1))
        vote = F.when(share >= sign * self.bad, -1)
        if self.good is not None:
            vote = vote.when(share <= sign * self.good, 1)
        return vote.otherwise(0).alias(self.name)


RULES = (
    Rule("plain_words", "n_plain_words", bad=0.6, good=0.85, fewer_is_bad=True),
    Rule("symbols", "n_symbols", bad=0.2),
    Rule("capitals", "n_capitals", bad=1.0),
    Rule("exclamations", "n_exclamations", bad=0.3),
    Rule("repetition", "n_repeat_words", bad=0.15),
    Rule("repeated_lines", "n_dup_lines", bad=0.02),
)


@dataclass(frozen=True)
class Model:
    """Share of good documents, and how often each rule is right when it votes."""

    prior: float
    accuracy: dict[str, float]

    def posterior(self) -> Column:
        """Probability that a document with these votes is good; abstaining says nothing."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for rule, right in self.accuracy.items():
            odds = odds + F.col(rule) * F.lit(math.log(right / (1 - right)))
        return 1 / (1 + F.exp(-odds))


def fit(votes: DataFrame, rounds: int = 12, start: Model | None = None, anchor: float = 0.1) -> Model:
    """Estimate the rules' accuracies from ``votes``, one column of 1, 0 and -1 per rule.

    Votes are first counted per combination, so a round touches at most
    3 ** rules rows.  ``start`` (by default: four of five documents are good,
    and so are nine of ten votes) counts as ``anchor`` times as many documents
    as there are; it names the classes, and is the result for an empty table.
    """
    names = votes.columns
    start = model = start or Model(0.8, dict.fromkeys(names, 0.9))
    combinations = staged(votes.groupBy(*names).count().coalesce(1), "votes")
    for _ in range(rounds):
        n, p = F.col("count"), F.col("_p")
        sums = combinations.withColumn("_p", model.posterior()).agg(
            F.sum(n).alias("all"), F.sum(n * p).alias("good"),
            *(F.sum(n * F.abs(name)).alias(f"votes {name}") for name in names),
            *(F.sum(n * F.when(F.col(name) == 1, p).when(F.col(name) == -1, 1 - p).otherwise(0)).alias(f"right {name}")
              for name in names)).first()
        if not sums["all"]:
            break
        held = anchor * sums["all"]
        model = Model((sums["good"] + held * start.prior) / (sums["all"] + held),
                      {name: (sums[f"right {name}"] + held * start.accuracy[name]) / (sums[f"votes {name}"] + held)
                       for name in names})
    return model


def score_documents(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` of ``docs`` with text statistics, base_failed, p_good and kept.

    A document fails the base rule with fewer than 10 words, or when over a
    fifth of its words lie in repeated windows; a null text has no words.  The
    others are kept when their posterior is at least one half.
    """
    measured = docs.select(*(F.col(c).alias(f"_in_{c}") for c in keep),
                           *(c.alias(name) for name, c in text_statistics(F.coalesce("text", F.lit(""))).items()))
    stored = staged(measured.select("*", *(r.vote() for r in RULES)), "quality")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    model = fit(stored.select(*(r.name for r in RULES)))
    scored = stored.withColumn("base_failed", failed).withColumn("p_good", model.posterior())
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "p_good"]
    return scored.select(*(F.col(f"_in_{c}").alias(c) for c in keep), *names,
                         (~F.col("base_failed") & (F.col("p_good") >= 0.5)).alias("kept"))


def good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose text is judged good, with the same columns."""
    digest = F.md5(F.coalesce(docs["text"], F.lit("")))
    judged = score_documents(docs.select("doc_id", "text", digest.alias("digest")), ["doc_id", "digest"])
    poor = judged.where("NOT kept").select(F.col("doc_id").alias("_poor_id"), F.col("digest").alias("_poor_digest")).distinct()
    return docs.join(poor, docs["doc_id"].eqNullSafe(poor["_poor_id"]) & (digest == poor["_poor_digest"]), "left_anti")
