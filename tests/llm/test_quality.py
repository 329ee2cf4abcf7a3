"""Text statistics against brute force, and verdicts on made-up prose and junk."""

import random
import re

from gridrollup.llm import quality


def _statistics(text):
    words, places = re.findall(r"[^\x20\x09-\x0D]+", text or ""), {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    again = {i + j for own in places.values() if len(own) > 1 for i in own for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again))


def test_statistics_equal_brute_force(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(["a", "b ", "é ", "\n", "\t", "\x0b", "#", "\x85", " c\n"], k=rng.randint(0, 80))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, "", "x " * 20000])], "doc_id bigint, text string")
    for r in quality.score_documents(docs, ["doc_id", "text"]).collect():
        assert _statistics(r.text) == (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)


def test_keeps_prose_and_drops_junk(spark):
    rng = random.Random(2)

    def prose():
        return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(60)) + "."

    rows = [(i, prose()) for i in range(200)]
    rows += [(i, " ".join(w + rng.choice(["###", "%%%"]) for w in prose().split())) for i in range(200, 220)]
    rows += [(i, " ".join(w.upper() + "!!" for w in prose().split())) for i in range(220, 240)]
    rows += [(i, " | ".join(prose().split())) for i in range(240, 260)] + [(260, None)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, text string, kept string")
    kept = quality.good_documents(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(200))


def test_keeps_prose_in_every_script(spark):
    rng = random.Random(3)

    def prose(letters, space=" ", stop="."):
        return "\n".join(space.join("".join(rng.choices(letters, k=rng.randint(2, 9))) for _ in range(12)) + stop for _ in range(12))

    rows = [prose("abcdefghij") for _ in range(200)] + [" | ".join(prose("abcdefghij").split()) for _ in range(40)]
    others = [prose("ابتثجحخدذر", stop="؟"), prose(["क", "खा", "गि", "घ", "नी"], stop="।"), prose("가나다라마바사"), prose(["e\u0301", "a", "b", "c"]),
              prose("天地人山水火木金土", "，", "。"), prose("กขคงจฉชซ", "")]
    docs = spark.createDataFrame(list(enumerate(rows + others)), "doc_id bigint, text string")
    assert {r.doc_id for r in quality.good_documents(docs).collect()} == {*range(200), *range(240, 246)}


def test_no_documents(spark):
    assert quality.good_documents(spark.createDataFrame([], "doc_id bigint, text string")).count() == 0
