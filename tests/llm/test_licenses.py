"""Licence notices among made-up sentences, reworded ones included."""

import random

from gridrollup.llm import licenses
from gridrollup.llm.licenses import LicenceClassifier


def test_finds_notices_it_was_not_shown(spark):
    rng = random.Random(1)
    words = "the of library public terms general work under file and rights version river house walked slowly".split()
    rows = [(i, "\n".join(" ".join(rng.choices(words, k=12)) + "." for _ in range(8)), 1) for i in range(100)]
    rows += [(200, "A tool. It is released under the MIT license, see there.\nall rights reserved", 1), (201, None, 1), (202, "", 1),
             (203, "Distributed under the terms of the GNU General Public License as published", 1)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, family int")
    found = {(r.doc_id, r.sentence_no, r.family) for r in LicenceClassifier(docs).scan(docs).where("confirmed").collect()}
    assert found == {(200, 1, "mit"), (200, 2, "proprietary"), (203, 0, "gpl")}


def test_learns_from_all_documents(spark, monkeypatch):
    kept = {}
    staged = licenses.staged
    monkeypatch.setattr(licenses, "staged", lambda df, purpose: kept.setdefault(purpose, staged(df, purpose)))
    docs = spark.range(1500).selectExpr("id AS doc_id", "concat('The river walked slowly past house ', id, '.') AS text")
    LicenceClassifier(docs)
    assert sum(r.n for r in kept["ordinary-sentences"].collect()) == 1500


def test_splits_each_sentence_into_words_once(spark, capsys):
    docs = spark.createDataFrame([(1, "A short story.\nReleased under the MIT License.")], "doc_id bigint, text string")
    LicenceClassifier(docs).scan(docs).explain(mode="extended")
    optimized = capsys.readouterr().out.split("== Optimized Logical Plan ==")[1].split("== Physical Plan ==")[0]
    assert optimized.count("split(lower(") == 1
