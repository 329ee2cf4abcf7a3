"""The stages that filter documents keep all columns, whatever they are called.  Texts are made up."""

import random

import pytest

import corpus_pipeline
from gridrollup.llm.common import staged

TAKEN = ["_doc", "_keys", "_copy_id", "_leaked", "_poor_id", "_poor_digest", "digest", "n_words", "kept"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    words = "the river runs slowly past old stone houses while people walk home under quiet trees".split()
    item = " ".join(random.Random(0).choices(words, k=20))
    spark.createDataFrame([(1, item)], "item_id bigint, text string").write.parquet(f"{path}/benchmark.parquet")
    texts = [" ".join(random.Random(i).choices(words, k=60)) for i in range(1, 13)]
    rows = [(i, f"Shared line\n{text}") for i, text in enumerate(texts)]
    rows += [(20, texts[0]), (21, f"{texts[1][:100]} {item} {texts[2][:100]}"), (22, "$$ ## " * 20), (23, None), (None, texts[3] + " end")]
    docs = spark.createDataFrame([(i, t, len(t or ""), *[i] * len(TAKEN)) for i, t in rows],
                                 ", ".join(["doc_id bigint", "text string", "n_chars bigint", *(f"{c} bigint" for c in TAKEN)]))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_removes_what_it_should(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, staged(stage(spark, docs, folder), "stage")
        assert docs.columns == columns
        rows = docs.collect()
        assert all(r["_keys"] == r.doc_id for r in rows)
        kept.append({r.doc_id for r in rows})
    assert kept[0] == {None, *range(12), 20, 21}
    assert kept[1] == kept[0]
    assert not any("Shared line" in r.text for r in rows)
    assert kept[2] == kept[1] - {20}
    assert kept[3] == kept[2] - {21}


def test_all_kept_documents_are_packed(spark, folder):
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == {None, *range(12)}


def test_texts_with_many_copies_keep_their_lines(spark, folder):
    words = [f"word{i}" for i in range(400)]
    lines = [" ".join(random.Random(i).choices(words, k=20)) for i in range(60)]
    copied, repeated, unnamed = ("\n".join(lines[i:i + 10]) for i in (0, 10, 20))
    rows = [(i, f"Shared line\n{copied}\nCopy {i}") for i in range(12)]
    rows += [(20, f"Shared line\n{repeated}")] * 12 + [(None, f"Shared line\n{unnamed}\nCopy {i}") for i in range(12)]
    rows += [(30 + i, f"Shared line\n{lines[30 + i]}") for i in range(12)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id bigint, text string, n_chars bigint")
    cleaned = corpus_pipeline.drop_shared_lines(spark, docs, folder)
    assert sorted(r.text for r in cleaned.collect()) == sorted(t.removeprefix("Shared line\n") for _, t in rows)
    kept = corpus_pipeline.keep_one_of_near_copies(spark, staged(cleaned, "stage"), folder).where("doc_id < 20")
    assert [(r.doc_id, r.text) for r in kept.collect()] == [(0, f"{copied}\nCopy 0")]
