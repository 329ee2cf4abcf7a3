"""The per-document digests of corpus queries on small tables.  All data is made up."""

import hashlib

from gridrollup.llm import queries


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    texts = [
        "a@b.example c@d.example from 10.0.0.1, 10.0.0.2 and 10.0.0.3",
        "4111 1111 1111 1111 or +1 555 010 9999",
        "nothing here",
        None,
    ]
    spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    counts = {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in found.items()}
    assert counts == {0: (2, 3, 0, 0), 1: (0, 0, 1, 1), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0)}
    assert found[1].spans == "card:0:19,phone:23:38"
    assert found[1].base_sha256 == hashlib.sha256(found[1].spans.encode()).hexdigest()
