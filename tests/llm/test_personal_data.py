"""Fixed formats against plain patterns, and identifiers found by context.  All data is made up."""

import random
import re

from gridrollup.llm import personal_data as pd

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")


def test_formats_equal_plain_patterns():
    rng = random.Random(1)
    for _ in range(20000):
        text = "".join(rng.choices("a1@@.. -", k=rng.randint(3, 30)))
        assert list(pd._emails(text)) == [m.span() for m in EMAIL.finditer(text)]
        text = "".join(rng.choices("0129...  ", k=rng.randint(3, 30)))
        ips = [(1, *m.span()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
        assert [s for s in pd.known_formats(text) if s[0] == 1] == ips


def test_context_reveals_identifiers_without_a_format(spark):
    secrets = [f"a{i}b" + "0c1d2e3f" * 4 for i in range(20)]
    rows = [(i, f'some words key = "{s}" and more') for i, s in enumerate(secrets)]
    rows += [(50, 'é key = "abc123" x'), (51, "plain abc123 text, page: 123456"), (52, None), (52, "me@example.com"), (None, "4111 1111 1111 1111")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id bigint, text string, known int")
    found = [(r.doc_id, [tuple(s) for s in r.spans]) for r in pd.find_personal_data(docs).collect()]
    assert len(found) == len(rows)
    assert (50, [(4, 9, 15)]) in found
    assert (51, []) in found and (52, []) in found and (52, [(0, 0, 14)]) in found and (None, [(2, 0, 19)]) in found


def test_patterns_without_seeds_take_the_kind_of_shared_strings(spark):
    # Made-up identifiers: "key =" introduces no known one, only strings that "token =" introduces too.
    secret = pd.KINDS.index("secret")
    seen = [("token =", f"known{i}", secret) for i in range(95)] + [("token =", f"short{i}", None) for i in range(5)]
    seen += [("key =", f"short{i}", None) for i in range(5)] + [("page =", f"other{i}", None) for i in range(9)]
    found = pd.confident_patterns(spark.createDataFrame(seen, "pattern string, value string, kind int"))
    assert {tuple(r) for r in found.collect()} == {("token =", secret), ("key =", secret)}


def test_what_introduces_a_string_is_read_however_far_it_is():
    assert pd.context_before("key =" + " " * 45 + "abc123def", 50) == "key ="
    text = f"My {'label' * 20}: abc123"
    assert pd.context_before(text, text.index("abc123")) == f"{'label' * 20} :"
    assert pd.context_before("his passport no. X123456", 17) == "passport no."
    assert pd.context_before("alone X123456", 6) is None
    long = "abc123." * 200_000
    assert len(pd.mentions(long, [])) == 0


def test_phrases_that_introduce_identifiers_are_learned(spark):
    """All identifiers are made up.  One phrase stands before known secrets and badge numbers, one before chapters."""
    rng = random.Random(8)
    secrets = ["".join(rng.choices("abcdef", k=18)) + "".join(rng.choices("0123456789", k=10)) for _ in range(27)]
    badges = [f"KX{rng.randrange(10 ** 6, 10 ** 7)}" for _ in range(6)]
    texts = [f"Please note his badge code {s} today" for s in secrets + badges] + [f"as told in part{i}0000 of it" for i in range(30)]
    docs = spark.createDataFrame(list(enumerate([*texts, None, ""])), "doc_id bigint, text string")
    found = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans] for r in pd.find_personal_data(docs).collect() if r.spans}
    assert found == {i: [s] for i, s in enumerate(secrets + badges)}
    assert pd.find_personal_data(docs.limit(0)).count() == 0
