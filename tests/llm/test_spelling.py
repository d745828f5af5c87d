"""Spelling variants against a comparison of all pairs of words."""

import random

import pytest

from linkloom.llm import spelling
from tests.llm.helpers import doc, documents


def one_edit(a, b):
    """Whether one inserted, deleted or replaced character turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=5):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if counts[b] >= ratio * counts[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def found(spark, counts, **options):
    rows = spark.createDataFrame(list(counts.items()), "word string, n int")
    words = rows.selectExpr("word", "explode(sequence(1, n)) as i").unionByName(spark.createDataFrame([(None, 1)], "word string, i int"))
    return {tuple(r) for r in spelling.spelling_variants(words, **options).collect()}


@pytest.mark.parametrize("block,tile", [(4096, 256), (8, 5)])
def test_variants_equal_all_pairs(spark, monkeypatch, block, tile):
    """Random words over few letters have many near words; small blocks split their groups."""
    monkeypatch.setattr(spelling, "BLOCK", block)
    monkeypatch.setattr(spelling, "TILE", tile)
    rng = random.Random(2)
    counts = {"".join(rng.choices("abé", k=rng.randint(6, 9))): int(5 * 1.6 ** rng.randint(0, 12)) for _ in range(400)}
    assert found(spark, counts) == expected(counts)


def test_short_and_very_long_words(spark):
    long = "x" * 3000
    counts = {"a": 40, "b": 5, "ab": 8, "": 9, long: 30, long[1:]: 6, f"{long[:1500]}y{long[1501:]}": 200, "😀b": 5}
    got = found(spark, counts, min_chars=1)
    del counts[""]
    assert got == expected(counts)


def test_words_of_documents(spark):
    docs = documents(spark, [doc(1, "Ärger, ÉTÉ x2y"), doc(2, None), doc(3, ""), doc(None, "Straße")])
    words = [tuple(r) for r in spelling.document_words(docs).collect()]
    assert sorted(words, key=repr) == sorted([(1, "Ärger"), (1, "ÉtÉ"), (1, "x"), (1, "y"), (None, "straße")], key=repr)
    assert spelling.spelling_variants(spelling.document_words(docs.limit(0))).count() == 0
