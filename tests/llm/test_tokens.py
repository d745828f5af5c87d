"""Token ids against the tiktoken library, and back to the same bytes."""

import os
import random

import numpy as np
import pytest
import tiktoken

from linkloom.llm import byte_pairs
from tests.llm.helpers import doc, documents, prose


@pytest.fixture(scope="module")
def vocabulary():
    return byte_pairs.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS_FILE))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding("test", pat_str=byte_pairs.PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={})


def random_texts():
    rng = random.Random(3)
    pieces = ["a", "the", "'s", "'S", " ", "  ", "\n", "\r\n", "\t", " ", " ", "12", "½", "!!", "é", "é", "漢字", "😀", "\0", "<|endoftext|>"]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 80))) for _ in range(500)]


def test_ids_equal_the_library(vocabulary, library):
    long_runs = ["a" * 5000, "ab" * 3000, " " * 3000, "".join(random.Random(1).choices("abcdef", k=5000))]
    texts = [*random_texts(), *long_runs, prose(2000, 1), "", "Ω"]
    for text, ids in zip(texts, vocabulary.encode(texts), strict=True):
        assert np.frombuffer(ids, "<u4").tolist() == library.encode_ordinary(text)
        assert vocabulary.decode(ids) == text.encode()


def test_long_texts_are_split_between_pieces(vocabulary, monkeypatch):
    texts = [*random_texts(), prose(500, 2)]
    whole = vocabulary.encode(texts)
    monkeypatch.setattr(byte_pairs, "PART_CHARS", 7)
    assert vocabulary.encode(texts) == whole


def test_full_store_of_pieces_changes_nothing(vocabulary, monkeypatch):
    texts = [*random_texts(), prose(500, 3)]
    whole = vocabulary.encode(texts)
    monkeypatch.setattr(byte_pairs, "KEPT_PIECES", 5)
    assert byte_pairs.Vocabulary(vocabulary.ranks).encode(texts * 2) == whole * 2


def test_pieces_merged_together_equal_pieces_merged_alone(vocabulary):
    rng = random.Random(5)
    words = ["".join(rng.choices("aaabehinrst é漢", k=rng.randint(1, 30))).encode() for _ in range(3000)]
    found = byte_pairs.merged_together(words, 128, byte_pairs._Pairs(vocabulary.ranks))
    # a piece that is a token itself is never merged
    alone = [np.array(byte_pairs.merged(word, vocabulary.ranks), "<u4").tobytes() for word in words]
    assert all(a == b for a, b, word in zip(alone, found, words, strict=True) if word not in vocabulary.ranks)


def test_merges_take_the_lowest_rank_first_and_the_leftmost_of_equals():
    ranks = {b"a": 0, b"b": 1, b"c": 2, b"bc": 3, b"ab": 4, b"aa": 5, b"abc": 6}
    assert byte_pairs.merged(b"abcaaab", ranks) == [6, 5, 4]
    assert byte_pairs.merged(b"aaa", ranks) == [5, 0]
    assert byte_pairs.merged(b"abc", {k: v for k, v in ranks.items() if k != b"abc"}) == [0, 3]


def test_documents_with_odd_rows(spark, vocabulary, library):
    rows = [doc(1, "some text"), doc(1, "some text"), doc(2, None), doc(3, ""), doc(None, "é" * 50), doc(4, prose(20_000, 4))]
    docs = documents(spark, rows).withColumnRenamed("lang", "ids")
    found = byte_pairs.decoded(byte_pairs.encoded(docs, vocabulary), vocabulary).collect()
    assert sorted((str(r.doc_id), bytes(r.bytes).decode()) for r in found) == sorted((str(d[0]), d[1] or "") for d in rows)
    counts = {r.doc_id: r.n_tokens for r in byte_pairs.token_digests(docs, vocabulary).collect()}
    assert counts == {d[0]: len(library.encode_ordinary(d[1] or "")) for d in rows}
    assert byte_pairs.token_digests(docs.limit(0), vocabulary).count() == 0
