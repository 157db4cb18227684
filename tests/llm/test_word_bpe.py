"""Word-wise BPE against the public tokenizers library."""

from __future__ import annotations

import os
import random

import pytest
from tokenizers import Tokenizer

from landfall.llm import word_bpe
from landfall.llm.texts import kept_by_worker

LETTERS = ["ab", "aA b'", "the anre\n", " \t\n\x1c\x85", "é世界ñ a'", "0123٣²½ x_", "'s't'lld veM", "👍🏽  a.", "ΣσςΑ İI ", "éä́"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def own(path):
    with open(path, "rb") as file:
        return word_bpe.WordTokenizer(file.read())


@pytest.fixture(scope="module")
def public(path):
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_ids_and_texts_equal_those_of_the_library(own, public):
    rng = random.Random(8)
    texts = ["".join(rng.choices(rng.choice(LETTERS), k=rng.choice([1, 3, 10, 60, 900]))) for _ in range(1500)]
    texts += ["", "x" * 3000, "one <|endoftext|> two", "".join(rng.choices("theanrsio", k=3000))]
    for text, ids in zip(texts, own.encode(texts), strict=True):
        ids = ids.tolist()
        assert ids == public.encode(text, add_special_tokens=False).ids
        assert own.decode(ids) == public.decode(ids, skip_special_tokens=False)


def test_both_ways_to_merge_agree(own):
    rng = random.Random(9)
    for _ in range(300):
        word = bytes(rng.choices(b"theanrsio", k=rng.randrange(1, 200)))
        assert own._scan([word]) == [own._queue(word)]


def test_tables_with_odd_rows(spark, path, public):
    texts = [(1, "The bridge's closed."), (2, None), (3, ""), (None, "no id"), (1, "The bridge's closed."), (4, "a b " * 20_000)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in texts], "doc_id long, text string, ids string, tokens int")
    encoded = word_bpe.encode_texts(docs, path)
    want = sorted((str(i), public.encode(t or "", add_special_tokens=False).ids) for i, t in texts)
    assert sorted((str(r.doc_id), list(r.ids)) for r in encoded.collect()) == want
    decoded = word_bpe.decode_ids(encoded, path)
    assert decoded.columns == ["doc_id", "text"]
    assert sorted((str(r.doc_id), r.text) for r in decoded.collect()) == sorted((i, public.decode(ids)) for i, ids in want)
    assert word_bpe.decode_ids(word_bpe.encode_texts(docs.limit(0), path), path).count() == 0


def test_a_worker_never_keeps_two_tokenizers():
    class Kept:
        alive = 0

        def __init__(self):
            assert Kept.alive == 0
            Kept.alive += 1

        def __del__(self):
            Kept.alive -= 1

    for run in ("one", "one", "two"):
        assert isinstance(kept_by_worker(run, Kept), Kept)
