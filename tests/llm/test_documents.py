"""Document operators on small tables with odd rows, against plain versions of what they compute."""

from __future__ import annotations

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from functools import partial

import numpy as np
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landfall.llm import byte_bpe, exact_dedup, line_rules, packing, quality, simhash, toxicity, vantage
from landfall.llm.components import connected_components
from landfall.llm.labelled import fold
from landfall.llm.staging import Staging
from landfall.llm.survivors import keep_chosen

WORDS = "the bridge over a river was closed for repairs when engineers found new cracks in its pillars and nobody knew why".split()
# Columns that operators use inside, to see that a table's own columns of these names do no harm.
CLASHING = "score string, row long, fp string, `group` string, kept string, _text string, _hash string"


def _text(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


def _odd_rows() -> list[tuple]:
    long = _text(1, 30_000)
    rows = [(1, _text(2, 80)), (2, None), (3, ""), (4, " \n\t "), (5, "one"), (6, "one two"), (7, long), (8, long + " "), (9, long)]
    rows += [(10, _text(2, 80)), (10, _text(2, 80)), (10, "another text under the same id"), (None, "no id"), (None, None)]
    return rows + [(11, "Ünïcode wörds, 世界 👍🏽 á don't"), (12, _text(2, 79) + " changed"), (13, "a. " * 60), (14, "x" * 5000)]


@pytest.fixture(scope="module")
def odd(spark):
    rows = [(*r, "s", 1, "f", "g", "k", "t", "w") for r in _odd_rows()]
    return spark.createDataFrame(rows, f"doc_id long, text string, {CLASHING}").repartition(3)


def _pairs(rows, *names):
    return Counter(tuple(r[n] for n in names) for r in rows)


def _plain_fingerprint(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(spark, odd):
    got = simhash.near_duplicate_groups(odd, Staging(spark, "test")).collect()
    rows = [(i, _plain_fingerprint(t)) for i, t in _odd_rows()]
    assert Counter((r.doc_id, r.fp % 2**64) for r in got) == Counter(rows)
    group = list(range(len(rows)))
    for _ in rows:  # spread the smallest member until nothing changes
        for a, (_, x) in enumerate(rows):
            for b, (_, y) in enumerate(rows):
                if (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    ids = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
    assert _pairs(got, "doc_id", "component_id") == Counter((i, ids[g]) for (i, _), g in zip(rows, group))
    assert simhash.near_duplicate_groups(odd.limit(0), Staging(spark, "test")).count() == 0


def test_a_fingerprint_does_not_depend_on_the_parts(monkeypatch):
    text = _text(3, 5000)
    whole = simhash.fingerprint(text)
    parts = list(simhash.word_parts(text.encode(), 100))
    assert whole == _plain_fingerprint(text) and len(parts) > 100 and sum(parts, []) == text.encode().split()


def test_vantage_trees_connect_all_close_pairs(spark):
    rng = random.Random(4)
    centres = [rng.getrandbits(64) for _ in range(40)]
    values = {c ^ sum(1 << rng.randrange(64) for _ in range(rng.randrange(6))) for c in centres for _ in range(60)}
    values = np.array(sorted(v % 2**64 for v in values), np.uint64)
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp long")
    links = vantage.near_links(table, 3, sample_rows=500, shard_rows=100)
    found = {r.node: r.root for r in connected_components(links, Staging(spark, "test")).collect()}
    for value in values:
        for other in values[np.bitwise_count(values ^ value) <= 3]:
            assert value == other or found[int(value.view(np.int64))] == found[int(other.view(np.int64))]
    for link in links.collect():
        assert link.a in found and link.b in found


def test_connected_components_of_a_chain(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, 101), (101, 100), (7, 7)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long"), Staging(spark, "test")).collect()
    assert {r.node: r.root for r in found} == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_exact_duplicate_groups(spark, odd):
    got = exact_dedup.duplicate_groups(odd, Staging(spark, "test")).collect()
    rows = [(i, t or "", re.sub(r"[\x20\x09-\x0D]", "", t or "")) for i, t in _odd_rows()]
    keep, size = {}, Counter(r[2] for r in rows)
    for i, text, own in sorted(rows, key=lambda r: (-len(r[1]), r[0] is None, r[0] or 0)):
        keep.setdefault(own, i)
    want = Counter((i, keep[own], size[own], hashlib.sha256(own.encode()).hexdigest()) for i, _, own in rows)
    assert _pairs(got, "doc_id", "keep_id", "group_size", "text_sha256") == want
    kept = [r for r in got if r.kept]
    assert len(kept) == len(keep) == len({r.text_sha256 for r in kept}) and all(r.doc_id == r.keep_id for r in kept)
    assert exact_dedup.duplicate_groups(odd.limit(0), Staging(spark, "test")).count() == 0


def test_a_text_that_ends_where_another_goes_on(spark):
    texts = ["a" * n for n in (exact_dedup.FIRST, exact_dedup.FIRST, exact_dedup.FIRST + 1, exact_dedup.FIRST * (1 + exact_dedup.GROWTH))]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = exact_dedup.duplicate_groups(table, Staging(spark, "test")).collect()
    assert sorted((r.doc_id, r.keep_id, r.group_size, r.kept) for r in got) == [(0, 0, 2, True), (1, 0, 2, False), (2, 2, 1, True), (3, 3, 1, True)]


def test_one_row_stays_of_each_group(spark, odd):
    groups = exact_dedup.duplicate_groups(odd, Staging(spark, "test"))
    stayed = keep_chosen(odd, groups.where("kept"))
    assert stayed.columns == odd.columns
    assert len({re.sub(r"\s", "", r.text or "") for r in stayed.collect()}) == stayed.count() == groups.where("kept").count()


def test_packed_pieces_rebuild_every_document(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, size = Tokenizer.from_file(path), 256
    staging = Staging(spark, "test")
    got = packing.pack(odd, staging, partial(packing.word_encoder, path, staging.folder), 2, size=size, open_windows=3).collect()
    want = Counter()
    for i, text in _odd_rows():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want[i, len(ids)] += len(ids)
    held = Counter()
    for r in got:
        held[r.doc_id, r.doc_tokens] += r.length
    assert held == want
    texts = {i: np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2], "<u4") for i, t in _odd_rows() if i not in (10, None)}
    for r in got:
        if r.doc_id in texts:
            assert zlib.crc32(texts[r.doc_id][r.start : r.start + r.length].tobytes()) == r.ids_crc32
    sequences = {}
    for r in sorted(got, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert all(n <= size and n & (n - 1) == 0 for n in sequences.values())
    with pytest.raises(ValueError):
        packing.pack(odd, staging, lambda: None, 2, size=1000)


def test_large_ids_stay_as_they_are_beside_missing_ones(spark):
    ids = [2**60 + 1, 2**60 + 3, None]
    path, staging = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), Staging(spark, "test")
    docs = spark.createDataFrame([(i, "a few words") for i in ids], "doc_id long, text string").coalesce(1)
    pieces = packing.pack(docs, staging, partial(packing.word_encoder, path, staging.folder), 2).collect()
    assert Counter(r.doc_id for r in pieces for _ in range(r.length)) == dict.fromkeys(ids, 4)


def test_names_of_special_tokens_are_ordinary_text():
    encode = packing.WordEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    for text in ("one <|endoftext|> two", "one<|startoftext|>two", "<|endoftext|><|endoftext|>'s"):
        alone, dash, both = (x.tolist() for x in encode([text, "–", text + " –"]))
        assert both == alone + dash and not {49406, 49407} & set(both)


def test_byte_tokens_equal_those_of_the_public_library(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = byte_bpe.read_ranks(path)
    known = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    encoder, rng = byte_bpe.BytePairEncoder(ranks), random.Random(6)
    letters = ["ab", "aA b", "the anre\n", " \t\n", "é世界ñ a", "0123٣²½ x_", "'s't'lld ve", "👍🏽  \x1c\x85 a."]
    texts = ["".join(rng.choices(rng.choice(letters), k=rng.choice([1, 3, 10, 60, 900]))) for _ in range(800)]
    for text, ids in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == known.encode_ordinary(text) and encoder.decode(ids) == text.encode()
    got = byte_bpe.token_digests(odd, path).collect()
    assert Counter((r.doc_id, r.decoded_sha256) for r in got) == Counter((i, hashlib.sha256((t or "").encode()).hexdigest()) for i, t in _odd_rows())


def test_line_rules(spark, odd):
    counts = line_rules.check_text("A line here.\nA line here.\n \nHome | News | Sport | Money\nx y z x y z #1")
    assert counts[:5] == (20, 49, 4, 1, 12)
    assert line_rules.failed_rule("Home | News | Sport") == "navigation"
    assert line_rules.failed_rule("We value you. See our cookie policy.") == "boilerplate"
    assert line_rules.failed_rule("Read more") == "punctuation"
    assert line_rules.failed_rule("The bridge stays closed until the summer, the council said.") is None
    good = "\n".join(f"{_text(i, 12)}." for i in range(12))
    assert line_rules.check_text(good).kept and line_rules.check_text(good + "\nHome | News | Sport").text == good
    assert not line_rules.check_text(good + "\n" + "Home | News | Sport\n" * 40).kept
    assert not line_rules.check_text("same words again " * 60).kept
    assert line_rules.rule_report(odd).count() == len(_odd_rows())
    cleaned = line_rules.clean_lines(odd.withColumn("n_chars", F.length("text")))
    assert cleaned.columns == [*odd.columns, "n_chars"] and cleaned.where(F.length("text") != F.col("n_chars")).count() == 0


def test_quality_and_toxicity_on_held_out_labels(spark, sf001, odd):
    docs, labels = (spark.read.parquet(os.path.join(sf001, f"{t}.parquet")) for t in ("documents", "labels"))
    held_out = fold(F.col("doc_id"), 3) == 1
    model = quality.train(docs, labels, "quality", ~held_out)
    scores = quality.quality_scores(docs, model).join(labels.where(held_out), "doc_id").toPandas()
    junk, good = scores[scores.quality == 0].score, scores[scores.quality == 1].score
    assert (junk < 0.5).mean() > 0.9 and (good >= 0.5).mean() > 0.97
    found = toxicity.train(docs, labels, ~held_out, Staging(spark, "test"))
    toxic = toxicity.toxicity_scores(docs.where("lang = 'en'"), found).join(labels.where(held_out), "doc_id").toPandas()
    assert (toxic[toxic.toxic == 1].score >= 0.3).mean() > 0.8 and (toxic[toxic.toxic == 0].score < 0.3).mean() > 0.97
    for scored in (quality.quality_scores(odd, model), toxicity.toxicity_scores(odd, found)):
        assert scored.where("score between 0 and 1").count() == len(_odd_rows())


def test_quality_looks_at_all_of_a_text_without_spaces():
    start, rest, shapes = ("漢字、仮名。" * 40)[:200], "Ab1," * 50, quality.Shapes()
    places = quality.features(start + rest, shapes).tolist()
    assert places == quality.features(f"{start} {rest}", shapes).tolist() != quality.features(start, shapes).tolist()


def test_misspelt_and_quoted_terms():
    # Made-up lexicon and sentences.
    automaton = toxicity.LexiconAutomaton(["moron", "scum"], ["moron"])
    assert [automaton.match(w) for w in ("moron", "m0ron", "morron", "mron", "mn", "scum", "scam", "moro")] == [
        ("moron", 0), ("moron", 1), ("moron", 1), ("moron", 1), None, ("scum", 0), None, ("moron", 1)
    ]
    model = toxicity.Model(["moron", "scum"], ["moron"], 0.01, 0.95, 0.6, 0.2)
    matches = toxicity.Matches(automaton)
    score = lambda text: model.score([h[:2] for h in toxicity._hits(text, matches)])
    assert score("You are a m0ron and that is all.") > 0.5 > 0.3 > score('The word "moron" was once a medical term.') > score("A calm day.")


def test_brackets_excuse_nothing():
    # Made-up lexicon and sentence.
    model = toxicity.Model(["moron"], ["moron"], 0.01, 0.95, 0.6, 0.2)
    hits = toxicity._hits("Go away (moron)!", toxicity.Matches(toxicity.LexiconAutomaton(["moron"], ["moron"])))
    assert model.score([h[:2] for h in hits]) > 0.5


def test_words_of_one_stem(spark):
    # Made-up words: each toxic text has two endings of one stem, and clean ones have one at most.
    endings = ["ando", "aron", "eza", "ible", "osos", "udo", "imos", "eria"]
    toxic = [f"{_text(i, 8)} gruma{endings[i % 8]} {_text(i + 300, 5)} gruma{endings[(i + 1 + i // 8) % 8]}" for i in range(24)]
    clean = [f"{_text(i + 600, 14)} gruma{endings[i % 8]}" if i % 8 == 0 else _text(i + 600, 15) for i in range(200)]
    rows = list(enumerate([*toxic, *clean]))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 24)) for i, _ in rows], "doc_id long, toxic int")
    model = toxicity.train(docs, labels, F.lit(True), Staging(spark, "test"))
    assert model.terms == ["gruma*"]
    new = ["A grumaita is a grumanza.", "A grumaita it is.", "grumaita, grumaita!"]
    scored = toxicity.toxicity_scores(spark.createDataFrame(list(enumerate(new)), "doc_id long, text string"), model)
    assert [r.score >= 0.3 for r in scored.orderBy("doc_id").collect()] == [True, False, False]


def test_masked_terms(spark):
    # Made-up lexicon, sentences and labels.
    model = toxicity.Model(["stupid", "trash"], ["stupid", "trash"], 0.01, 0.95, 0.6, 0.2)
    texts = ["You are st*pid.", "What tr@sh!", "A st_pid plan", "you,st*pid,man", "*tupid", "A st. pid", "well-known, e.g. the st...pid"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    scores = {r.doc_id: r.score for r in toxicity.toxicity_scores(rows, model).collect()}
    assert [scores[i] > 0.5 for i in range(len(texts))] == [True] * 5 + [False] * 2
    # A term whose masked spelling stands in clean documents is not taken from misspellings.
    people = [f"{_text(i, 5)} stupid {_text(i + 500, 5)}" for i in range(60)]
    for clean, fuzzy in (("plain", ["stupid"]), ("st-pid", [])):
        docs = [(i, t) for i, t in enumerate([*people, *(f"{_text(i + 1000, 11)} {clean}" for i in range(60))])]
        labels = spark.createDataFrame([(i, int(i < 60)) for i, _ in docs], "doc_id long, toxic int")
        found = toxicity.train(spark.createDataFrame(docs, "doc_id long, text string"), labels, F.lit(True), Staging(spark, "test"))
        assert (found.terms, found.fuzzy) == (["stupid"], fuzzy)


def test_models_without_labels(spark, odd):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    model = quality.train(odd, labels, "quality", F.lit(True))
    assert quality.quality_scores(odd, model).count() == len(_odd_rows())
    assert toxicity.train(odd, labels, F.lit(True), Staging(spark, "test")).terms == []
