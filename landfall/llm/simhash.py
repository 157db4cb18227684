"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landfall.llm.components import connected_components
from landfall.llm.staging import Staging
from landfall.llm.texts import map_texts
from landfall.llm.vantage import near_links

SPACE = re.compile(rb"[ \t-\r]")
#: Bytes of a text whose words are held at once.
PART = 1 << 20


def word_parts(data: bytes, size: int = PART) -> Iterator[list[bytes]]:
    """The words of `data` in parts of about `size` bytes, cut between words."""
    at = 0
    while at < len(data):
        cut = SPACE.search(data, at + size)
        end = cut.start() if cut else len(data)
        yield data[at:end].split()
        at = end + 1


def fingerprint(text: str | None, width: int = 3) -> int:
    """The SimHash of a text's word shingles: a bit is set if it is in over half of their hashes.

    ASCII letters are lower-cased; words are what white space separates; repeated shingles count
    each time. A text of fewer than `width` words is one shingle; one without words (or NULL) has
    the fingerprint 0. A long text is hashed in parts, so memory does not grow with it.
    """
    counts, total, before = np.zeros(64, np.int64), 0, []
    digest = xxhash.xxh64_intdigest
    for words in word_parts((text or "").encode("utf-8", "replace").lower()):
        words = before + words
        hashes = np.array([digest(b" ".join(s), 42) for s in zip(*(words[i:] for i in range(width)))], np.dtype("<u8"))
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total, before = total + len(hashes), words[-(width - 1) :] if width > 1 else []
    if not total:
        return digest(b" ".join(before), 42) if before else 0
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.dtype("<u8"))[0])


def _fingerprints() -> object:
    return lambda texts: [np.array([fingerprint(x) for x in texts], np.uint64).view(np.int64)]


def near_duplicate_groups(docs: DataFrame, staging: Staging, id: str = "doc_id", text: str = "text", max_bits: int = 3) -> DataFrame:
    """One row per row of `docs`: its id, `fp` (the fingerprint as a long), `text_key`, `group`, `component_id`.

    Documents whose fingerprints differ in at most `max_bits` bits are linked; `component_id` is the
    smallest id reachable over links, the document's own included. Equal fingerprints meet once,
    so any number of copies costs one search. `group` is a fingerprint that names the group. `text_key` is a hash of the text that tells rows of a
    repeated id apart. NULL and empty texts have the fingerprint 0 and are linked like any other;
    a NULL id is never a `component_id` unless all ids of the group are NULL. An empty table gives
    an empty one. Other columns of `docs` are not read.
    """
    named = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    each = staging.write(map_texts(named, ["doc_id", "text_key"], "text", "fp long", _fingerprints), "fingerprints")
    distinct = staging.write(each.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "distinct")
    roots = connected_components(near_links(distinct.select("fp"), max_bits), staging)
    linked = distinct.join(roots, distinct.fp == roots.node).select("fp", "root", "first_id")
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("smallest"))
    groups = staging.write(linked.join(smallest, "root").select("fp", "root", "smallest"), "groups")
    found = F.coalesce("root", "fp").alias("group"), F.coalesce("smallest", "first_id").alias("component_id")
    # Written, so that the last join can split the rows of a very common fingerprint.
    firsts = staging.write(distinct.join(groups, "fp", "left").select("fp", *found), "firsts")
    return each.join(firsts, "fp").select("doc_id", "fp", "text_key", "group", "component_id")
