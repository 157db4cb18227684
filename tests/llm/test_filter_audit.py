"""The filter audit against counting every order row by row."""

from __future__ import annotations

import random
import re
from itertools import permutations

import pytest

from landfall.llm import filter_audit
from landfall.llm.staging import Staging


def _failed(text: str) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    rules = {
        "A": len(words) < 50,
        "B": 100 * len(set(words)) < 65 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
        "D": bool(re.search(r"[#$%&*|]", text)),
    }
    return "".join(name for name, fails in rules.items() if fails)


def _documents() -> list[tuple]:
    rng, rows = random.Random(3), []
    for i in range(120):
        words = [rng.choice(["bridge", "river", "TOWN", "#1", "é", "a"]) + str(rng.randrange(rng.choice([2, 400]))) for _ in range(rng.choice([3, 49, 50, 90]))]
        rows.append((i, " ".join(words), rng.choice(["web", "news", None, ""])))
    rows += [(200 + i, rows[7][1], "web") for i in range(30)]  # copies
    return rows + [(300, None, "web"), (301, "", "news"), (None, rows[7][1], "web"), (5, rows[5][1], rows[5][2])]


def test_every_order_of_the_filters(spark):
    docs = _documents()
    labels = {i: (i % 3 == 0, i % 7 == 0) for i, *_ in docs if i is not None and i % 2}
    table = spark.createDataFrame([(*r, "x", 1) for r in docs], "doc_id long, text string, source string, row string, cell int")
    marks = {
        name: spark.createDataFrame([(i,) for i, both in labels.items() if both[k]] * 2 + [(None,)], "doc_id long")
        for k, name in enumerate(["good", "toxic"])
    }
    staging = Staging(spark, "test")
    rows, failing = filter_audit.text_filters(table, staging)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit_filters(rows, failing, marks, staging).collect()}

    first = {}
    for i, text, _ in docs:
        if i is not None:
            first[text or ""] = min(first.get(text or "", i), i)
    failed = [_failed(text or "") + "E" * (i is not None and first[text or ""] < i) for i, text, _ in docs]
    want, removed_by = {}, {}
    for part in {source or "" for *_, source in docs}:
        for order in permutations("ABCDE"):
            for step, name in enumerate(order):
                figures = [0] * 6
                for (i, _, source), fails in zip(docs, failed):
                    if (source or "") == part:
                        before = bool(set(order[:step]) & set(fails))
                        removed = name in fails and not before
                        good, toxic = labels.get(i, (False, False))
                        new = (name not in fails and not before, removed, name in fails and before, fails == name, removed and good, removed and toxic)
                        figures = [a + b for a, b in zip(figures, new)]
                want[part, "".join(order), step + 1] = tuple(figures)
                removed_by[part, name] = removed_by.get((part, name), 0) + figures[1]
    assert got == {key: (*value, removed_by[key[0], key[1][key[2] - 1]]) for key, value in want.items()}


def test_empty_tables_and_too_many_filters(spark):
    staging = Staging(spark, "test")
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    rows, failing = filter_audit.text_filters(docs, staging)
    assert filter_audit.audit_filters(rows, failing, {}, staging).count() == 0
    with pytest.raises(ValueError):
        filter_audit.audit_filters(rows, {str(i): failing["A"] for i in range(8)}, {}, staging)
