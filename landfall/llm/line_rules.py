"""Cleaning texts line by line, and rejecting those that lose too much."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from landfall.llm.texts import free_name, map_texts

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Signs that stand between the entries of a menu.
SEPARATOR = re.compile(r"(?:^|\s)(?:\||»|›|•|·|>|/|::)(?=\s|$)")
#: What ends a sentence, closing quotes and brackets aside.
SENTENCE_END = re.compile(r"[.!?…:;。！？][\"'”’»)\]]*$")
#: Phrases of notices that sites repeat on every page, in the languages of the corpus.
BOILERPLATE = re.compile(
    r"all rights reserved|cookie policy|privacy policy|terms of (?:use|service)|uses cookies|accept (?:all )?cookies|"
    r"enable javascript|sign up for our newsletter|subscribe to our|click here to|log in to (?:comment|your)|skip to content|"
    r"todos los derechos reservados|política de (?:cookies|privacidad)|tous droits réservés|politique de confidentialité|"
    r"alle rechte vorbehalten|datenschutzerklärung",
    re.IGNORECASE,
)
#: A line without a sentence's end fails if it has fewer words than this.
SENTENCE_WORDS = 5


class Limits(NamedTuple):
    separators: float = 0.15  # of a line's words, how many may be separators
    symbols: float = 0.3  # or carry a symbol
    capitals: float = 0.5  # or consist of capitals, in lines of eight words or more
    lost: float = 0.3  # of a text's characters, how many its failed lines may hold


def failed_rule(line: str, limits: Limits = Limits()) -> str | None:
    """The first rule that a line breaks: navigation, symbols, capitals, boilerplate or punctuation."""
    words = line.split()
    if not words:
        return None
    if len(SEPARATOR.findall(line)) > limits.separators * len(words):
        return "navigation"
    if any(s in line for s in SYMBOLS) and sum(any(s in w for s in SYMBOLS) for w in words) > limits.symbols * len(words):
        return "symbols"
    if len(words) >= 8 and sum(map(str.isupper, words)) > limits.capitals * len(words):
        return "capitals"
    if len(line) < 400 and BOILERPLATE.search(line):
        return "boilerplate"
    if len(words) < SENTENCE_WORDS and not SENTENCE_END.search(line.rstrip()):
        return "punctuation"
    return None


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three words that the text has twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)[1]
    _, window, count = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    twice, covered = count[window] > 1, np.zeros(len(words), bool)
    for i in range(3):
        covered[i : len(words) - 2 + i] |= twice
    return int(covered.sum())


class Report(NamedTuple):
    n_words: int
    word_chars: int
    n_symbols: int
    n_dup_lines: int
    n_repeat_words: int
    base_failed: bool
    kept: bool
    text: str


def check_text(text: str | None, limits: Limits = Limits(), fewest_words: int = 50, most_repeated: int = 50) -> Report:
    """Counts of a text, the verdict on it, and the text without its failed lines."""
    text = text or ""
    words = text.encode("utf-8", "replace").split()
    lines = text.split("\n")
    filled = [line for line in lines if line.strip(SPACES)]
    repeated = repeated_words(words)
    base_failed = len(words) < fewest_words or 100 * repeated > most_repeated * len(words)
    good = [line for line in lines if failed_rule(line, limits) is None]
    before, after = sum(map(len, filled)), sum(len(line) for line in good if line.strip(SPACES))
    return Report(
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(filled) - len(set(filled)),
        repeated,
        base_failed,
        not base_failed and before - after <= limits.lost * before,
        "\n".join(good),
    )


def _report(texts: list) -> list:
    reports = [check_text(x) for x in texts]
    return list(zip(*(r[:7] for r in reports))) or [[]] * 7


def _clean(texts: list) -> list:
    reports = [check_text(x) for x in texts]
    return [[r.text for r in reports], [len(r.text) for r in reports], [r.kept for r in reports]]


def rule_report(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, counts of the text, `base_failed` and `kept`.

    A text fails the base rules with fewer than 50 words, or with over half of them in repeated
    windows of three words. Of the others, those are kept whose failed lines hold at most three
    tenths of their characters. NULL and empty texts have no words and fail. Repeated rows and NULL
    ids give a row each; an empty table gives an empty one. Other columns of `docs` are not read.
    """
    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_texts(docs, [id], text, f"{counts}, base_failed boolean, kept boolean", lambda: _report)


def clean_lines(docs: DataFrame, text: str = "text", size: str = "n_chars") -> DataFrame:
    """The rows of `docs` whose text is kept, without its failed lines; `size` has its new length.

    All other columns stay as they are, and so does the order of columns.
    """
    others = [c for c in docs.columns if c not in (text, size)]
    new, length, kept = (free_name(docs.columns, name) for name in ("_clean", "_size", "_kept"))
    cleaned = map_texts(docs, others, text, f"{new} string, {length} long, {kept} boolean", lambda: _clean)
    own = {text: cleaned[new].alias(text), size: cleaned[length].cast(docs.schema[size].dataType).alias(size)}
    return cleaned.where(cleaned[kept]).select(*(own[c] if c in own else cleaned[c] for c in docs.columns))
