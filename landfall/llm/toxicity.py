"""Toxic texts: a learned lexicon, matched with its misspellings and weighed by the words around."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from functools import partial
from typing import NamedTuple

import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landfall.llm.labelled import labelled_texts
from landfall.llm.staging import Staging
from landfall.llm.texts import map_texts

WORD = re.compile(r"[^\W_]+")
SIGNS = re.compile(r"([\W_]+)")
#: Words on either side of a term that its context score looks at.
WINDOW = 8
OPENING, CLOSING = "\"'“„«‘‹", "\"'”“»’›"
#: Words that report what others said, or speak about a word as a word.
REPORTING = set("said says say wrote writes called calls quoted quote term word slur insult dijo llamó palabra dit mot sagte nannte wort".split())
#: Words that address someone.
ADDRESS = set("you your youre u tú eres usted tu vous toi du ihr sie bist".split())
#: Shortest term whose misspellings count.
FUZZY_LENGTH = 5
#: Letters of the stems that may become terms. A stem, written with an asterisk, stands for all longer words that
#: begin with it: languages with many endings have too few documents for each word by itself. One word may
#: begin so by chance, so a stem counts in texts with two different ones.
STEMS = (5, 6, 7)


class LexiconAutomaton:
    """The Levenshtein automaton of a word, run over the trie of a lexicon.

    A state is a set of (trie node, edits so far). Its transitions are worked out when first needed
    and kept, so most words are rejected after a few dictionary look-ups.
    """

    def __init__(self, terms: Iterable[str], fuzzy: Iterable[str], edits: int = 1) -> None:
        self.edits, self.fuzzy = edits, set(fuzzy)
        self.children, self.term, self.stems = [{}], [None], set()
        for term in sorted(terms, key=lambda t: not t.endswith("*")):
            node = 0
            for letter in term.removesuffix("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                node = self.children[node][letter]
            self.term[node] = term
            if term.endswith("*"):
                self.stems.add(node)
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.moves: list[dict[str, int]] = []
        self.start = self._state({(0, 0)})

    def _state(self, members: set[tuple[int, int]]) -> int:
        """The number of a state, letters that the word leaves out included; -1 if it is empty."""
        queue = list(members)
        while queue:
            node, edits = queue.pop()
            if edits < self.edits:
                for child in self.children[node].values():
                    if (child, edits + 1) not in members:
                        members.add((child, edits + 1))
                        queue.append((child, edits + 1))
        if not members:
            return -1
        key = frozenset(members)
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.moves.append({})
        return self.states[key]

    def _move(self, state: int, letter: str) -> int:
        reached = set()
        for node, edits in self.members[state]:
            if letter in self.children[node]:
                reached.add((self.children[node][letter], edits))
            if node in self.stems and not edits:
                reached.add((node, edits))
            if edits < self.edits:
                reached.add((node, edits + 1))
                reached.update((child, edits + 1) for child in self.children[node].values())
        self.moves[state][letter] = to = self._state(reached)
        return to

    def match(self, word: str) -> tuple[str, int] | None:
        """The closest term (the first in order among equals) and its distance."""
        state = self.start
        for letter in word:
            to = self.moves[state].get(letter)
            state = self._move(state, letter) if to is None else to
            if state < 0:
                return None
        found = [(edits, self.term[node]) for node, edits in self.members[state] if self.term[node]]
        found = [(edits, term) for edits, term in found if not edits or term in self.fuzzy]
        return min(found)[::-1] if found else None


def spellings(string: str) -> list[str]:
    """The words of a string, and each two of them with the one sign between, which may mask a letter."""
    parts = SIGNS.split(string)
    return [x for x in parts[::2] if x] + ["".join(parts[i - 1 : i + 2]) for i in range(1, len(parts), 2) if len(parts[i]) == 1 and parts[i - 1] and parts[i + 1]]


class Matches(dict):
    """What each string between white space matches, worked out once for each string."""

    def __init__(self, automaton: LexiconAutomaton) -> None:
        super().__init__()
        self.automaton = automaton

    def __missing__(self, string: str) -> tuple[str, int] | None:
        found = [m for m in map(self.automaton.match, spellings(string)) if m]
        if len(self) > 500_000:
            self.clear()
        self[string] = best = min(found, key=lambda m: m[1]) if found else None
        return best


def quoted(strings: list[str], at: int) -> bool:
    """Whether the words around speak of a term rather than use it.

    Marks of quotation must open before it and close after it within the window. Reporting words
    nearby do the same for an unmarked term; words that address someone outweigh them.
    """
    before, own, after = strings[max(0, at - WINDOW) : at], strings[at], strings[at + 1 : at + 1 + WINDOW]
    opened = any(s[0] in OPENING for s in [*before, own]) and not any(s.rstrip(".,;:!?")[-1:] in set(CLOSING) for s in before)
    closed = any(s.rstrip(".,;:!?")[-1:] in set(CLOSING) for s in [own, *after])
    near = {w for s in [*before, *after] for w in WORD.findall(s)}
    return (opened and closed) or (bool(near & REPORTING) and not near & ADDRESS)


class Model(NamedTuple):
    terms: list[str]
    fuzzy: list[str]
    base: float  # probability without any term
    term: float  # probability that one use of a term is abuse
    misspelt: float
    mention: float  # the same for a quoted term

    def score(self, hits: list[tuple[int, bool]]) -> float:
        clean = 1 - self.base
        for edits, mention in hits:
            clean *= 1 - (self.mention if mention else self.misspelt if edits else self.term)
        return min(1.0, max(0.0, 1 - clean))


def _hits(text: str | None, matches: Matches) -> list[tuple[int, bool, str]]:
    """(edits, quoted, string) of each term in a text."""
    strings = (text or "").lower().split()
    found = [(i, *m) for i, m in enumerate(map(matches.__getitem__, strings)) if m]
    words = {(term, WORD.search(strings[i])[0]) for i, term, _ in found if term.endswith("*")}
    several = Counter(term for term, _ in words)
    return [(edits, quoted(strings, i), strings[i]) for i, term, edits in found if several.get(term, 2) > 1]


def _words() -> object:
    def run(texts: list) -> list[list]:
        words, contexts = [], []
        for text in texts:
            all_ = WORD.findall((text or "").lower())
            first = {w: a + " " + b for a, w, b in zip(["", *all_], all_, [*all_[1:], ""])}
            stems, twice = {}, {}
            for word in first:
                for n in STEMS:
                    if len(word) > n and stems.setdefault(word[:n], word) != word:
                        twice[word[:n] + "*"] = first[word]
            first |= twice
            words.append(list(first))
            contexts.append([xxhash.xxh32_intdigest(c) for c in first.values()])
        return [words, contexts]

    return run


def _long_terms(terms: list[str]) -> list[str]:
    """The terms whose misspellings may count."""
    return [t for t in terms if len(t) >= FUZZY_LENGTH and not t.endswith("*")]


def _found(terms: list[str]) -> object:
    matches = Matches(LexiconAutomaton(terms, _long_terms(terms)))

    def run(texts: list) -> list[list]:
        hits = [_hits(x, matches) for x in texts]
        exact, quoted_ = ([sum(not h[0] and h[1] == mention for h in x) for x in hits] for mention in (False, True))
        return [exact, quoted_, [sorted({h[2] for h in x if h[0]}) for x in hits]]

    return run


def _lexicon(strong: list[tuple[str, float]]) -> list[str]:
    """The terms among words and stems, strongest first: a stem, or the words in it if one of them is stronger."""
    terms, stems, begun = [], set(), set()
    for term, _ in sorted(strong, key=lambda x: (-x[1], x[0].endswith("*"), x[0])):
        word = term.removesuffix("*")
        beginnings = {word[:n] for n in STEMS if len(word) >= n}
        if not beginnings & stems and not (term.endswith("*") and word in begun):
            terms.append(term)
            begun |= beginnings
            if term.endswith("*"):
                stems.add(word)
    return terms


def train(docs: DataFrame, labels: DataFrame, usable: Column, staging: Staging, rows: int = 12_000, least_gain: float = 24.0) -> Model:
    """Learn the lexicon from at most `rows` labelled documents for which `usable` holds.

    A word or stem becomes a term if toxic documents use it far more than others, by a log-likelihood
    ratio of at least `least_gain`, which chance does not reach among a vocabulary. A toxic document
    counts only with neighbours of the word that no other has, so that copies of one text do not
    make terms of its words. Misspellings of a term count unless clean documents have words that
    close to it. How much a misspelt or a quoted term tells is learned from the documents that have
    no other; where there are few, it stays near 0.6 and 0.2 of what a plain one tells.
    """
    sample = staging.write(labelled_texts(docs, labels, "toxic", usable, rows), "labelled")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return Model([], [], 1.0 if toxic else 0.0, 1.0, 1.0, 1.0)
    each = map_texts(sample, ["label"], "text", "word array<string>, context array<long>", _words)
    each = each.select("label", F.explode(F.arrays_zip("word", "context")).alias("x")).select("label", "x.*")
    used = each.groupBy("word").agg(
        F.approx_count_distinct(F.when(F.col("label") == 1, F.col("context")), 0.02).alias("bad"),
        F.sum(1 - F.col("label")).alias("good"),
    )
    both, share = F.col("bad") + F.col("good"), toxic / (toxic + clean)
    gain = 2 * (F.col("bad") * F.log(F.col("bad") / both / share) + F.when(F.col("good") > 0, F.col("good") * F.log(F.col("good") / both / (1 - share))).otherwise(0))
    strong = used.where((F.col("bad") > 9 * F.col("good")) & (F.length("word") > 2)).withColumn("gain", gain)
    # Each takes several toxic documents of the sample, so `rows` bounds their number.
    terms = _lexicon([(r["word"], r["gain"]) for r in strong.where(F.col("gain") >= least_gain).collect()])
    seen = map_texts(sample, ["label"], "text", "exact long, quoted long, near array<string>", partial(_found, terms)).toPandas()
    bad = seen["label"] == 1
    close = {w for row in seen["near"][~bad] for s in row for w in spellings(s)}
    drawn = LexiconAutomaton(terms, _long_terms(terms))
    plain = {m[0] for m in map(drawn.match, close) if m and m[1]}
    fuzzy = [t for t in _long_terms(terms) if t not in plain]
    matches = Matches(LexiconAutomaton(terms, fuzzy))
    hit, mentioned = seen["exact"] > 0, seen["quoted"] > 0
    misspelt = seen["near"].map(lambda row: any(matches[s] for s in row)) & ~hit & ~mentioned
    mentioned &= ~hit
    other = ~hit & ~mentioned & ~misspelt
    base = float((bad & other).sum() + 0.1) / float(other.sum() + 1)
    term = float((bad & hit).sum() + 1) / float(hit.sum() + 1.5)
    rate = lambda group, usual: float((bad & group).sum() + 5 * usual) / float(group.sum() + 5)
    return Model(terms, fuzzy, base, term, rate(misspelt, 0.6 * term), rate(mentioned, 0.2 * term))


def _scores(model: Model) -> object:
    matches = Matches(LexiconAutomaton(model.terms, model.fuzzy))
    return lambda texts: [[model.score([h[:2] for h in _hits(x, matches)]) for x in texts]]


def toxicity_scores(docs: DataFrame, model: Model, id: str = "doc_id", text: str = "text") -> DataFrame:
    """The id and `score`, 0 to 1, of every row of `docs`; higher is more likely toxic.

    Only the text is looked at, all of it. NULL and empty texts get the score of a text without any
    term. Repeated rows get the same score, an empty table gives an empty one, and other columns of
    `docs` are not read.
    """
    return map_texts(docs, [id], text, "score double", partial(_scores, model))
