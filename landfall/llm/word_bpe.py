"""Word-wise BPE from a tokenizer file: texts to token ids, and ids back to text.

The file is the JSON of a tokenizer that composes characters (NFC), lower-cases, drops white space
and marks the last token of each word. The names of its special tokens are ordinary text here.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
import unicodedata
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from landfall.llm.texts import ids_by_string, kept_by_worker, map_texts, slices

#: What is encoded separately in a string without white space. Characters that Unicode gained after the
#: tokenizer's own library was built may be cut otherwise than there.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{L}\p{N}]+").findall
#: White space that ASCII lacks.
SPACES = re.compile("[\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]")
WORD_END = "</w>"
#: Rank of two parts that do not merge.
NEVER = sys.maxsize
#: Rows whose texts and ids are in a task's memory at once.
ROWS = 2_000


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a vocabulary: itself if it prints, else one from 256 on."""
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in prints]
    return {b: chr(b) for b in prints} | {b: chr(256 + i) for i, b in enumerate(others)}


def _words(string: str) -> list[str]:
    """The words and signs of a string without white space."""
    if string[-1:] in ".,;:!?" and string[:-1].isalpha():
        return [string[:-1], string[-1]]
    return WORDS(string)


def _normal(text: str) -> str:
    """A text in lower case, its white space as ASCII has it."""
    if not text.isascii():  # a sigma at the end of a word is lower-cased like any other
        text = SPACES.sub(" ", unicodedata.normalize("NFC", text)).replace("Σ", "σ")
    return text.lower()


class WordTokenizer:
    """Encodes and decodes texts by the vocabulary and merges of a tokenizer file."""

    #: Strings whose ids are kept, the longest of them, and the most letters of a word merged by scanning.
    KEPT, LONGEST, SHORT = 300_000, 64, 128
    #: Characters of texts encoded together.
    TOGETHER = 1 << 21

    def __init__(self, content: bytes) -> None:
        model = json.loads(content)["model"]
        if model["type"] != "BPE" or model["end_of_word_suffix"] != WORD_END:
            raise ValueError("not a BPE tokenizer that marks the ends of words")
        ids = model["vocab"]
        self.tokens = {i: token for token, i in ids.items()}
        #: The id of each byte within a word and at its end.
        letters = [letter for _, letter in sorted(_byte_letters().items())]
        self.inner = np.array([ids[x] for x in letters], np.int64)
        self.last = np.array([ids[x + WORD_END] for x in letters], np.int64)
        self.size = max(self.tokens) + 1
        pairs = np.array([(ids[a] * self.size + ids[b], ids[a + b]) for a, b in model["merges"]], np.int64)
        #: What two neighbours merge to, by rank; and their ranks, by the pair as one number.
        self.merged = pairs[:, 1]
        self.by_pair = np.argsort(pairs[:, 0])
        self.pairs = pairs[self.by_pair, 0]
        self.known: dict[str, bytes] = {}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        wanted = left * self.size + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.by_pair[at], NEVER)

    def _parts(self, words: list[bytes]) -> np.ndarray:
        """The ids of the letters of words of one length, a row for each word."""
        data = np.frombuffer(b"".join(words), np.uint8).reshape(len(words), -1)
        parts = self.inner[data]
        parts[:, -1] = self.last[data[:, -1]]
        return parts

    def _scan(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of one length.

        Beside the parts of each word, a row of `ranks` has the rank of every part with the next. The
        first of the lowest rank goes with the bound that it stands for, and the ranks beside it are
        taken anew, until no two parts of the word merge.
        """
        found, parts = [b""] * len(words), self._parts(words)
        ranks, rows = self._ranks(parts[:, :-1], parts[:, 1:]), np.arange(len(words))
        while len(rows):
            low = ranks.min(1, initial=NEVER)
            if (done := low == NEVER).any():
                for row, ids in zip(rows[done].tolist(), parts[done].astype("<i4")):
                    found[row] = ids.tobytes()
                parts, ranks, rows, low = parts[~done], ranks[~done], rows[~done], low[~done]
                if not len(rows):
                    break
            every, at, width = np.arange(len(rows)), ranks.argmin(1), ranks.shape[1]
            parts[every, at] = self.merged[low]
            stays = np.ones(parts.shape, bool)
            stays[every, at + 1] = False
            parts = parts[stays].reshape(len(rows), width)
            stays = np.ones(ranks.shape, bool)
            stays[every, at] = False
            ranks = ranks[stays].reshape(len(rows), width - 1)
            for beside in (at - 1, at):
                some = (beside >= 0) & (beside < width - 1)
                row, column = every[some], beside[some]
                ranks[row, column] = self._ranks(parts[row, column], parts[row, column + 1])
        return found

    def _queue(self, word: bytes) -> bytes:
        """As `_scan` for one word, with its ranks in a heap: time nearly in proportion to its length."""
        parts = self._parts([word])[0]
        ranks = [*self._ranks(parts[:-1], parts[1:]).tolist(), NEVER]
        parts, end = parts.tolist(), len(parts)
        after, before = [*range(1, end + 1)], [*range(-1, end - 1)]
        heap = [(rank, at) for at, rank in enumerate(ranks) if rank < NEVER]
        heapq.heapify(heap)
        while heap:
            rank, at = heapq.heappop(heap)
            if ranks[at] != rank:
                continue  # one of the two parts has merged otherwise since
            gone = after[at]
            parts[at], parts[gone], ranks[at], ranks[gone], after[at] = int(self.merged[rank]), None, NEVER, NEVER, after[gone]
            if after[at] < end:
                before[after[at]] = at
            for left in (before[at], at):
                if left >= 0 and after[left] < end:
                    ranks[left] = int(self._ranks(np.int64(parts[left]), np.int64(parts[after[left]])))
                    if ranks[left] < NEVER:
                        heapq.heappush(heap, (ranks[left], left))
        return np.array([part for part in parts if part is not None], "<i4").tobytes()

    def _word_ids(self, words: set[str]) -> dict[str, bytes]:
        by_length, ids = defaultdict(list), {}
        for word in words:
            by_length[len(word.encode())].append(word)
        for length, some in by_length.items():
            raw = [word.encode() for word in some]
            ids.update(zip(some, self._scan(raw) if length <= self.SHORT else map(self._queue, raw)))
        return ids

    def _learn(self, strings: list[str]) -> None:
        """Find and keep the ids of strings without white space."""
        words = [string for string in strings if string.isalpha()]
        others = [string for string in strings if not string.isalpha()]
        parts = list(map(_words, others))
        ids = self._word_ids(set(words).union(*parts))
        self.known.update(zip(words, map(ids.__getitem__, words)))
        self.known.update((string, b"".join([ids[word] for word in own])) for string, own in zip(others, parts))

    def _string_ids(self, strings: list[str]) -> list[bytes]:
        if len(self.known) + len(strings) > self.KEPT:  # what is frequent is among the strings of any texts
            self.known = {string: self.known[string] for string in strings if string in self.known}
        self._learn([string for string in strings if string not in self.known])
        ids = list(map(self.known.__getitem__, strings))
        for string in strings:
            if len(string) > self.LONGEST:
                del self.known[string]
        return ids

    def _encode_some(self, texts: list[str]) -> list[np.ndarray]:
        return ids_by_string(list(map(_normal, texts)), self._string_ids, "<i4")

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        found, some, size = [], [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size > self.TOGETHER:
                found += self._encode_some(some)
                some, size = [], 0
        return found + (self._encode_some(some) if some else [])

    def decode(self, ids: list[int]) -> str:
        """The tokens as the file writes them, parted by spaces: it names no other way to join them."""
        return " ".join(map(self.tokens.__getitem__, ids))


def _tokenizer(df: DataFrame, path: str) -> Callable[[], WordTokenizer]:
    """A function that gives the tokenizer on an executor; the driver alone reads the file."""
    with open(path, "rb") as file:
        content = df.sparkSession.sparkContext.broadcast(file.read())
    run = uuid.uuid4().hex
    return lambda: kept_by_worker(run, lambda: WordTokenizer(content.value))


def encode_texts(docs: DataFrame, path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: its id and `ids`, the token ids of its whole text.

    A NULL or empty text has no tokens. Repeated rows and NULL ids give a row each; an empty table
    gives an empty one. Other columns of `docs` are not read.
    """
    tokenizer = _tokenizer(docs, path)

    def make() -> Callable[[list], list]:
        encode = tokenizer().encode
        return lambda texts: [encode([x or "" for x in texts])]

    return map_texts(docs, [id], text, "ids array<int>", make, ROWS)


def decode_ids(encoded: DataFrame, path: str, ids: str = "ids", text: str = "text") -> DataFrame:
    """The rows of `encoded` with the text of their token ids in column `text`, in place of the ids.

    No ids give the empty text, NULL likewise. An id that the vocabulary lacks is an error.
    """
    tokenizer, kept = _tokenizer(encoded, path), [c for c in encoded.columns if c != ids]
    schema = StructType([*encoded.select(*kept).schema.fields, StructField(text, StringType())])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decode = tokenizer().decode
        for batch in slices(batches, ROWS):
            lists = batch.column(len(kept))
            values, ends = lists.flatten().to_numpy(), np.cumsum(lists.value_lengths().fill_null(0).to_numpy())
            texts = [decode(part.tolist()) for part in np.split(values, ends[:-1])] if len(ends) else []
            columns = [batch.column(i).cast(field.type) for i, field in enumerate(list(arrow)[:-1])]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(texts, arrow.field(len(kept)).type)], schema=arrow)

    return encoded.select(*kept, ids).mapInArrow(run, schema)
