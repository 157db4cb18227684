"""Packing tokenised documents into fixed-length training sequences.

Each task keeps a fixed number of open windows. A document goes whole into the window that it
fills best; if none has room, the fullest window takes the document's head, is complete and is
emitted, and the rest of the document looks for a place again. What a task leaves half full at its
end is merged with what its neighbours leave.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from landfall.llm.staging import Staging
from landfall.llm.texts import ids_by_string, kept_by_worker

#: Tasks whose leftovers are merged together: at most this many times `windows` windows in one group.
MERGED_TASKS = 64
#: Texts encoded together.
TOGETHER = 4096
PIECE = "start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"

Encoder = Callable[[list], list]


class WordEncoder:
    """Token ids of texts under a word-wise BPE tokenizer file, with the ids of seen words kept.

    No token crosses white space. So texts of Latin letters, digits and ASCII signs are split at it,
    and only strings not seen before are taken apart by the tokenizer's own rule and encoded, many
    in one call; the vocabulary's word-end marks tell their ids apart. A text with any other
    character is encoded whole by the tokenizer. The names of special tokens are ordinary text.
    """

    PLAIN = re.compile(r"[\t\n\v\f\r -~¡«»¿À-ÿ]*")
    WORDS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[^\W\d_]+|\d|(?:[^\s\w]|_)+")
    #: Strings kept, and words encoded in one call.
    KEPT, CALL = 1_000_000, 4096

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer, normalizers, pre_tokenizers

        self.path, self.whole, self.words = path, None, Tokenizer.from_file(path)
        self.words.normalizer = normalizers.Sequence([])
        to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.words.pre_tokenizer = pre_tokenizers.Sequence([pre_tokenizers.WhitespaceSplit(), to_bytes])
        vocabulary = self.words.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.known: dict[str, bytes] = {}

    def _whole(self, text: str) -> np.ndarray:
        if self.whole is None:
            from tokenizers import Tokenizer

            self.whole = Tokenizer.from_file(self.path)
            self.whole.encode_special_tokens = True
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, np.dtype("<u4"))

    def _learn(self, strings: list[str]) -> None:
        parts = [[x] if x.isalpha() else self.WORDS.findall(x) for x in strings]
        words, ids_of = list({w for part in parts for w in part}), {}
        for at in range(0, len(words), self.CALL):
            some = words[at : at + self.CALL]
            ids = np.array(self.words.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.dtype("<u4"))
            raw, start = ids.tobytes(), 0
            for word, stop in zip(some, (4 * np.flatnonzero(self.ends[ids]) + 4).tolist(), strict=True):
                ids_of[word] = raw[start:stop]
                start = stop
        for string, part in zip(strings, parts):
            self.known[string] = b"".join([ids_of[w] for w in part])

    def _string_ids(self, strings: list[str]) -> list[bytes]:
        if len(self.known) + len(strings) > self.KEPT:  # what is frequent is among the strings of any texts
            self.known = {string: self.known[string] for string in strings if string in self.known}
        self._learn([string for string in strings if string not in self.known])
        return list(map(self.known.__getitem__, strings))

    def __call__(self, texts: list) -> list[np.ndarray]:
        plain = [i for i, text in enumerate(texts) if text and self.PLAIN.fullmatch(text)]
        by_string = ids_by_string([texts[i].lower() for i in plain], self._string_ids, "<u4") if plain else []
        found = dict(zip(plain, by_string, strict=True))
        return [found[i] if i in found else self._whole(text or "") for i, text in enumerate(texts)]


def word_encoder(path: str, run: str) -> WordEncoder:
    """The encoder of a tokenizer file, kept with its words between a worker's tasks of one run."""
    return kept_by_worker(run, partial(WordEncoder, path))


class Windows:
    """Open windows of `size` tokens that documents are placed in."""

    def __init__(self, size: int, open_windows: int, first_id: int) -> None:
        self.size, self.most, self.next_id = size, open_windows, first_id
        self.open: list[tuple[int, list]] = []  # (room left, pieces)

    def _full(self, pieces: list) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids), zlib.crc32(ids), total, self.next_id, offset, None
            offset += len(ids)
        self.next_id += 1

    def place(self, doc: object, ids: np.ndarray) -> Iterator[tuple]:
        total, at = len(ids), 0
        while total - at >= self.size:
            yield from self._full([(doc, at, ids[at : at + self.size], total)])
            at += self.size
        while at < total:
            rest = total - at
            fits = [i for i, (room, _) in enumerate(self.open) if room >= rest]
            if not fits and len(self.open) < self.most:
                self.open.append((self.size, []))
                fits = [len(self.open) - 1]
            at_window = min(fits or range(len(self.open)), key=lambda i: self.open[i][0])
            room, pieces = self.open[at_window]
            taken = min(room, rest)
            pieces.append((doc, at, ids[at : at + taken].copy(), total))
            at += taken
            if taken == room:
                del self.open[at_window]
                yield from self._full(pieces)
            else:
                self.open[at_window] = (room - taken, pieces)

    def leftovers(self) -> Iterator[tuple]:
        for _, pieces in self.open:
            for doc, start, ids, total in pieces:
                yield doc, start, len(ids), zlib.crc32(ids), total, self.next_id, 0, ids.tobytes()


def _merge(pieces: list, size: int, first_id: int) -> list[tuple]:
    """Fill windows with leftover pieces in turn; the last tokens form sequences of powers of two."""
    left, rows, id_ = sum(len(ids) for _, _, ids, _ in pieces), [], first_id
    room = length = min(size, 1 << (left.bit_length() - 1)) if left else 0
    for doc, start, ids, total in pieces:
        at = 0
        while at < len(ids):
            part = ids[at : at + room]
            rows.append((doc, start + at, len(part), zlib.crc32(part), total, id_, length - room))
            at, room, left = at + len(part), room - len(part), left - len(part)
            if not room and left:
                room = length = min(size, 1 << (left.bit_length() - 1))
                id_ += 1
    return rows


def pack(
    docs: DataFrame, staging: Staging, encoder: Callable[[], Encoder], end_id: int, size: int = 4096,
    open_windows: int = 16, id: str = "doc_id", text: str = "text",
) -> DataFrame:
    """Pieces of documents in sequences of at most `size` tokens, one row per piece.

    `encoder` is called once in each task and returns a function from texts to arrays of ids; every
    document is followed by `end_id`, so a NULL or empty text has one token. Columns: the id, `start`
    (tokens of the document before the piece), `length`, `ids_crc32` (of the ids as little-endian
    unsigned 32-bit integers), `doc_tokens`, `sequence_id` and `offset` in the sequence. Each token
    lies in exactly one piece. `size` must be a power of two: sequences are full, and what is left
    at the end is cut into sequences of smaller powers of two, so nothing needs padding. A row of a
    repeated or NULL id is packed like any other. An empty table gives an empty one. Other columns
    of `docs` are not read.
    """
    if size & (size - 1):
        raise ValueError(f"size must be a power of two, not {size}")
    rows = docs.select(F.col(id).alias("doc_id"), F.col(text).alias("text"))
    schema = StructType([rows.schema["doc_id"], *StructType.fromDDL(f"{PIECE}, ids binary, task long").fields])
    arrow = to_arrow_schema(schema)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(), TaskContext.get().partitionId()
        windows = Windows(size, open_windows, task << 32)

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            columns = [*zip(*found), [task] * len(found)]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        for batch in batches:
            keys, texts = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for i in range(0, len(keys), TOGETHER):
                ids = encode(texts[i : i + TOGETHER])
                found = [row for key, x in zip(keys[i:], ids) for row in windows.place(key, np.append(x, np.uint32(end_id)).astype("<u4"))]
                if found:
                    yield batch_of(found)
        if found := list(windows.leftovers()):
            yield batch_of(found)

    placed = staging.write(rows.mapInArrow(place, schema), "pieces")
    whole = placed.where("ids is null").drop("ids", "task")
    final = whole.schema

    def merge(group: pa.Table) -> pa.Table:
        group = group.sort_by([("task", "ascending"), ("sequence_id", "ascending")])
        ids = [np.frombuffer(x, "<u4") for x in group["ids"].to_pylist()]
        pieces = list(zip(group["doc_id"].to_pylist(), group["start"].to_pylist(), ids, group["doc_tokens"].to_pylist()))
        merged = _merge(pieces, size, (1 << 62) + (group["task"][0].as_py() // MERGED_TASKS << 32))
        columns = zip(*merged, strict=True) if merged else [[]] * len(final)
        return pa.table([pa.array(c, f.type) for c, f in zip(columns, arrow)], names=final.names)

    left = placed.where("ids is not null").groupBy(F.expr(f"task div {MERGED_TASKS}").alias("tasks"))
    return whole.unionByName(left.applyInArrow(merge, final))
