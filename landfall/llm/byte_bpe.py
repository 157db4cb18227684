"""Byte-level BPE over a file of ranks, with a queue of merges that suits strings of any length."""

from __future__ import annotations

import base64
import hashlib
import re
from functools import partial

import numpy as np
import regex
from pyspark.sql import DataFrame

from landfall.llm.texts import map_texts

#: How a text is cut into strings that are encoded separately.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: The same rule for texts of these characters only, in the quicker standard module.
PLAIN = re.compile(r"[\t\n\v\f\r -~¡«»¿À-ÿ]*")
PLAIN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: a base64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class RankQueue:
    """Positions by rank. Two levels of bits say which ranks have any; the lowest set bit is the next rank."""

    def __init__(self) -> None:
        self.groups, self.bits, self.buckets = 0, {}, {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = np.flatnonzero(np.diff(ranks, prepend=-1))
        for rank, start, stop in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            bucket = self.buckets.get(rank)
            if bucket is None:
                self.buckets[rank] = [positions[start:stop]]
                group = rank >> 8
                self.bits[group] = self.bits.get(group, 0) | 1 << (rank & 255)
                self.groups |= 1 << group
            else:
                bucket.append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and all positions pushed for it."""
        group = (self.groups & -self.groups).bit_length() - 1
        bits = self.bits[group]
        low = bits & -bits
        self.bits[group] = bits ^ low
        if bits == low:
            self.groups &= self.groups - 1
        rank = (group << 8) + low.bit_length() - 1
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.concatenate(bucket)


class BytePairEncoder:
    """Encodes and decodes texts by merging adjacent tokens, lowest rank first, leftmost first.

    All strings of some texts that were not seen before lie in one linked list of tokens, with a
    stop between them, and are merged together: a step takes every position of the next rank. A
    token's id is its rank.
    """

    #: Encoded strings kept, the longest string kept, and characters of texts encoded together.
    KEPT, LONGEST, TOGETHER = 500_000, 64, 1 << 23

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split, self.split_plain = regex.compile(PATTERN).findall, re.compile(PLAIN_PATTERN).findall
        self.known: dict[str, bytes] = {}
        self.byte_ids = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        self.stop = max(self.tokens) + 1
        pairs = {}
        for token, rank in ranks.items():
            for i in range(1, len(token)):
                left, right = ranks.get(token[:i]), ranks.get(token[i:])
                if left is not None and right is not None:
                    pairs[left * (self.stop + 1) + right] = (rank, left, right)
        self.keys = np.array(sorted(pairs), np.int64)
        merged, left, right = np.array([pairs[k] for k in self.keys.tolist()], np.int64).reshape(-1, 3).T
        self.merged = merged
        #: Tokens that may be made of two equal ones, so that places for them can overlap.
        self.doubled = np.bincount(merged[left == right], minlength=self.stop).astype(bool)
        #: Tokens that can go on to merge at a lower rank than their own, before other places of their rank.
        self.sinking = np.zeros(self.stop, bool)
        for part in (left, right):
            self.sinking[part[merged < part]] = True

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of tokens, or -1."""
        wanted = left * (self.stop + 1) + right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.merged[at], -1)

    def merge(self, strings: list[bytes]) -> list[np.ndarray]:
        """The ids of each of some strings."""
        data = np.frombuffer(b"\0".join([b"", *strings, b""]), np.uint8)
        stops = np.cumsum([0, *(len(x) + 1 for x in strings)])
        token = self.byte_ids[data]
        token[stops] = self.stop
        size = len(token)
        after, before, there = np.arange(1, size + 1), np.arange(-1, size - 1), np.ones(size, bool)
        pair = np.append(self._rank(token[:-1], token[1:]), -1)
        queue, first = RankQueue(), np.flatnonzero(pair >= 0)
        queue.push(pair[first], first)
        while queue.groups:
            rank, at = queue.pop()
            at = at[pair[at] == rank]  # elsewhere a token has merged with another since
            if not len(at):
                continue
            if self.doubled[rank] or self.sinking[rank]:
                places = at = np.sort(at)
                if self.doubled[rank]:  # of a run of overlapping places, every other one
                    chained, number = np.append(False, after[at[:-1]] == at[1:]), np.arange(len(at))
                    at = at[(number - np.maximum.accumulate(np.where(chained, 0, number))) % 2 == 0]
                if self.sinking[rank]:
                    later = self._after_a_lower_rank(rank, at, token, after, before, stops)
                    if later.any():
                        at = at[~later]
                        rest = np.setdiff1d(places, at, assume_unique=True)
                        queue.push(pair[rest], rest)
            gone = after[at]
            end = after[gone]
            after[at], before[end], token[at] = end, at, rank
            there[gone], pair[gone] = False, -1
            new = self._rank(token[at], token[end])
            pair[at] = new
            ahead = before[at]
            other = self._rank(token[ahead], token[at])
            changed = other != pair[ahead]
            ahead, other = ahead[changed], other[changed]
            pair[ahead] = other
            ranks, places = np.concatenate([new, other]), np.concatenate([at, ahead])
            queue.push(ranks[ranks >= 0], places[ranks >= 0])
        ids = token[there].astype("<u4")
        cuts = np.flatnonzero(ids == self.stop).tolist()
        return [ids[i + 1 : j] for i, j in zip(cuts, cuts[1:])]

    def _after_a_lower_rank(
        self, rank: int, at: np.ndarray, token: np.ndarray, after: np.ndarray, before: np.ndarray, stops: np.ndarray
    ) -> np.ndarray:
        """Which of these places must wait, since a merge further left in their string leads to a lower rank."""
        end = after[after[at]]
        ahead = np.where(np.append(False, end[:-1] == at[1:]), rank, token[before[at]])
        merged = np.full(len(at), rank)
        right, left = self._rank(merged, token[end]), self._rank(ahead, merged)
        lower = ((right >= 0) & (right < rank)) | ((left >= 0) & (left < rank))
        earlier = np.cumsum(lower) - lower
        string = np.searchsorted(stops, at)
        starts = np.flatnonzero(np.diff(string, prepend=-1))
        return earlier > np.repeat(earlier[starts], np.diff(np.append(starts, len(at))))

    def _encode_some(self, texts: list[str]) -> list[np.ndarray]:
        split = [(self.split_plain if PLAIN.fullmatch(x) else self.split)(x) for x in texts]
        seen = set().union(*split)
        if len(self.known) > self.KEPT:
            self.known.clear()
        new = [x for x in seen if x not in self.known]
        ids_of, rest = self.known, []
        for string in new:
            whole = self.ranks.get(string.encode())
            if whole is None:
                rest.append(string)
            else:
                ids_of[string] = whole.to_bytes(4, "little")
        ids_of.update(zip(rest, [ids.tobytes() for ids in self.merge([x.encode() for x in rest])]))
        found = [np.frombuffer(b"".join(map(ids_of.__getitem__, strings)), np.dtype("<u4")) for strings in split]
        for string in rest:
            if len(string) > self.LONGEST:
                del ids_of[string]
        return found

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        found, some, size = [], [], 0
        for text in texts:
            some.append(text)
            size += len(text)
            if size > self.TOGETHER:
                found += self._encode_some(some)
                some, size = [], 0
        return found + self._encode_some(some)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


def _round_trip(path: str) -> object:
    encoder = BytePairEncoder(read_ranks(path))

    def run(texts: list) -> tuple[list, list, list]:
        sizes, ids_sha, decoded_sha = [], [], []
        for ids in encoder.encode([text or "" for text in texts]):
            sizes.append(len(ids))
            ids_sha.append(hashlib.sha256(ids.tobytes()).hexdigest())
            decoded_sha.append(hashlib.sha256(encoder.decode(ids)).hexdigest())
        return sizes, ids_sha, decoded_sha

    return run


def token_digests(docs: DataFrame, ranks_path: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of `docs`: its id, `n_tokens`, `ids_sha256` and `decoded_sha256`.

    `ids_sha256` is taken over the ids as little-endian unsigned 32-bit integers, `decoded_sha256`
    over the bytes that the ids decode to. NULL counts as the empty text, which has no tokens.
    Repeated rows and NULL ids give a row each; an empty table gives an empty one. The ranks file
    must be readable on the executors. Other columns of `docs` are not read.
    """
    outputs = "n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs, [id], text, outputs, partial(_round_trip, ranks_path))
