"""Byte-level BPE encoding and decoding with a queue over merge ranks.

Encoding merges the pair of lowest rank, leftmost first, until no pair of
neighbours is in the vocabulary. Pending pairs wait in one bucket for each
rank; a two-level bitmap over the buckets finds the lowest occupied rank with
two find-first-set steps, so a text part of n bytes takes O(n) such steps
however long it is. Merges leave entries of pairs that no longer exist; those
are skipped when they come up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tokens import ID_BYTES, KnownParts, packed, row_slices

#: The vocabulary's way to split a text. White space is spelled out, because
#: libraries disagree on whether \s holds the separators U+001C to U+001F.
SPACES = r"\t-\r \x85\xa0  -     　"
SPLIT = regex.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACES}\p{{L}}\p{{N}}]+|[{SPACES}]+(?![^{SPACES}])|[{SPACES}]+"
)


#: Bits in a word of the queue's bitmap, as a power of two.
WORD = 8


class RankQueue:
    """Positions by merge rank; gives the lowest rank, then the leftmost position."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.words: dict[int, int] = {}  # the lowest bits of a rank number a bit of a word: the rank is waiting
        self.top = 0  # the same over words

    def push(self, rank: int, position: int) -> None:
        if rank in self.buckets:
            heappush(self.buckets[rank], position)
            return
        self.buckets[rank] = [position]
        word = rank >> WORD
        self.words[word] = self.words.get(word, 0) | 1 << (rank & (1 << WORD) - 1)
        self.top |= 1 << word

    def pop(self) -> tuple[int, int]:
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        rank = (word << WORD) + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        if len(bucket) > 1:
            return rank, heappop(bucket)
        del self.buckets[rank]
        self.words[word] = bits = bits & bits - 1
        if not bits:
            self.top &= self.top - 1
        return rank, bucket[0]


class BytePairs:
    """A vocabulary given as lines of a base64 token and its rank."""

    def __init__(self, rank_lines: str):
        pairs = (line.split() for line in rank_lines.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        by_rank = {rank: token for token, rank in self.ranks.items()}
        self.tokens = pa.array([by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.large_binary())
        self.queue = RankQueue()
        self.parts = KnownParts(lambda parts: [self.merge(part.encode()) for part in parts])

    def ids_of(self, texts: list[str | None]) -> list[bytes]:
        split = [SPLIT.findall(text or "") for text in texts]
        known = self.parts.lookup(split)
        return [b"".join(map(known, parts)) for parts in split]

    def texts_of(self, ids: list[bytes | None]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        ids = [value or b"" for value in ids]
        tokens = self.tokens.take(pa.array(np.frombuffer(b"".join(ids), "<u4")))
        if not len(tokens):
            return [b""] * len(ids)
        _, offsets, data = tokens.buffers()
        ends = np.cumsum([0, *(len(value) // ID_BYTES for value in ids)])
        edges = np.frombuffer(offsets, np.int64)[ends].tolist()
        return [data[start:end].to_pybytes() for start, end in pairwise(edges)]

    def merge(self, part: bytes) -> bytes:
        """Ids of one part of the split text."""
        ranks, queue = self.ranks, self.queue
        if part in ranks:
            return packed([ranks[part]])
        size = len(part)
        end = list(range(1, size + 1))  # end of the symbol that starts here
        before = list(range(-1, size - 1))  # start of the symbol before it
        waiting = [ranks.get(part[at : at + 2], -1) for at in range(size - 1)]  # rank of the pair that starts here
        waiting.append(-1)
        for at, rank in enumerate(waiting):
            if rank >= 0:
                queue.push(rank, at)
        while queue.top:
            rank, at = queue.pop()
            if waiting[at] != rank:
                continue
            second = end[at]
            after = end[at] = end[second]
            waiting[second] = waiting[at] = -1
            if after < size:
                before[after] = at
                waiting[at] = rank = ranks.get(part[at : end[after]], -1)
                if rank >= 0:
                    queue.push(rank, at)
            if at:
                first = before[at]
                waiting[first] = rank = ranks.get(part[first:after], -1)
                if rank >= 0:
                    queue.push(rank, first)
        ids, at = [], 0
        while at < size:
            ids.append(ranks[part[at : end[at]]])
            at = end[at]
        return packed(ids)


@lru_cache(maxsize=2)
def byte_pairs(rank_lines: str) -> BytePairs:
    return BytePairs(rank_lines)


def _mapped(df: DataFrame, rank_path: str, key: str, column: str, result: str, convert) -> DataFrame:
    with open(rank_path, encoding="ascii") as file:
        rank_lines = df.sparkSession.sparkContext.broadcast(file.read())
    key_type = df.schema[key].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = byte_pairs(rank_lines.value)
        for batch in batches:
            for part in row_slices(batch, "value"):
                values = convert(vocabulary, part["value"].to_pylist())
                yield pa.RecordBatch.from_arrays([part["key"], pa.array(values, pa.binary())], ["key", result])

    source = df.select(F.col(key).alias("key"), F.col(column).alias("value"))
    return source.mapInArrow(run, f"key {key_type}, {result} binary").withColumnRenamed("key", key)


def encode_bytes(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key`` and ``ids`` (little-endian unsigned 32-bit) of each whole text.

    A null or empty text has no ids. Strings that look like special tokens
    are ordinary text. Other columns are ignored.
    """
    return _mapped(docs, rank_path, key, text, "ids", BytePairs.ids_of)


def decode_bytes(encoded: DataFrame, rank_path: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """Return ``key`` and ``bytes``: the text that the ids stand for, as UTF-8."""
    return _mapped(encoded, rank_path, key, ids, "bytes", BytePairs.texts_of)
