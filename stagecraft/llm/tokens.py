"""Token ids of whole texts, with each distinct word encoded once per worker.

A tokenizer of the ``tokenizers`` library spends its time on normalising, splitting
and merging; words repeat. :class:`TextEncoder` cuts many texts at once at places
where no token can cross, encodes each distinct part once and joins the stored ids.
Words of plain letters need no normalising and splitting, so the tokenizer's model
encodes them alone. The result equals one call for each whole text.

Ids travel as binary: little-endian unsigned 32-bit integers.
"""

from __future__ import annotations

import os
import re
import string
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain, compress, filterfalse, pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from .words import IS_SPACE, text_bytes

ID_BYTES = 4
KNOWN_PARTS = 600_000
#: The same for words that are cheap to encode again.
KNOWN_WORDS = 400_000
BATCH_PARTS = 10_000

#: White space as the libraries see it: single bytes, and the longer characters.
WHITE = np.array([chr(code).isspace() and code < 128 for code in range(256)])
WIDE_WHITE = re.compile("|".join(c for c in map(chr, range(128, 0x3001)) if c.isspace()).encode())
IS_LETTER = np.array([chr(code).isalpha() and code < 128 for code in range(256)])
IS_MARK = np.array([chr(code) in string.punctuation for code in range(256)])

#: Letters that normalising leaves alone but for their case.
PLAIN_WORD = re.compile(r" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
#: Words that tell whether a tokenizer keeps such letters together, apart from the
#: line break before them and from what may follow with a punctuation mark.
TRIAL_WORDS = ("a", "The", "LARGE", "camelCase", "XMLFile", "straße", "Élève", "ÀÖØÞàöøþÿ", "re", "ll", "abcdefghij" * 30)
TRIAL_MARKS = (",", ".", "!!", "***", "_", '")', "-/", "<|")
TRIAL_RESTS = ("'s", "'LL.", ".com", "-b", "_a1", "@x.y", ", ", "'\u00b4")


def packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


class KnownParts:
    """Packed ids by text part. Unknown parts are encoded together.

    Memory stays bounded: a full store becomes the older one and replaces what was
    there. Parts met again are taken back from it, so frequent parts are never encoded twice.
    """

    def __init__(self, encode_all: Callable[[list], Iterable[bytes]], most: int = KNOWN_PARTS):
        self.encode_all = encode_all
        self.most = most
        self.ids: dict[str | bytes, bytes] = {}
        self.older: dict[str | bytes, bytes] = {}

    def lookup(self, texts: list[list]) -> Callable[[str | bytes], bytes]:
        """A function that gives the ids of each part of ``texts``."""
        unknown = set(filterfalse(self.ids.__contains__, chain.from_iterable(texts)))
        if len(self.ids) + len(unknown) > self.most:
            self.older, self.ids, unknown = self.ids, {}, set(chain.from_iterable(texts))
        met = list(filter(self.older.__contains__, unknown))
        self.ids.update(zip(met, map(self.older.__getitem__, met), strict=True))
        new = list(unknown.difference(met))
        self.ids.update(zip(new, self.encode_all(new), strict=True))
        return self.ids.__getitem__


def lone_spaces(data: np.ndarray) -> np.ndarray:
    """Which bytes are a space or line break with other characters than white space on both sides."""
    black = ~WHITE[data]
    for wide in WIDE_WHITE.finditer(data):
        black[wide.start() : wide.end()] = False
    lone = (data == ord(" ")) | (data == ord("\n"))
    lone[1:] &= black[:-1]
    lone[:-1] &= black[1:]
    return lone


def plain_letters(data: np.ndarray) -> np.ndarray:
    """Which bytes end a letter of a plain word."""
    letters = IS_LETTER[data]
    letters[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    return letters


class PlainWords:
    """Ids of words by a tokenizer's model alone, which takes a character for each byte."""

    def __init__(self, tokenizer: Tokenizer, lowers: bool):
        self.model, self.lowers = tokenizer.model, lowers
        to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
        self.by_bytes = {code: to_bytes.pre_tokenize_str(chr(code))[0][0] for code in range(ord("À"), ord("ÿ") + 1)}
        self.space = to_bytes.pre_tokenize_str(" ")[0][0]

    def ids_of(self, words: list[str]) -> list[bytes]:
        lines = "\n".join(words)
        words = (lines.lower() if self.lowers else lines).split("\n") if words else []
        lines = "\n".join([word if word.isascii() else word.translate(self.by_bytes) for word in words])
        tokenize, ids, ends = self.model.tokenize, [], [0]
        for word in lines.replace(" ", self.space).split("\n") if words else ():
            ids += [token.id for token in tokenize(word)]
            ends.append(len(ids) * ID_BYTES)
        data = np.array(ids, "<u4").tobytes()
        return [data[start:end] for start, end in pairwise(ends)]


class TextEncoder:
    """Encode whole texts with a tokenizer given as JSON, without special tokens."""

    def __init__(self, tokenizer_json: str):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        spaced, plain, capital = self.encode_each([" a", "a", "A"])
        self.drops_spaces = spaced == plain
        self.plain_words = PlainWords(self.tokenizer, lowers=plain == capital)
        words = [space + word for space in ([""] if self.drops_spaces else ["", " "]) for word in TRIAL_WORDS]
        rests = [*TRIAL_MARKS, *TRIAL_RESTS, *(mark + rest for mark in TRIAL_MARKS for rest in TRIAL_RESTS)]
        pairs = [*product(words, rests), *product(["\n"], TRIAL_WORDS)]
        firsts, seconds = (self.encode_each(list(side)) for side in zip(*pairs, strict=True))
        #: Whether parts end between a letter and a punctuation mark, and after a lone line break.
        self.cuts_words = self.encode_each(list(map("".join, pairs))) == list(map(bytes.__add__, firsts, seconds))
        self.has_plain_words = self.plain_words.ids_of(words) == self.encode_each(words)
        self.known = KnownParts(self.encode_all, KNOWN_WORDS)

    def encode_each(self, parts: list[str]) -> list[bytes]:
        batches = (parts[start : start + BATCH_PARTS] for start in range(0, len(parts), BATCH_PARTS))
        encode = self.tokenizer.encode_batch_fast
        return [packed(found.ids) for batch in batches for found in encode(batch, add_special_tokens=False)]

    def encode_all(self, parts: list[str]) -> list[bytes]:
        """Ids of each part, by the model alone where a part is a plain word."""
        if not self.has_plain_words:
            return self.encode_each(parts)
        plain = [found is not None for found in map(PLAIN_WORD.fullmatch, parts)]
        words = iter(self.plain_words.ids_of(list(compress(parts, plain))))
        others = iter(self.encode_each([part for part, is_word in zip(parts, plain, strict=True) if not is_word]))
        return [next(words if is_word else others) for is_word in plain]

    def cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The parts of all texts, and how many lie before each text (and in all).

        A part starts at a lone space, which belongs to the word after it, at a lone line break and
        the word after that, and at a punctuation mark after a letter. If the tokenizer drops white
        space, so do the parts.
        """
        data, offsets = text_bytes(texts)
        filled = offsets[1:] > offsets[:-1]
        if self.drops_spaces:
            inside = ~IS_SPACE[data]
            starts = inside.copy()
            starts[1:] &= ~inside[:-1]
        else:
            starts = lone_spaces(data)
            starts[offsets[1:][filled] - 1] = False
            if self.cuts_words:
                starts[1:] |= starts[:-1] & (data[:-1] == ord("\n"))
        if self.cuts_words:
            starts[1:] |= plain_letters(data)[:-1] & IS_MARK[data[1:]]
        starts[offsets[:-1][filled]] = True
        if self.drops_spaces:
            offsets = np.concatenate([[0], np.cumsum(inside)])[offsets]
            data, starts = data[inside], starts[inside]
        edges = np.append(np.flatnonzero(starts), len(data))
        buffers = [None, pa.py_buffer(edges), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(edges) - 1, buffers), np.searchsorted(edges[:-1], offsets)

    def encode(self, texts: pa.Array, end: bytes = b"") -> pa.Array:
        """The ids of each text, followed by ``end``. A null text counts as empty."""
        parts, before = self.cut(texts)
        parts = parts.dictionary_encode()
        distinct = parts.dictionary.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids = pa.array([*map(self.known.lookup([distinct]), distinct), end], pa.large_binary())
        joined = ids.take(pa.array(np.insert(parts.indices.to_numpy(), before[1:], len(distinct))))
        _, offsets, data = joined.buffers()
        edges = np.frombuffer(offsets, np.int64)[before + np.arange(len(before))]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), [None, pa.py_buffer(edges), data]).cast(pa.binary())

    def ids_of(self, texts: list[str]) -> list[bytes]:
        return self.encode(pa.array(texts, pa.string())).to_pylist()


@lru_cache(maxsize=2)
def text_encoder(tokenizer_json: str) -> TextEncoder:
    return TextEncoder(tokenizer_json)


def row_slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch so that the column holds about ``most_bytes`` in each part
    (one row at least), which bounds the memory of what is made from it."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_pylist()
    start, total = 0, 0
    for row, size in enumerate(sizes):
        if total and total + size > most_bytes:
            yield batch.slice(start, row - start)
            start, total = row, 0
        total += size
    if start < batch.num_rows:
        yield batch.slice(start)


def encoded_batches(batches: Iterable[pa.RecordBatch], tokenizer_json: str, end: bytes) -> Iterator[pa.RecordBatch]:
    """``key`` and ``ids`` for batches of ``key`` and ``text``, inside a task."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # the other cores have tasks of their own
    encoder = text_encoder(tokenizer_json)
    for batch in batches:
        for part in row_slices(batch, "text", 2 << 20):
            yield pa.RecordBatch.from_arrays([part["key"], encoder.encode(part["text"], end)], ["key", "ids"])


def map_encoded(
    docs: DataFrame, tokenizer_path: str, key: str, text: str, end_id: int | None,
    convert: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str,
) -> DataFrame:
    """Encode every row and hand the batches of ``key`` and ``ids`` to ``convert`` in the same
    Python worker. The tokenizer file is read by the driver and sent to the workers; a
    vocabulary has a fixed size."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = b"" if end_id is None else packed([end_id])
    source = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    return source.mapInArrow(lambda batches: convert(encoded_batches(batches, tokenizer.value, end)), schema)


def encode_texts(
    docs: DataFrame, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int | None = 0
) -> DataFrame:
    """Return ``key`` and ``ids`` (binary) of every row, in the order of the rows.

    A null text counts as empty. ``end_id`` closes each document; None leaves
    it out. Other columns are ignored.
    """
    schema = f"key {docs.schema[key].dataType.simpleString()}, ids binary"
    return map_encoded(docs, tokenizer_path, key, text, end_id, lambda batches: batches, schema).withColumnRenamed("key", key)
