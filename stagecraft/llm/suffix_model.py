"""Score texts with a probabilistic suffix tree over words.

The tree holds the contexts, up to ``DEPTH`` words long, that learnt texts repeat
and whose next words diverge from those after the context one word shorter. The
probability of a word after a context mixes how often it came there with its
probability after the next shorter context of the tree; the more different words
follow a context, the more weight the shorter one has. At the root stands the
smoothed frequency of the word, so any text has a probability above 0.

Texts are read once, in chunks. Their words are counted and numbered first. Then
each place of a text goes to the bucket of the word before it, which meets all
contexts that end with this word, so it can build that branch of the tree and
score the place. A word too frequent for one bucket is split by the words before it.
What contexts of such words alone need is added up beforehand: a chunk sends each of
their sequences once, with its count, and gets the sum over all chunks back. So the
vocabulary, the tree and the corpus are spread over all tasks, and the scores do not
depend on how texts are dealt into chunks. Words and sequences are compared by hashes
of 63 bits or more.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import drop_staged, shuffles_dropped, staged
from .tokens import row_slices
from .words import LOWER, find_words, hash_words, mixed, text_bytes

#: Longest context in words.
DEPTH = 3
#: Least number of times that learnt texts hold a context.
LEAST_COUNT = 2
#: Least divergence from the context one word shorter, in bits a token.
LEAST_DIVERGENCE = 0.02
#: Text in a chunk, and words or sequences in a bucket; they bound the memory of a task.
CHUNK_BYTES = 4 << 20
BUCKET_KEYS = 1 << 20
#: Shares of the buckets that are sent one after the other; they bound the disk space.
PARTS = 3
#: Fractions are added up as whole multiples of these, so their order does not matter.
KIND, BIT, DIGIT = 1 << 32, 1 << 20, 1 << 32
#: Numbers of the signs around a text; 0 stands for nothing, words start at ``WORDS``.
START, END, WORDS = 1, 2, 3
ONE = np.uint64(1)


def _streams(words: np.ndarray, sizes: np.ndarray, start: int, end: int) -> np.ndarray:
    """Every text's words between a start and an end sign, one text after another."""
    stream = np.full(len(words) + 2 * len(sizes), end, dtype=words.dtype)
    ends = np.cumsum(sizes + 2)
    inner = np.ones(len(stream), dtype=bool)
    inner[ends - 1] = inner[ends - sizes - 2] = False
    stream[ends - sizes - 2] = start
    stream[inner] = words
    return stream


def pack_numbers(values: np.ndarray) -> bytes:
    """64-bit integers as bytes: the lowest byte of each, then the next of each, up to
    the highest one in use. Equal bytes then stand together and compress well."""
    values = values.astype(np.int64, copy=False) if values.dtype != np.uint64 else values
    values = values.view(np.uint64)
    width = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width].T.tobytes()


def unpack_numbers(data: bytes, n: int) -> np.ndarray:
    parts = np.zeros((n, 8), dtype=np.uint8)
    if n:
        packed = np.frombuffer(data, np.uint8).reshape(-1, n)
        parts[:, : len(packed)] = packed.T
    return parts.view("<i8").ravel()


def squeezed(*rows: np.ndarray) -> bytes:
    """Rows of equally many numbers, packed and compressed."""
    return pa.compress(b"".join(len(x).to_bytes(4, "little") + x for x in map(pack_numbers, rows)), codec="zstd", asbytes=True)


def unsqueezed(data: bytes, n: int) -> list[np.ndarray]:
    """The rows of ``n`` numbers that :func:`squeezed` packed."""
    with pa.CompressedInputStream(pa.py_buffer(data), "zstd") as stream:
        packed = stream.read()
    rows, at = [], 0
    while at < len(packed):
        end = at + 4 + int.from_bytes(packed[at : at + 4], "little")
        rows.append(unpack_numbers(packed[at + 4 : end], n))
        at = end
    return rows


def unsqueezed_rows(table: pa.Table, column: str, n: np.ndarray, width: int) -> np.ndarray:
    """The numbers of all rows of a table side by side; row k holds ``n[k]`` of each kind."""
    numbers, at = np.empty((width, int(n.sum())), dtype=np.int64), 0
    for data, k in zip(table[column].to_pylist(), n.tolist(), strict=True):
        if k:
            numbers[:, at : at + k] = unsqueezed(data, k)
            at += k
    return numbers


def split_chunks(docs: DataFrame, key: str, text: str, learnt: Column) -> DataFrame:
    """Rows of about ``CHUNK_BYTES`` of text: its documents, its distinct words with
    their counts in learnt and in all documents, and each document's words as places in
    that list. Words, counts and places are packed."""
    key_type = docs.schema[key].dataType.simpleString()
    schema = (
        f"keys array<{key_type}>, learnt array<boolean>, sizes array<int>, learnt_texts int, learnt_words long, "
        "n_tokens int, tokens binary, n_words int, words binary"
    )

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text", CHUNK_BYTES):
                data, offsets = text_bytes(part["text"])
                data = LOWER[data]
                starts, ends, before = find_words(data, offsets)
                hashes, sizes = hash_words(data, starts, ends), np.diff(before)
                words, tokens = np.unique(hashes, return_inverse=True)
                is_learnt = part["learnt"].to_numpy(zero_copy_only=False).astype(bool)
                in_learnt = np.repeat(is_learnt, sizes)
                counts = [np.bincount(x, minlength=len(words)) for x in (tokens[in_learnt], tokens)]
                yield pa.RecordBatch.from_pydict({
                    "keys": pa.array([part["key"].to_pylist()], pa.list_(part["key"].type)),
                    "learnt": [is_learnt], "sizes": pa.array([sizes.astype(np.int32)], pa.list_(pa.int32())),
                    "learnt_texts": pa.array([is_learnt.sum()], pa.int32()), "learnt_words": pa.array([in_learnt.sum()], pa.int64()),
                    "n_tokens": pa.array([len(tokens)], pa.int32()), "tokens": [squeezed(tokens)],
                    "n_words": pa.array([len(words)], pa.int32()), "words": [squeezed(words, *counts)],
                })

    source = docs.select(
        F.col(key).alias("key"), F.col(text).alias("text"), F.coalesce(learnt, F.lit(False)).alias("learnt")
    )
    return source.mapInArrow(chunks, schema).select(F.monotonically_increasing_id().alias("chunk"), "*")


REQUEST = "chunk long, bucket int, n int, keys binary, first binary, second binary"
REPLY = "chunk long, bucket int, n int, sums binary"


def _requests(chunk: int, buckets: int, keys: np.ndarray, first: np.ndarray, second: np.ndarray) -> pa.Table:
    """A chunk's ascending keys and their two amounts, cut by the buckets that add them up."""
    bounds = np.array([(b << 64) // buckets for b in range(1, buckets)], dtype=np.uint64)
    edges = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
    rows = [(b, x, y) for b, (x, y) in enumerate(zip(edges, edges[1:], strict=False)) if y > x]
    return pa.table({
        "chunk": pa.array([chunk] * len(rows), pa.int64()),
        "bucket": pa.array([b for b, _, _ in rows], pa.int32()),
        "n": pa.array([y - x for _, x, y in rows], pa.int32()),
        **{
            name: pa.array([pack_numbers(values[x:y]) for _, x, y in rows], pa.binary())
            for name, values in (("keys", keys), ("first", first), ("second", second))
        },
    })


def _joined(table: pa.Table, column: str) -> np.ndarray:
    parts = zip(table[column].to_pylist(), table["n"].to_pylist(), strict=True)
    return np.concatenate([np.zeros(0, dtype=np.int64), *(unpack_numbers(data, n) for data, n in parts)])


def _summed(bucket: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Both amounts of each distinct key over all chunks, and where each request's keys are among them."""
    names, at = np.unique(_joined(bucket, "keys"), return_inverse=True)
    sums = np.zeros((2, len(names)), dtype=np.int64)
    np.add.at(sums[0], at, _joined(bucket, "first"))
    np.add.at(sums[1], at, _joined(bucket, "second"))
    return sums, at


def _replies(bucket: pa.Table, column: str, found: np.ndarray) -> pa.Table:
    parts = np.split(found, np.cumsum(bucket["n"].to_numpy())[:-1])
    return bucket.append_column(column, pa.array([pack_numbers(part) for part in parts], pa.binary()))


def add_up(requests: DataFrame, told: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> DataFrame:
    """Answer each request with what ``told`` makes of the sums of both amounts over all chunks."""

    def answer(bucket: pa.Table) -> pa.Table:
        sums, at = _summed(bucket)
        return _replies(bucket.select(["chunk", "bucket", "n"]), "sums", told(*sums)[at])

    return requests.groupBy("bucket").applyInArrow(answer, REPLY)


def number_words(requests: DataFrame, buckets: int, most: int) -> DataFrame:
    """Give every word a number, low ones to frequent words, and its count in learnt texts.

    ``counts`` are twice these, and one more for words met over ``most`` times in all texts.
    ``kinds`` and ``frequent`` add up to the numbers of learnt and of such words."""

    def answer(bucket: pa.Table) -> pa.Table:
        (learnt, seen), at = _summed(bucket)
        numbers = np.empty(len(seen), dtype=np.int64)
        numbers[np.argsort(-seen, kind="stable")] = np.arange(len(seen)) * buckets + bucket["bucket"][0].as_py() + WORDS
        told = _replies(bucket.select(["chunk", "bucket", "n"]), "numbers", numbers[at])
        told = _replies(told, "counts", (2 * learnt + (seen > most))[at])
        for name, total in (("kinds", np.count_nonzero(learnt)), ("frequent", np.count_nonzero(seen > most))):
            told = told.append_column(name, pa.array([total] + [0] * (len(told) - 1), pa.int64()))
        return told

    schema = "chunk long, bucket int, n int, numbers binary, counts binary, kinds long, frequent long"
    return requests.groupBy("bucket").applyInArrow(answer, schema)


def count_keys(keys: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The ascending distinct keys (their lowest bit set), and how many of each are ``counted``."""
    marked = np.sort(keys & ~ONE | counted)
    names = marked | ONE
    first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]])[: len(names)])
    before = np.concatenate([[0], np.cumsum(marked & ONE, dtype=np.int64)])
    return names[first], np.diff(before[np.append(first, len(names))])


def spread(sums: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Give each key its sum, where ``sums`` belong to the ascending distinct keys."""
    keys = keys | ONE
    order = np.argsort(keys)
    ascending = keys[order]
    new = np.zeros(len(keys), dtype=np.int64)
    new[1:] = ascending[1:] != ascending[:-1]
    found = np.zeros(len(keys), dtype=np.int64)
    found[order] = sums[np.cumsum(new)]
    return found


class Chunk:
    """A chunk's numbered words, and what is known of contexts made of frequent words alone."""

    def __init__(self, row: pa.Table, texts: int, frequent_start: bool):
        self.number = row["chunk"][0].as_py()
        self.learnt, sizes = (row[c][0].values.to_numpy(zero_copy_only=False) for c in ("learnt", "sizes"))
        (tokens,) = unsqueezed(row["tokens"][0].as_py(), row["n_tokens"][0].as_py())
        n_words = row["n_words"][0].as_py()
        numbers, counts = unsqueezed(row["words"][0].as_py(), n_words)
        places = _streams(tokens, sizes, n_words, n_words + 1)
        self.stream = np.append(numbers, [START, END])[places].view(np.uint64)
        self.frequent = np.append(counts & 1, [frequent_start, 0]).astype(bool)[places]
        self.owner = np.repeat(np.arange(len(sizes)), sizes + 2)
        self.ends = np.cumsum(sizes + 2)
        self.in_learnt = self.learnt[self.owner]
        #: How often learnt texts hold the 1 to DEPTH + 1 tokens that end at each place.
        self.n = np.zeros((DEPTH + 1, len(places)), dtype=np.int64)
        self.n[0] = np.append(counts >> 1, [texts, texts])[places]
        #: For 1 to DEPTH frequent words: the places that follow them, and a hash of the words.
        self.after = []
        at, key = np.flatnonzero(self.frequent[:-1]) + 1, np.uint64(0)
        for back in range(1, DEPTH + 1):
            if back > 1:
                inside = self.frequent[at - back]
                at, key = at[inside], key[inside]
            key = mixed(key + self.stream[at - back] + np.uint64(back))
            self.after.append((at, key))

    def sequences(self) -> np.ndarray:
        """Hashes of frequent words with the token after them, by length and place."""
        return np.concatenate([mixed(key + self.stream[at]) for at, key in self.after])

    def ask_counts(self, buckets: int) -> pa.Table:
        learnt = np.concatenate([self.in_learnt[at] for at, _ in self.after])
        names, n = count_keys(self.sequences(), learnt)
        return _requests(self.number, buckets, names, n, np.zeros_like(n))

    def hear_counts(self, replies: pa.Table) -> Chunk:
        found = spread(_joined(replies, "sums"), self.sequences())
        for length, (at, _) in enumerate(self.after, 1):
            self.n[length, at], found = found[: len(at)], found[len(at) :]
        return self

    def contexts(self) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For each length, the places after contexts that are held often enough, their counts and hashes."""
        found = []
        for length, (at, key) in enumerate(self.after, 1):
            totals = self.n[length - 1, at - 1]
            enough = totals >= LEAST_COUNT
            found.append((at[enough], totals[enough], key[enough]))
        return found

    def ask_contexts(self, buckets: int, train_tokens: int) -> pa.Table:
        """Requests for the number of different words after each context, and its divergence."""
        contexts = self.contexts()
        names, places = np.unique(np.concatenate([key for _, _, key in contexts]) | ONE, return_inverse=True)
        sums = np.zeros((2, len(names)), dtype=np.int64)
        for length, (at, totals, _) in enumerate(contexts, 1):
            here, places = places[: len(at)], places[len(at) :]
            use = self.in_learnt[at]
            at, totals, here = at[use], totals[use], here[use]
            n = self.n[length, at]
            shorter_totals = self.n[length - 2, at - 1] if length > 1 else train_tokens
            np.add.at(sums[0], here, np.rint(KIND / n).astype(np.int64))
            np.add.at(sums[1], here, gains(n, totals, self.n[length - 1, at], shorter_totals))
        return _requests(self.number, buckets, names, *sums)

    def probabilities(self, replies: pa.Table, everything: float) -> np.ndarray:
        """Of each token, as far as contexts of frequent words tell."""
        p = (self.n[0] + 0.5) / everything
        contexts = self.contexts()
        kinds = spread(_joined(replies, "sums"), np.concatenate([key for _, _, key in contexts]))
        for length, (at, totals, _) in enumerate(contexts, 1):
            here, kinds = kinds[: len(at)], kinds[len(at) :]
            mix(p, at, self.n[length, at], totals, here)
        return p

    def send_places(self, p: np.ndarray, buckets: int, part: int, parts: int) -> pa.Table:
        """Places whose context goes on with a word that is not frequent, for the bucket of
        that context, if it belongs to this part. The first part has one more row with the
        sums of each text's other places."""
        depth, keys = np.zeros(len(self.stream), dtype=np.int64), np.zeros(len(self.stream), dtype=np.uint64)
        for length, (at, key) in enumerate(self.after, 1):
            depth[at], keys[at] = length, key
        told = self.stream != START
        at = np.flatnonzero(told & (depth < DEPTH))
        back = at - depth[at] - 1
        at = at[(self.stream[back] != END) & (self.n[0, back] >= LEAST_COUNT)]
        at = at[(depth[at] == 0) | (self.n[depth[at] - 1, at - 1] >= LEAST_COUNT)]
        told[at] = False

        key = mixed(keys[at] + self.stream[at - depth[at] - 1] + (depth[at] + 1).astype(np.uint64))
        bucket = ((key >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)
        here = bucket % parts == part
        at, bucket = at[here], bucket[here]
        order = np.argsort(bucket, kind="stable")
        at, bucket = at[order], bucket[order]
        edges = np.append(np.flatnonzero(np.diff(bucket, prepend=-1)), len(at))
        words = [self.stream[at - 1]]
        for back in range(2, DEPTH + 1):
            words.append(np.where(words[-1] > START, self.stream[at - back], np.uint64(0)))
        steps = np.diff(self.owner[at], prepend=0)
        steps[edges[:-1]] = self.owner[at[edges[:-1]]]
        depth = depth[at]
        columns = [*words, self.stream[at], self.n[depth, at], steps, 2 * depth + self.in_learnt[at]]
        more = np.concatenate([[0], np.cumsum(depth > 0)])[edges]
        at, depth = at[depth > 0], depth[depth > 0]
        given = [p[at].view(np.int64), self.n[depth - 1, at - 1]]
        rows = list(zip(edges[:-1].tolist(), edges[1:].tolist(), more[:-1].tolist(), more[1:].tolist(), strict=True))
        sent = pa.table({
            "chunk": pa.array([self.number] * len(rows), pa.int64()),
            "bucket": pa.array(bucket[edges[:-1]], pa.int32()),
            "n": pa.array([y - x for x, y, _, _ in rows], pa.int32()),
            "places": pa.array([squeezed(*(c[x:y] for c in columns)) for x, y, _, _ in rows], pa.binary()),
            "n_given": pa.array([y - x for _, _, x, y in rows], pa.int32()),
            "given": pa.array([squeezed(*(c[x:y] for c in given)) if y > x else b"" for _, _, x, y in rows], pa.binary()),
            "sums": pa.nulls(len(rows), pa.binary()),
        })
        if part:
            return sent
        sums = np.concatenate([[0], np.cumsum(np.where(told, digits(p), 0))])
        sums = np.diff(sums[np.append(0, self.ends)])
        rest = [self.number, self.number % buckets, len(sums), None, 0, None, squeezed(np.minimum(np.arange(len(sums)), 1), sums)]
        return pa.concat_tables([sent, pa.table([pa.array([x], kind) for x, kind in zip(rest, sent.schema.types, strict=True)], sent.schema)])


PLACES = "chunk long, bucket int, n int, places binary, n_given int, given binary, sums binary"
SUMS = "chunk long, n int, sums binary"


def digits(p: np.ndarray) -> np.ndarray:
    return np.rint(-DIGIT * np.log10(p)).astype(np.int64)


def gains(n: np.ndarray, totals: np.ndarray, shorter: np.ndarray, shorter_totals: np.ndarray | int) -> np.ndarray:
    """What a token adds to the divergence of its context from the one a word shorter."""
    gain = np.log2(n / totals / (shorter / shorter_totals)) - LEAST_DIVERGENCE
    return np.rint(BIT * gain).astype(np.int64)


def mix(p: np.ndarray, at: np.ndarray, n: np.ndarray, totals: np.ndarray, kinds: np.ndarray) -> None:
    """Add a longer context to the probabilities; ``kinds`` is 0 if it is not in the tree."""
    kept = kinds > 0
    at, n, totals, kinds = at[kept], n[kept], totals[kept], kinds[kept]
    p[at] = (n + kinds * p[at]) / (totals + kinds)


def score_places(bucket: pa.Table, everything: float, train_tokens: int) -> pa.Table:
    """Build the branches of the tree that a bucket holds, and add up its places by text."""
    ready = bucket.filter(bucket["places"].is_null()).select(["chunk", "n", "sums"])
    bucket = bucket.filter(bucket["places"].is_valid())
    if not len(bucket):
        return ready
    sizes = bucket["n"].to_numpy()
    *words, token, shorter, steps, state = unsqueezed_rows(bucket, "places", sizes, DEPTH + 4)
    depth, learnt = state >> 1, (state & 1).astype(bool)
    p, shorter_totals = (shorter + 0.5) / everything, np.full(len(token), train_tokens)
    given = unsqueezed_rows(bucket, "given", bucket["n_given"].to_numpy(), 2)
    p[depth > 0], shorter_totals[depth > 0] = given[0].view(np.float64), given[1]

    key, at = np.zeros(len(token), dtype=np.uint64), np.arange(len(token))
    for length, word in enumerate(words, 1):
        at = at[word[at] > 0]
        key[at] = mixed(key[at] + word[at].view(np.uint64) + np.uint64(length))
        entered = depth[at] < length
        here = at[entered]
        names, context = np.unique(key[here], return_inverse=True)
        totals = np.bincount(context[learnt[here]], minlength=len(names))
        enough = totals[context] >= LEAST_COUNT
        entered[entered] = ~enough
        at = at[~entered]
        here, context = here[enough], context[enough]
        followed, place = np.unique(context << 40 | token[here], return_inverse=True)
        n = np.bincount(place[learnt[here]], minlength=len(followed))
        before = np.zeros((2, len(followed)), dtype=np.int64)
        before[:, place] = shorter[here], shorter_totals[here]
        seen = n > 0
        parent = followed[seen] >> 40
        gain = np.zeros(len(names), dtype=np.int64)
        np.add.at(gain, parent, n[seen] * gains(n[seen], totals[parent], *before[:, seen]))
        kinds = np.where(gain >= 0, np.bincount(parent, minlength=len(names)), 0)
        shorter[here], shorter_totals[here] = n[place], totals[context]
        mix(p, here, shorter[here], shorter_totals[here], kinds[context])

    edges = np.concatenate([[0], np.cumsum(sizes)])
    new = steps > 0
    new[edges[:-1]] = True
    first = np.flatnonzero(new)
    sums, steps = np.add.reduceat(digits(p), first), steps[first]
    cuts = np.searchsorted(first, edges).tolist()
    rows = list(zip(cuts[:-1], cuts[1:], strict=True))
    scored = pa.table({
        "chunk": bucket["chunk"], "n": pa.array([y - x for x, y in rows], pa.int32()),
        "sums": pa.array([squeezed(steps[x:y], sums[x:y]) for x, y in rows], pa.binary()),
    })
    return pa.concat_tables([ready, scored])


def each_row(ask: Callable[[pa.Table], pa.Table]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                yield from ask(pa.Table.from_batches([batch.slice(row, 1)])).to_batches()

    return run


def score_texts(
    docs: DataFrame, learnt: Column, key: str = "doc_id", text: str = "text", bucket_keys: int = BUCKET_KEYS
) -> DataFrame:
    """Learn from the rows where ``learnt`` holds and score all rows.

    Returns ``key, learnt, n_tokens, n_known, train_tokens, base_score, score``.
    Tokens are words with ASCII letters lowered and one end for each text; a null
    text has only its end. ``score`` is the log10 probability of the text in
    the suffix tree, ``base_score`` that of its tokens without their contexts:
    ``(count + 0.5) / (all + 0.5 * (distinct + 1))``. ``bucket_keys`` sets how many
    places of texts a task holds at a time; it does not change the scores.
    """
    spark, folders = docs.sparkSession, []
    chunks = staged(split_chunks(docs, key, text, learnt), "chunks", folders=folders)
    texts, learnt_texts, learnt_words, listed, size = (int(x or 0) for x in chunks.agg(
        F.sum(F.size("sizes")), F.sum("learnt_texts"), F.sum("learnt_words"), F.sum("n_words"), F.sum("n_tokens")
    ).first())
    train_tokens, most = learnt_words + learnt_texts, bucket_keys // 2
    word_buckets, buckets = 1 + 2 * listed // bucket_keys, 1 + (size + 2 * texts) // bucket_keys

    def ask_words(row: pa.Table) -> pa.Table:
        words, *counts = unsqueezed(row["words"][0].as_py(), row["n_words"][0].as_py())
        return _requests(row["chunk"][0].as_py(), word_buckets, words.view(np.uint64), *counts)

    with shuffles_dropped(spark):
        requests = chunks.select("chunk", "n_words", "words").mapInArrow(each_row(ask_words), REQUEST)
        replies = staged(number_words(requests, word_buckets, most), "words", folders=folders)
    kinds, frequent = (int(x or 0) for x in replies.agg(F.sum("kinds"), F.sum("frequent")).first())
    everything = train_tokens + 0.5 * (kinds + (learnt_texts > 0) + 1)

    def number(row: pa.Table, replies: pa.Table) -> pa.Table:
        replies = replies.sort_by("bucket")
        numbers, counts = _joined(replies, "numbers"), _joined(replies, "counts")
        (tokens,) = unsqueezed(row["tokens"][0].as_py(), row["n_tokens"][0].as_py())
        sizes = row["sizes"][0].values.to_numpy()
        owner = np.repeat(np.arange(len(sizes)), sizes + 1)
        n = np.append(counts >> 1, learnt_texts)
        places = np.insert(tokens, np.cumsum(sizes), len(numbers))
        known, base = (np.bincount(owner, x[places], len(sizes)) for x in (n > 0, np.log10((n + 0.5) / everything)))
        return pa.table({
            **{name: row[name] for name in ("chunk", "keys", "learnt", "sizes", "n_tokens", "tokens", "n_words")},
            "words": pa.array([squeezed(numbers, counts)], pa.binary()),
            "known": pa.array([known.astype(np.int64)], pa.list_(pa.int64())), "base": pa.array([base], pa.list_(pa.float64())),
        })

    chunks = chunks.drop("learnt_texts", "learnt_words")
    more = (F.lit(None).cast(f"array<{kind}>").alias(name) for name, kind in (("known", "long"), ("base", "double")))
    schema = chunks.select("*", *more).schema
    with shuffles_dropped(spark):
        words = replies.drop("kinds", "frequent").groupBy("chunk")
        numbered = staged(chunks.groupBy("chunk").cogroup(words).applyInArrow(number, schema), "numbered")
    drop_staged(spark, folders)
    texts_alone = numbered.select("chunk", "learnt", "sizes", "n_tokens", "tokens", "n_words", "words")

    def chunk_of(row: pa.Table) -> Chunk:
        return Chunk(row, learnt_texts, texts > most)

    def followers(kinds: np.ndarray, gain: np.ndarray) -> np.ndarray:
        """How many different words follow a context; 0 if it is not in the tree."""
        return np.where(gain >= 0, (kinds + KIND // 2) // KIND, 0)

    def heard(row: pa.Table, replies: pa.Table) -> tuple[Chunk, pa.Table]:
        replies = replies.sort_by("bucket")
        counts, contexts = replies.filter(pc.invert(replies["contexts"])), replies.filter(replies["contexts"])
        return chunk_of(row).hear_counts(counts), contexts

    def ask_contexts(row: pa.Table, replies: pa.Table) -> pa.Table:
        return heard(row, replies)[0].ask_contexts(buckets, train_tokens)

    def send(part: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
        def places(row: pa.Table, replies: pa.Table) -> pa.Table:
            chunk, contexts = heard(row, replies)
            return chunk.send_places(chunk.probabilities(contexts, everything), buckets, part, parts)

        return places

    def send_all(part: int) -> Callable[[pa.Table], pa.Table]:
        def places(row: pa.Table) -> pa.Table:
            chunk = chunk_of(row)
            return chunk.send_places((chunk.n[0] + 0.5) / everything, buckets, part, parts)

        return places

    by_chunk, told = texts_alone.groupBy("chunk"), None
    if frequent or texts > most:
        with shuffles_dropped(spark):
            asked = texts_alone.mapInArrow(each_row(lambda row: chunk_of(row).ask_counts(buckets)), REQUEST)
            counted = add_up(asked, lambda n, _: n).withColumn("contexts", F.lit(False))
            counted = staged(counted, "counts", folders=folders)
            asked = by_chunk.cogroup(counted.groupBy("chunk")).applyInArrow(ask_contexts, REQUEST)
            found = staged(add_up(asked, followers).withColumn("contexts", F.lit(True)), "contexts", folders=folders)
        told = counted.union(found).groupBy("chunk")

    scored, parts = [], min(PARTS, buckets)
    for part in range(parts):
        if told:
            sent = by_chunk.cogroup(told).applyInArrow(send(part), PLACES)
        else:
            sent = texts_alone.mapInArrow(each_row(send_all(part)), PLACES)
        sums = sent.groupBy("bucket").applyInArrow(lambda bucket: score_places(bucket, everything, train_tokens), SUMS)
        with shuffles_dropped(spark):
            scored.append(staged(sums, "sums"))
    drop_staged(spark, folders)

    def finish(row: pa.Table, parts: pa.Table) -> pa.Table:
        sizes = row["sizes"][0].values.to_numpy()
        total = np.zeros(len(sizes), dtype=np.int64)
        for data, n in zip(parts["sums"].to_pylist(), parts["n"].to_pylist(), strict=True):
            steps, sums = unsqueezed(data, n)
            total[np.cumsum(steps)] += sums
        columns = [pa.array(sizes.astype(np.int64) + 1), row["known"][0].values, pa.array(np.full(len(sizes), train_tokens))]
        columns += [row["base"][0].values, pa.array(total / -DIGIT)]
        return pa.table([row["keys"][0].values, row["learnt"][0].values, *columns], names)

    names = ["key", "learnt", "n_tokens", "n_known", "train_tokens", "base_score", "score"]
    key_type = docs.schema[key].dataType.simpleString()
    schema = f"key {key_type}, learnt boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    about = numbered.select("chunk", "keys", "learnt", "sizes", "known", "base").groupBy("chunk")
    return about.cogroup(reduce(DataFrame.union, scored).groupBy("chunk")).applyInArrow(finish, schema).withColumnRenamed("key", key)
