"""Ranked lexical search: the best documents for each of many queries.

Scores are whole numbers, so ranks never depend on rounding or on how documents
are spread over tasks. Documents are reduced to counts of the terms that queries
hold. A tile of documents then becomes a dense matrix of term impacts, which is
multiplied with a dense matrix of the queries' weights over their compact
vocabulary. The products are exact although they are taken in floating point: a
vocabulary tile ends before any partial sum could reach 2**53. Each task keeps
the best documents it has met, and Spark ranks those of all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import staged
from .tokens import row_slices
from .words import LOWER, find_words, hash_words, text_bytes

#: Terms are runs of ASCII letters, digits and all characters beyond ASCII.
BETWEEN_TERMS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
HASHED_TERMS = 500_000
#: Text of the queries that are searched in one pass over the documents.
QUERY_CHARS = 8_000_000
DOCUMENT_ROWS, QUERY_COLUMNS, VOCABULARY_ROWS = 512, 256, 4096
EXACT = float(1 << 53)
#: How soon repeats of a term stop counting, and how much a document's length counts (percent).
SATURATION, LENGTH_PERCENT = 8, 75
HIGHEST_IMPACT = 1_000_000


def hash_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of all texts in order, and the number of terms before each text (and in all)."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    starts, ends, before = find_words(data, offsets, BETWEEN_TERMS)
    parts = [np.zeros(0, np.uint64)]
    for i in range(0, len(starts), HASHED_TERMS):  # bounds the memory for very long texts
        a, b = starts[i : i + HASHED_TERMS], ends[i : i + HASHED_TERMS]
        parts.append(hash_words(data[a[0] : b[-1]], a - a[0], b - a[0]))
    return np.concatenate(parts), before


def count_terms(hashes: np.ndarray, before: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, term and count for every vocabulary term in every text, in this order."""
    if not len(vocabulary):
        return (np.zeros(0, np.int64),) * 3
    term = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    known = vocabulary[term] == hashes
    text = np.repeat(np.arange(len(before) - 1), np.diff(before))
    pairs, counts = np.unique(text[known] * len(vocabulary) + term[known], return_counts=True)
    return pairs // len(vocabulary), pairs % len(vocabulary), counts


class Tile(NamedTuple):
    """Weights of some queries for some terms."""

    terms: np.ndarray  # ascending places in the vocabulary
    weights: np.ndarray  # one row for each term, one column for each query


class Queries(NamedTuple):
    """Queries that are searched together."""

    ids: list
    vocabulary: np.ndarray  # ascending hashes of their terms
    query: np.ndarray  # the next three: one entry for each query and term in it
    term: np.ndarray
    count: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple]) -> Queries:
        hashes, before = hash_terms(pa.array([text for _, text in rows], pa.string()))
        vocabulary = np.unique(hashes)
        return cls([key for key, _ in rows], vocabulary, *count_terms(hashes, before, vocabulary))

    def tiles(self, weights: np.ndarray) -> Iterator[tuple[int, list[Tile]]]:
        """For each range of queries its first one and the tiles that add up to its scores."""
        for first in range(0, len(self.ids), QUERY_COLUMNS):
            here = (self.query >= first) & (self.query < first + QUERY_COLUMNS)
            terms, place = np.unique(self.term[here], return_inverse=True)
            matrix = np.zeros((len(terms), min(QUERY_COLUMNS, len(self.ids) - first)))
            matrix[place, self.query[here] - first] = weights[self.term[here]] * self.count[here]
            tiles, start, most = [], 0, matrix.max(axis=1, initial=0.0) * HIGHEST_IMPACT
            while start < len(terms):
                fits = int(np.searchsorted(np.cumsum(most[start:]), EXACT))
                end = start + min(VOCABULARY_ROWS, max(1, fits))
                tiles.append(Tile(terms[start:end], matrix[start:end]))
                start = end
            yield first, tiles


def term_counts(docs: DataFrame, queries: Queries, key: str, text: str) -> DataFrame:
    """``key, size`` (number of terms), ``terms`` and ``counts`` (of the queries' vocabulary) for every document."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text", 1 << 20):
                hashes, before = hash_terms(part["text"])
                document, term, counts = count_terms(hashes, before, vocabulary.value)
                offsets = pa.array(np.searchsorted(document, np.arange(part.num_rows + 1)), pa.int32())
                lists = [pa.ListArray.from_arrays(offsets, pa.array(x, pa.int32())) for x in (term, counts)]
                yield pa.RecordBatch.from_arrays([part["key"], pa.array(np.diff(before)), *lists], ["key", "size", "terms", "counts"])

    source = docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text")).filter("key is not null")
    return source.mapInArrow(count, "key long, size long, terms array<int>, counts array<int>")


def document_frequencies(counted: DataFrame, terms: int) -> np.ndarray:
    """In how many documents each term occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(terms, np.int64)
        for batch in batches:
            found += np.bincount(batch["terms"].flatten().to_numpy(), minlength=terms)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["term", "n"])

    sums = counted.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(terms, np.int64)
    frequencies[sums["term"].to_numpy()] = sums["n"].to_numpy()
    return frequencies


def keep_best(best: np.ndarray, found: np.ndarray, k: int) -> np.ndarray:
    """The k best rows of each query, out of columns of query, document and score."""
    rows = np.concatenate([best, found], axis=1)
    rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
    first = np.searchsorted(rows[0], rows[0])
    return rows[:, np.arange(rows.shape[1]) - first < k]


def _best_of_tasks(counted: DataFrame, queries: Queries, weights: np.ndarray, documents: int, terms: int, k: int) -> DataFrame:
    """Each task's k best documents for every query, with scores above 0."""
    shared = counted.sparkSession.sparkContext.broadcast((queries, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, by_term = shared.value
        ranges = list(asked.tiles(by_term))
        best = np.zeros((3, 0), np.int64)
        least = np.ones(len(asked.ids), np.int64)  # what a document has to reach
        for batch in batches:
            for start in range(0, batch.num_rows, DOCUMENT_ROWS):
                part = batch.slice(start, DOCUMENT_ROWS)
                keys, sizes = part["key"].to_numpy(), part["size"].to_numpy()
                length = 100 - LENGTH_PERCENT + LENGTH_PERCENT * sizes * documents // terms
                row = np.repeat(np.arange(len(keys)), part["terms"].value_lengths().to_numpy())
                term, times = part["terms"].flatten().to_numpy(), part["counts"].flatten().to_numpy().astype(np.int64)
                impact = 1000 * HIGHEST_IMPACT * times // (1000 * times + SATURATION * length[row])
                for first, tiles in ranges:
                    scores = 0
                    for tile in tiles:
                        column = np.minimum(np.searchsorted(tile.terms, term), len(tile.terms) - 1)
                        here = tile.terms[column] == term
                        impacts = np.zeros((len(keys), len(tile.terms)))
                        impacts[row[here], column[here]] = impact[here]
                        scores = scores + (impacts @ tile.weights).astype(np.int64)
                    if not tiles:
                        continue
                    high = least[first : first + QUERY_COLUMNS]
                    if len(keys) > k:  # ties with the k-th score stay
                        high = np.maximum(high, np.partition(scores, -k, axis=0)[-k])
                    document, query = np.nonzero(scores >= high)
                    best = keep_best(best, np.stack([query + first, keys[document], scores[document, query]]), k)
                full = np.flatnonzero(np.bincount(best[0], minlength=len(least)) == k)
                least[full] = best[2, np.searchsorted(best[0], full, side="right") - 1]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best], ["query", "doc_id", "score"])

    return counted.filter("size > 0").mapInArrow(search, "query long, doc_id long, score long")


def _search(docs: DataFrame, queries: Queries, k: int, key: str, text: str) -> DataFrame:
    counted = staged(term_counts(docs, queries, key, text), "term-counts")
    documents, terms = counted.agg(F.count_if(F.col("size") > 0), F.coalesce(F.sum("size"), F.lit(0))).first()
    holding = document_frequencies(counted, len(queries.vocabulary))
    weights = np.floor(1000 * np.log((2 * documents + 2) / (2 * holding + 1)))
    found = _best_of_tasks(counted, queries, weights, documents, max(terms, 1), k)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    ids = docs.sparkSession.createDataFrame(list(enumerate(queries.ids)), "query long, item_id long")
    return ranked.join(ids, "query").select("item_id", "rank", "doc_id", "score")


def ranked_documents(
    docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text",
    item_key: str = "item_id", item_text: str = "text",
) -> DataFrame:
    """Return ``item_id, rank, doc_id, score``: the ``k`` best documents for each item's text.

    Only documents with a score above 0 are ranked, equal scores by ascending
    key. Upper and lower case ASCII letters are the same; terms are told apart by 64-bit hashes. A
    null or empty text has no terms: as a document it isn't counted, as an item it gets no rows.
    Rows with a null key are left out. Documents that repeat a key are ranked apart;
    items that repeat both key and text count once.

    Items are searched in blocks of bounded size, each in one pass over the documents.
    """
    asked = items.select(F.col(item_key).cast("long"), F.col(item_text)).dropna().distinct()
    results, block, size = [], [], 0
    for row in asked.toLocalIterator():
        if block and size + len(row[1]) > QUERY_CHARS:
            results.append(_search(docs, Queries.of(block), k, key, text))
            block, size = [], 0
        block.append(tuple(row))
        size += len(row[1])
    results.append(_search(docs, Queries.of(block), k, key, text))
    return reduce(DataFrame.unionByName, results)
