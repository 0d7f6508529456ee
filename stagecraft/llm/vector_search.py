"""Exact search for the largest inner products, in buckets of vectors of like length.

An inner product is the product of two lengths and a cosine. A bucket of vectors
of about the same length turns a query's score to beat into a cosine to beat.
Above 1, nothing in the bucket can reach it. Where it is high, the query's
largest coordinate allows only a narrow range for the same coordinate of a
match (coordinate pruning); where it is low, only vectors that are too short are
left out (length pruning). The products of what remains are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .storage import staged

BUCKET_ROWS, QUERY_ROWS = 4096, 512
#: From this cosine on, the range of one coordinate is narrow enough to pay off.
COORDINATE_FROM = 0.6
SLACK = 1e-9


def _blocks(vectors: DataFrame, rows: int, by_length: bool) -> DataFrame:
    """Rows of up to ``rows`` vectors each, longest vectors first."""
    order = [F.desc("length"), F.xxhash64("id")] if by_length else [F.xxhash64("id")]

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                matrix = part["vector"].flatten().to_numpy(zero_copy_only=False).astype("<i8")
                yield pa.RecordBatch.from_pydict({"ids": [part["id"].to_pylist()], "vectors": [matrix.tobytes()]})

    parts = -(-vectors.count() // rows) or 1  # full blocks: every query block meets every bucket
    spread = vectors.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    blocks = spread.select("id", "vector").mapInArrow(gather, "ids array<long>, vectors binary")
    return staged(blocks.select(F.monotonically_increasing_id().alias("number"), "*"), "vectors")


def _unpacked(block: dict, suffix: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.array(block[f"ids{suffix}"], dtype=np.int64)
    vectors = np.frombuffer(block[f"vectors{suffix}"], "<i8").reshape(len(ids), -1)
    return ids, vectors, np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


def search_bucket(
    query: np.ndarray, length: float, to_beat: float, vectors: np.ndarray, lengths: np.ndarray
) -> slice | np.ndarray:
    """Rows of a bucket, longest first, that may reach the score ``to_beat``."""
    if to_beat <= 0 or not length:
        return slice(None)
    least_length = to_beat / length * (1 - SLACK)
    long_enough = int(np.searchsorted(-lengths, -least_length, side="right"))
    if not long_enough or least_length / lengths[0] < COORDINATE_FROM:
        return slice(long_enough)
    # Unit vectors within an angle of the query differ by no more than it from the query's angle to an axis.
    axis = int(np.abs(query).argmax())
    angle, apart = np.arccos(query[axis] / length), np.arccos(min(1.0, least_length / lengths[0]))
    low, high = np.cos(min(np.pi, angle + apart)), np.cos(max(0.0, angle - apart))
    part = vectors[:long_enough, axis] / lengths[:long_enough]
    return np.flatnonzero((part >= low - SLACK) & (part <= high + SLACK))


def _matches(pairs: DataFrame, k: int) -> DataFrame:
    """The k best of each bucket for each query with a chance to be among its k best of all."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row].as_py() for name in batch.schema.names}
                ids, vectors, lengths = _unpacked(block, "")
                query_ids, queries, query_lengths = _unpacked(block, "_q")
                to_beat_of = dict(block["to_beat"] or [])
                # Sums below 2**53 are exact in floating point, which is faster; larger ones are summed as integers.
                if len(lengths) and lengths.max() * query_lengths.max(initial=0.0) < 1 << 52:
                    vectors, queries = vectors.astype(np.float64), queries.astype(np.float64)
                found = []
                for at, query in enumerate(queries):
                    to_beat = to_beat_of.get(int(query_ids[at]), -np.inf)
                    rows = search_bucket(query, query_lengths[at], to_beat, vectors, lengths)
                    near, scores = ids[rows], vectors[rows] @ query
                    others = near != query_ids[at]
                    near, scores = near[others], scores[others]
                    if len(scores) > k:  # ties with the k-th score stay
                        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                        near, scores = near[kept], scores[kept]
                    best = np.lexsort((near, -scores))[:k]
                    found.append((np.full(len(best), query_ids[at]), near[best], scores[best].astype(np.int64)))
                columns = [pa.array(np.concatenate(c)) for c in zip(*found, strict=True)]
                block_of = pa.array(np.full(len(columns[0]), block["number_q"]))
                yield pa.RecordBatch.from_arrays([block_of, *columns], ["number_q", "query_id", "vec_id", "score"])

    return pairs.mapInArrow(search, "number_q long, query_id long, vec_id long, score long")


def largest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Return ``query_id, rank, vec_id, score``: each query's ``k`` largest inner products.

    Both tables have ``id`` (long) and ``vector`` (array of whole numbers); ids
    name rows: a query is never matched with rows of its own id, and queries that
    repeat an id count once. Rows with
    a null id, vector or component take no part; shorter vectors count as
    filled up with zeros. Products have to fit 64 bits. Equal scores rank by smaller id. Queries meet the
    vectors in blocks, so neither side needs to fit into one task.
    """
    def usable(df: DataFrame) -> DataFrame:
        return df.select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<bigint>").alias("vector")).filter(
            "id is not null and vector is not null and not exists(vector, x -> x is null)"
        )

    vectors, queries = usable(vectors), usable(queries).dropDuplicates(["id"])
    width = vectors.select(F.size("vector").alias("n")).union(queries.select(F.size("vector"))).agg(F.max("n")).first()[0] or 0
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0), width)), 1, max(width, 1))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    buckets = _blocks(vectors.select("id", padded.alias("vector"), square.alias("length")), BUCKET_ROWS, by_length=True)
    wanted = _blocks(queries.select("id", padded.alias("vector")), QUERY_ROWS, by_length=False)
    wanted = wanted.toDF("number_q", "ids_q", "vectors_q")

    # Each query's k-th score among the longest vectors is what other buckets have to reach.
    first = buckets.orderBy("number").limit(1)
    bounds = "map<long,long>"
    seeds = _matches(wanted.crossJoin(first).withColumn("to_beat", F.lit(None).cast(bounds)), k)
    reached = seeds.groupBy("number_q", "query_id").agg(F.count("*").alias("n"), F.min("score").alias("score"))
    by_block = reached.filter(F.col("n") == k).groupBy("number_q").agg(
        F.map_from_entries(F.collect_list(F.struct("query_id", "score"))).alias("to_beat")
    )
    # A join of blocks: every query has to meet every bucket that its bound leaves open.
    found = _matches(wanted.join(by_block, "number_q", "left").crossJoin(buckets), k)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
