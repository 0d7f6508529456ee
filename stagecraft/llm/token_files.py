"""Write documents as one long array of token ids, and read them back.

The corpus is stored in ascending order of the document key, cut into blocks of
whole documents. A block holds the concatenated ids and the documents'
boundaries as an Elias-Fano code: each boundary's low bits are stored as they
are and its high bits as a unary code, about ``2 + log2(ids per document)``
bits for each document instead of 64.

Blocks are rows of a Parquet folder, so Spark commits whole files, retries and
duplicate attempts of a task leave nothing behind, and any store works that
Spark can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .tokens import ID_BYTES, map_encoded

BLOCK_IDS = 2_000_000
#: Set bits between two stored positions of the unary code.
SELECT_STEP = 64


class Boundaries(NamedTuple):
    """An ascending list of integers as an Elias-Fano code."""

    count: int
    low_width: int
    low: bytes
    high: bytes

    @classmethod
    def encode(cls, values: np.ndarray) -> Boundaries:
        values = np.asarray(values, dtype=np.int64)
        count = len(values)
        width = max(0, (int(values[-1]) // count).bit_length() - 1) if count else 0
        low_bits = (values[:, None] >> np.arange(width)) & 1
        unary = np.zeros((int(values[-1]) >> width) + count if count else 0, dtype=np.uint8)
        unary[(values >> width) + np.arange(count)] = 1
        packed = (np.packbits(bits.astype(np.uint8).ravel(), bitorder="little").tobytes() for bits in (low_bits, unary))
        return cls(count, width, *packed)

    def select_index(self) -> np.ndarray:
        """For every ``SELECT_STEP``-th set bit of the unary code, the byte it lies in
        and the set bits before that byte."""
        ones = np.cumsum(np.bitwise_count(np.frombuffer(self.high, np.uint8)), dtype=np.int64)
        at = np.searchsorted(ones, np.arange(0, self.count, SELECT_STEP), side="right")
        return np.stack([at, np.where(at > 0, ones[at - 1], 0)])

    def select(self, index: int, steps: np.ndarray | None = None) -> int:
        """The value at ``index``; pass ``steps`` (:meth:`select_index`) for many calls."""
        steps = self.select_index() if steps is None else steps
        byte, before = (int(x) for x in steps[:, index // SELECT_STEP])
        while before + self.high[byte].bit_count() <= index:
            before += self.high[byte].bit_count()
            byte += 1
        rest = self.high[byte]
        for _ in range(index - before):
            rest &= rest - 1
        unary_at = byte * 8 + (rest & -rest).bit_length() - 1
        first = index * self.low_width
        window = int.from_bytes(self.low[first // 8 : (first + self.low_width + 7) // 8], "little")
        low = window >> first % 8 & ((1 << self.low_width) - 1)
        return (unary_at - index) << self.low_width | low


def _block(keys: list[pa.Array], ids: list[bytes]) -> dict:
    ends = Boundaries.encode(np.cumsum([len(x) // ID_BYTES for x in ids]))
    joined = b"".join(ids)
    values = np.frombuffer(joined, "<u4")
    narrow = not len(values) or values.max() < 1 << 16
    return {
        "keys": keys, "id_bytes": 2 if narrow else ID_BYTES,
        "ids": values.astype("<u2").tobytes() if narrow else joined,
        "n_ids": len(values), "low_width": ends.low_width, "low": ends.low, "high": ends.high,
    }


BLOCK_FIELDS = "id_bytes int, ids binary, n_ids long, low_width int, low binary, high binary"


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> None:
    """Tokenise ``docs`` and write them to the new folder ``path``.

    Documents are stored in ascending order of ``key`` (nulls first; the order
    of rows with equal keys is arbitrary), each closed by ``end_id``, so a null
    or empty text has one id. An empty table gives a folder without blocks.
    Ids take two bytes in blocks where all are below 65,536, else four.
    """
    ordered = docs.select(key, text).repartitionByRange(F.col(key), F.xxhash64(text)).sortWithinPartitions(key)
    key_type = docs.schema[key].dataType.simpleString()
    schema = f"keys array<{key_type}>, {BLOCK_FIELDS}"

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, ids, held = [], [], 0
        for batch in batches:
            for name, row in zip(batch[0].to_pylist(), batch[1].to_pylist(), strict=True):
                if held and held + len(row) > BLOCK_IDS * ID_BYTES:
                    yield pa.RecordBatch.from_pylist([_block(keys, ids)], arrow_schema)
                    keys, ids, held = [], [], 0
                keys.append(name)
                ids.append(row)
                held += len(row)
        if ids:
            yield pa.RecordBatch.from_pylist([_block(keys, ids)], arrow_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    arrow_schema = to_arrow_schema(docs.sparkSession.createDataFrame([], schema).schema)
    stored = map_encoded(ordered, tokenizer_path, key, text, end_id, blocks, schema)
    place = stored.select(F.spark_partition_id().alias("shard"), F.monotonically_increasing_id().alias("block"), "*")
    place.write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Read documents back: ``key``, ``start`` (ids of all documents before it)
    and ``ids`` (little-endian unsigned 32-bit integers)."""
    stored = spark.read.parquet(path)
    sizes = stored.groupBy("shard").agg(F.sum("n_ids").alias("shard_ids"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a shard
    shards = sizes.select("shard", F.coalesce(F.sum("shard_ids").over(earlier), F.lit(0)).alias("before"))
    in_shard = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        stored.select("shard", "block", "n_ids")
        .withColumn("within", F.coalesce(F.sum("n_ids").over(in_shard), F.lit(0)))
        .join(shards, "shard")
        .select("block", (F.col("before") + F.col("within")).alias("first"))
    )
    key_type = stored.schema["keys"].dataType.elementType.simpleString()

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block = {name: batch[name][row].as_py() for name in batch.schema.names if name != "keys"}
                keys = batch["keys"][row].values
                boundaries = Boundaries(len(keys), block["low_width"], block["low"], block["high"])
                steps = boundaries.select_index()
                ends = np.array([boundaries.select(at, steps) for at in range(len(keys))])
                starts = np.concatenate([[0], ends[:-1]])
                ids = np.frombuffer(block["ids"], f"<u{block['id_bytes']}").astype("<u4").tobytes()
                texts = [ids[a * ID_BYTES : b * ID_BYTES] for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [keys, pa.array(starts + block["first"]), pa.array(texts, pa.binary())], ["key", "start", "ids"]
                )

    # Two numbers a block go to the blocks, which are large and stay where they are.
    located = stored.drop("shard", "n_ids").join(F.broadcast(starts), "block")
    return located.mapInArrow(documents, f"key {key_type}, start long, ids binary").withColumnRenamed("key", key)
