"""Pack pieces of documents into training sequences of a fixed capacity.

Packing only depends on lengths, of which there are at most ``capacity``
different ones, so the plan is made from counts by length. Minimum bin slack
plans one sequence at a time: the longest piece left opens it, a subset-sum
dynamic programme over the lengths still available (a bitset) finds the
fullest combination for the rest, and that combination is removed, as often as
the counts allow. Spark then numbers the pieces of each length and looks up
their places.
"""

from __future__ import annotations

from collections import Counter
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import staged
from .tokens import ID_BYTES, encode_texts


def fullest_fill(room: int, counts: dict[int, int]) -> Counter:
    """The combination of available lengths that fills ``room`` best.

    ``counts`` has the longest lengths first; among equally full combinations
    long pieces are preferred, because short ones are easier to place later.
    """
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length, available in counts.items():
        if length > room:
            continue
        left, times = min(available, room // length), 1
        while left:
            take = min(times, left)
            steps.append((length, take, reach))
            reach |= reach << (length * take) & mask
            left, times = left - take, times * 2
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            chosen[length] += take
            total -= length * take
    return chosen


class Places(NamedTuple):
    """Where pieces go: pieces of one length, numbered from 0, fill these runs in order."""

    key: np.ndarray  # length << 40 | number of the run's first piece, ascending
    each: np.ndarray  # pieces of this length in one sequence
    sequence: np.ndarray  # first sequence of the run
    offset: np.ndarray  # offset of the first such piece in its sequence

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        run = np.searchsorted(self.key, (length << 40) + number, side="right") - 1
        in_run = number - (self.key[run] & ((1 << 40) - 1))
        sequence = self.sequence[run] + in_run // self.each[run]
        return sequence, self.offset[run] + in_run % self.each[run] * length


def plan_sequences(counts: dict[int, int], capacity: int) -> Places:
    """Plan sequences for so many pieces of each length."""
    left = {length: counts[length] for length in sorted(counts, reverse=True)}
    runs, numbered, sequence = [], Counter(), 0
    while left:
        longest = next(iter(left))
        rest = left | {longest: left[longest] - 1}
        chosen = Counter({longest: 1}) + fullest_fill(capacity - longest, rest)
        repeats = min(left[length] // n for length, n in chosen.items())
        offset = 0
        for length, n in chosen.items():
            runs.append(((length << 40) + numbered[length], n, sequence, offset))
            numbered[length] += n * repeats
            offset += n * length
            left[length] -= n * repeats
            if not left[length]:
                del left[length]
        sequence += repeats
    columns = np.array(sorted(runs), dtype=np.int64).reshape(-1, 4).T
    return Places(*columns)


def pack_pieces(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to every row of ``pieces``.

    Lengths must lie between 1 and ``capacity``; rows with a null or other
    length get null places. Columns with the two result names are replaced.
    An empty table stays empty. Which of equally long pieces goes where is
    arbitrary, as is the numbering of sequences.
    """
    pieces = pieces.drop("sequence_id", "offset", "_task", "_number", "_before")
    fits = F.col(length).between(1, capacity)
    kept = staged(pieces.withColumn("_task", F.spark_partition_id()), "pieces")
    by_task = kept.filter(fits).groupBy(length, "_task").agg(F.count("*").alias("_before"))
    counts = {row[0]: row[1] for row in by_task.groupBy(length).agg(F.sum("_before")).collect()}
    places = plan_sequences(counts, capacity)

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, number: pd.Series) -> pd.DataFrame:
        sequence, offset = places.find(size.to_numpy(np.int64), number.to_numpy(np.int64))
        return pd.DataFrame({"sequence_id": sequence, "offset": offset})

    earlier = Window.partitionBy(length).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.withColumn("_before", F.coalesce(F.sum("_before").over(earlier), F.lit(0)))
    # A stable order: a task that runs again must number its pieces as before.
    within = Window.partitionBy(length, "_task").orderBy(F.xxhash64(*pieces.columns))
    placed = (
        kept.filter(fits)
        .withColumn("_number", F.row_number().over(within) - 1)
        .join(before, [length, "_task"])
        .withColumn("_place", place(F.col(length), F.col("_number") + F.col("_before")))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )
    misfits = kept.filter(~F.coalesce(fits, F.lit(False))).select(
        *pieces.columns, F.lit(None).cast("long").alias("sequence_id"), F.lit(None).cast("long").alias("offset")
    )
    return placed.unionByName(misfits)


def cut_documents(
    docs: DataFrame, tokenizer_path: str, capacity: int, key: str = "doc_id", text: str = "text", end_id: int = 0
) -> DataFrame:
    """Tokenise documents and cut those longer than ``capacity``.

    Returns ``key, piece, start, length, ids``: pieces count from 0, ``start``
    is the number of the document's ids before the piece, ``ids`` are
    little-endian unsigned 32-bit integers. Each document ends with
    ``end_id``, so a null or empty text is one piece of length 1. Rows with
    equal keys are separate documents.
    """
    encoded = encode_texts(docs, tokenizer_path, key, text, end_id)
    size = capacity * ID_BYTES

    def piece(at: Column, number: Column) -> Column:
        ids = F.substring("ids", at + 1, F.lit(size))
        start, length = (at / ID_BYTES).cast("long"), (F.length(ids) / ID_BYTES).cast("long")
        return F.struct(number.alias("piece"), start.alias("start"), length.alias("length"), ids.alias("ids"))

    starts = F.sequence(F.lit(0), F.length("ids") - 1, F.lit(size))
    return encoded.select(key, F.inline(F.transform(starts, piece)))
