"""Language identification by cross-parsing.

A text is cut into the longest phrases that occur in running text of a language; the
better that language explains the text, the fewer phrases it takes. Each sample is
held as a suffix automaton, which finds the longest match while it reads. The language
with the fewest phrases wins. Case and the width of white space make no difference.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tokens import row_slices

#: A language is learnt from so many texts, and from a passage of so many characters of
#: each. A worker's memory grows with both: about 25 MB for each language.
SAMPLE_TEXTS, PASSAGE_CHARS = 80, 1_000
UNKNOWN = "und"
LETTER = regex.compile(r"\p{L}")


def running(text: str) -> str:
    return f" {' '.join(text.lower().split())} "


class SuffixAutomaton:
    """All substrings of a text."""

    def __init__(self, text: str):
        onward: list[dict] = [{}]
        link, length, last = [-1], [0], 0
        for char in text:
            state, at = len(onward), last
            onward.append({})
            link.append(0)
            length.append(length[last] + 1)
            while at >= 0 and char not in onward[at]:
                onward[at][char] = state
                at = link[at]
            if at >= 0:
                target = onward[at][char]
                if length[target] > length[at] + 1:
                    copy = len(onward)
                    onward.append(dict(onward[target]))
                    link.append(link[target])
                    length.append(length[at] + 1)
                    while at >= 0 and onward[at].get(char) == target:
                        onward[at][char] = copy
                        at = link[at]
                    link[target] = target = copy
                link[state] = target
            last = state
        for following in onward:  # each state holds the next ones themselves, which reads faster than their numbers
            for char, state in following.items():
                following[char] = onward[state]
        self.start = onward[0]

    def phrases(self, text: str) -> int:
        """How many longest matches the text is made of; an unknown character is one."""
        start = state = self.start
        count = 0
        for char in text:
            if char in state:
                state = state[char]
            else:
                count += state is not start
                state = start.get(char)
                if state is None:
                    count += 1
                    state = start
        return count + (state is not start)


@lru_cache(maxsize=1)
def automata(samples: tuple[str, ...]) -> list[SuffixAutomaton]:
    return [SuffixAutomaton(sample) for sample in samples]


def learn_languages(labelled: DataFrame, text: str = "text", language: str = "lang") -> dict[str, str]:
    """A sample of each language: passages of some of its texts, one on each line.

    Texts are chosen by their hash, at most ``SAMPLE_TEXTS`` different ones for a
    language; of a longer text, ``PASSAGE_CHARS`` characters from a place that the hash
    chooses are learnt. Rows without a text or language are not learnt from; an empty
    table gives no languages.
    """
    digest, spare = F.xxhash64(text), F.greatest(F.length(text) - PASSAGE_CHARS, F.lit(0))
    texts = labelled.filter(F.col(language).isNotNull() & (F.length(text) > 0)).select(
        F.col(language).alias("name"), digest.alias("hash"),
        F.substr(text, (F.pmod(digest, spare + 1) + 1).cast("int"), F.lit(PASSAGE_CHARS)).alias("passage"),
    )
    place = F.row_number().over(Window.partitionBy("name").orderBy("hash"))
    chosen = texts.select("name", "hash").distinct().withColumn("place", place).filter(F.col("place") <= SAMPLE_TEXTS)
    rows = texts.join(F.broadcast(chosen), ["name", "hash"]).groupBy("name", "place").agg(F.min("passage")).collect()
    passages: dict[str, list[str]] = {}
    for name, _, passage in sorted(rows):
        passages.setdefault(name, []).append(running(passage))
    return {name: "\n".join(found) for name, found in passages.items()}


def identify_languages(
    docs: DataFrame, samples: dict[str, str], key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return ``key``, ``lang_pred`` and ``score`` of every row.

    ``lang_pred`` is a name from ``samples``, the first in the alphabet among
    equals, or ``und`` where the text is null or has no letter. ``score`` is the
    share of phrases that the winner saves against the second, 0 to 1. Whole texts are
    parsed, however long; an empty table gives an empty one.
    """
    names = sorted(samples)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(samples[name] for name in names))
    key_type = docs.schema[key].dataType.simpleString()

    def verdict(languages: list[SuffixAutomaton], value: str | None) -> tuple[str, float]:
        if not names or not value or not LETTER.search(value):
            return UNKNOWN, 0.0
        text = running(value)
        (least, name), *others = sorted(zip((one.phrases(text) for one in languages), names, strict=True))
        return name, 1 - least / others[0][0] if others else 1.0

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages = automata(shared.value)
        for batch in batches:
            for part in row_slices(batch, "text"):
                found, scores = zip(*(verdict(languages, value) for value in part["text"].to_pylist()), strict=True)
                yield pa.RecordBatch.from_arrays(
                    [part["key"], pa.array(found, pa.string()), pa.array(scores, pa.float64())],
                    ["key", "lang_pred", "score"],
                )

    source = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return source.mapInArrow(identify, f"key {key_type}, lang_pred string, score double").withColumnRenamed("key", key)
