"""Measures of whole texts as native column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_WORDS = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SHARES = ["symbols", "capitals", "shouts", "digits", "dup_lines", "repeats", "distinct", "word_length", "short_words"]


def _removed(text: Column, pattern: str) -> Column:
    """How many characters the pattern matches."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _repeated_words(places: Column) -> Column:
    """Words covered by windows that start at these ascending places."""
    new_words = F.transform(
        places, lambda at, k: F.coalesce(F.least(F.get(places, k + 1) - at, F.lit(WINDOW_WORDS)), F.lit(WINDOW_WORDS))
    )
    return F.aggregate(new_words, F.lit(0), lambda total, n: total + n)


def with_measures(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add one struct column ``measures`` to every row.

    Words are runs of characters other than the ASCII white space; a null text
    has none. Counts (long): ``n_words``, ``word_chars`` (code points in
    words), ``n_symbols`` (markup characters), ``n_dup_lines`` (lines with a
    word that equal an earlier line) and ``n_repeat_words`` (words in windows
    of five words that occur twice or more in the text). Shares (double) relate
    these and further counts to the text's length and are 0 for texts without
    words. Windows are compared by 64-bit hashes. A column of that name is replaced.
    """
    kept = docs.drop("measures").columns
    value = F.coalesce(F.col(text), F.lit(""))
    lines = F.filter(F.split(value, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    split = docs.select(
        F.struct(*kept).alias("_row"),
        F.array_remove(F.split(value, r"[ \t-\r]+"), "").alias("_words"),
        lines.alias("_lines"),
        F.regexp_replace(value, r"[a-z\s]+|\p{Ll}+", "").alias("_rest"),
    )
    word, rest = F.col("_words"), F.col("_rest")  # most of a text is small letters
    window = F.transform(word, lambda w, i: F.xxhash64(w, *(F.get(word, i + k) for k in range(1, WINDOW_WORDS))))
    windows = F.slice(window, 1, F.greatest(F.size(word) - WINDOW_WORDS + 1, F.lit(0)))
    hashed = split.select("*", windows.alias("_windows"))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    ordered = hashed.select("*", F.when(repeats, by_hash).alias("_sorted"))
    same = F.col("_sorted")
    twice = F.filter(
        same,
        lambda e, k: F.coalesce(e["h"] == F.get(same, k + 1)["h"], F.lit(False))
        | F.coalesce((k > 0) & (e["h"] == F.get(same, F.greatest(k - 1, F.lit(0)))["h"]), F.lit(False)),
    )
    placed = ordered.select("*", F.sort_array(F.transform(twice, lambda e: e["i"])).alias("_places"))
    counted = placed.select(
        "*",
        _removed(rest, r"[#*$%&|<>]+").alias("_symbols"),
        _removed(rest, r"\p{Lu}+").alias("_capitals"),
        _removed(rest, r"[!?]+").alias("_shouts"),
        _removed(rest, r"[0-9]+").alias("_digits"),
        F.size("_words").alias("_n"),
        F.length(F.array_join("_words", "")).alias("_chars"),
        F.coalesce(_repeated_words(F.col("_places")), F.lit(0)).alias("_repeated"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("_dup"),
    )
    n, chars = F.greatest(F.col("_n"), F.lit(1)), F.greatest(F.col("_chars"), F.lit(1))
    counts = ["_n", "_chars", "_symbols", "_dup", "_repeated"]
    shares = [
        F.col("_symbols") / n,
        F.col("_capitals") / chars,
        F.col("_shouts") / n,
        F.col("_digits") / chars,
        F.col("_dup") / F.greatest(F.size("_lines"), F.lit(1)),
        F.col("_repeated") / n,
        F.size(F.array_distinct("_words")) / n,
        F.col("_chars") / n,
        F.size(F.filter("_words", lambda w: F.length(w) <= 3)) / n,
    ]
    measures = F.struct(
        *(F.col(c).cast("long").alias(name) for c, name in zip(counts, COUNTS, strict=True)),
        *(share.alias(name) for share, name in zip(shares, SHARES, strict=True)),
    )
    # As the output of a generator, measures are computed once: a filter on them would otherwise
    # be moved below these projections, with every expression written out in full.
    return counted.select("_row", F.explode(F.array(measures)).alias("measures")).select("_row.*", "measures")
