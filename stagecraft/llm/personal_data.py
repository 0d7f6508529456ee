"""Find personal data in texts by weak supervision, in DataFrame operations only.

Strict patterns find the plain cases; those are always reported. A wide pattern
finds further candidates, such as numbers that stand side by side or addresses
that are spelled out. Four labelers vote on every candidate or abstain: its form
(check digits, ranges), a gazetteer (known domains, codes and issuers), the words
before it, and its edges. Expectation-maximisation estimates from the votes alone
how far each labeler can be trusted for each kind of data. The resulting
probabilities then train a classifier over the features of a span, and that
decides which candidates are reported too.

Positions count characters (code points) and ends are exclusive.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import staged

KINDS = ["email", "ip", "card", "phone"]
EMAIL, IP, CARD, PHONE = range(4)
NAME, HOST = r"A-Za-z0-9._%+-", r"A-Za-z0-9-"
#: Strict patterns. Possessive repeats and a fixed first place keep very long runs of characters linear.
STRICT = [
    rf"(?:\G|(?<![{NAME}]))[{NAME}]++@[{HOST}]++(?:\.[{HOST}]++)++",
    r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    r"[0-9](?:[ -]?+[0-9])++",
    r"\+[0-9][ ().0-9-]+[0-9]",
]
#: Further ways to write the same data: spelled-out addresses, single numbers out of a row of numbers.
WIDE = "|".join([
    rf"(?<![{NAME}])[{NAME}]++(?:@| ?[\[(](?i:at)[\])] ?)[{HOST}]++(?:(?:\.| ?[\[(](?i:dot)[\])] ?)[{HOST}]++)++",
    r"(?:\+[0-9]{1,3}[ .-]?)?\([0-9]{2,4}\)[ .-]?[0-9]{3,4}[ .-][0-9]{4}(?![0-9])",
    r"\+[0-9]{1,3}(?:[ .-][0-9]{2,4}){2,4}(?![0-9])",
    r"(?<![0-9.-])[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}(?![0-9.-])",
    r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9]|\.[0-9])",
    r"(?<![0-9])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?![0-9])",
    r"(?<![0-9])[0-9]{13,19}(?![0-9])",
])
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
#: Top-level domains, calling codes and card issuers that make a candidate likelier.
KNOWN = [
    r"\W(?i:com|org|net|edu|gov|int|info|io|de|fr|es|it|uk|nl|eu)\W?$",
    r"^(?!0|127\.|255\.)",
    "^(?:4|5[1-5]|2[2-7]|3[47]|6011|62|65)",
    r"^(?:\+(?:1|7|2[07]|3[0-469]|4[0-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])|\(?[2-9])",
]
#: Words shortly before a span that speak for each kind, and those that speak against all.
CUES = ["mail|contact|write to", r"\bip\b|server|host|address", "card|visa|credit|karte|tarjeta|carte", "phone|call|tel|mobile|fax|whatsapp"]
AGAINST = r"(?i)\b(?:version|release|section|isbn|issn|order|invoice|serial|build|part)\b\W*(?:no\W*|number\W*|id\W*)?$"
CONTEXT_CHARS = 30

LABELERS = ["form", "gazetteer", "context", "edges"]
FEATURES = ["form", "style", "before", "after"]
#: Share of right votes, among personal data and among all else, where estimates start, and
#: how many votes they weigh. A failed check digit or range is nearly always right.
FIRST_RATES = {"form": (0.99, 0.9), "gazetteer": (0.7, 0.6), "context": (0.8, 0.8), "edges": (0.9, 0.6)}
PRIOR_VOTES, ROUNDS, REPORT_FROM = 20.0, 25, 0.8
SUMMED_AT_ONCE = 1000


def running_sums(numbers: Column) -> Column:
    """0 and the sums of the first 1, 2, ... numbers; in blocks, as every step copies its array."""
    def add(sums: Column, number: Column) -> Column:
        return F.concat(sums, F.array(F.element_at(sums, -1) + number))

    def add_block(sums: Column, at: Column) -> Column:
        block = F.aggregate(F.slice(numbers, at, SUMMED_AT_ONCE), F.array(F.element_at(sums, -1)), add)
        return F.concat(sums, F.slice(block, 2, SUMMED_AT_ONCE))

    starts = F.filter(F.sequence(F.lit(1), F.size(numbers) + 1, F.lit(SUMMED_AT_ONCE)), lambda at: at <= F.size(numbers))
    return F.aggregate(starts, F.array(F.lit(0)), add_block)


def _matches(text: Column, pattern: str, name: str) -> list[Column]:
    """The matches of a pattern, and how far each reaches beyond the one before."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern), F.length)
    steps = F.zip_with(between, F.transform(values, F.length), lambda gap, length: gap + length)
    return [values.alias(f"{name}_values"), F.filter(steps, F.isnotnull).alias(f"{name}_steps")]


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def has_check_digit(digits: Column) -> Column:
    """Whether the last digit fits the others (Luhn)."""
    def share(at: Column) -> Column:
        doubled = F.substring(digits, -at, F.lit(1)).cast("int") * (2 - at % 2)
        return doubled - F.when(doubled > 9, 9).otherwise(0)

    total = F.aggregate(F.transform(F.sequence(F.lit(1), F.length(digits)), share), F.lit(0), lambda a, b: a + b)
    return total % 10 == 0


def is_valid(kind: int, value: Column) -> Column:
    """The conditions on strict matches of each kind."""
    size = F.length(digits_of(value))
    return {
        EMAIL: F.lit(True),
        IP: value.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"),
        CARD: F.when(size.between(16, 19), has_check_digit(digits_of(value))).otherwise(False),
        PHONE: size.between(8, 15),
    }[kind]


def _kind(value: Column) -> Column:
    """The kind of a match of the wide pattern."""
    phone = value.rlike(r"^[+(]|^[0-9]{3}[.-][0-9]{3}[.-][0-9]{4}$")
    return F.when(value.rlike("[A-Za-z@]"), EMAIL).when(phone, PHONE).when(value.contains("."), IP).otherwise(CARD)


def _by_kind(kind: Column, choices: list[Column]) -> Column:
    return reduce(lambda whens, k: whens.when(kind == k, choices[k]), range(1, 4), F.when(kind == 0, choices[0]))


def _edge(character: Column) -> Column:
    """What stands beside a span: nothing or white space, part of a word, or a sign."""
    return F.when(character.rlike(r"^[\p{L}\p{N}_@/=]$"), "word").when(character.rlike(r"^\S$"), "sign").otherwise("free")


def _candidate(found: Column) -> Column:
    """Votes and features of a candidate, given its value, end and surroundings."""
    value, before = found["wide_values"], found["wide_before"]
    kind = _kind(value)
    left, right = _edge(F.substring(before, -1, 1)), _edge(found["wide_after"])
    cue = _by_kind(kind, [before.rlike(f"(?i){words}") for words in CUES])
    form = [F.when(value.contains("@"), True), *(is_valid(k, value) for k in (IP, CARD, PHONE))]
    return F.struct(
        kind.alias("kind"), (found["wide_ends"] - F.length(value)).alias("start"), found["wide_ends"].alias("end"),
        _by_kind(kind, form).cast("int").alias("form"),
        F.when(_by_kind(kind, [value.rlike(known) for known in KNOWN]), 1).alias("gazetteer"),
        F.when(before.rlike(AGAINST), 0).when(cue, 1).alias("context"),
        F.when((left == "word") | (right == "word"), 0).otherwise(1).alias("edges"),
        F.when(value.rlike(r"(?i)[\[(](?:at|dot)[\])]"), "spelled").when(value.rlike("[ ()-]"), "grouped").otherwise("plain").alias("style"),
        left.alias("before"), right.alias("after"),
    )


def _spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key, strict`` (arrays of spans by kind) and ``candidates`` of every text."""
    value = F.coalesce(F.col(text), F.lit(""))
    numbers, names = F.when(value.rlike("[0-9]"), value).otherwise(""), F.when(value.contains("@"), value).otherwise("")
    some = F.when(value.rlike(r"[0-9@]|[\[(](?i:at)[\])]"), value).otherwise("")
    between = F.split(some, WIDE)
    parts = [part for k, name in enumerate(KINDS) for part in _matches(names if k == EMAIL else numbers, STRICT[k], name)]
    parts += [
        *_matches(some, WIDE, "wide"),
        F.transform(between, lambda gap: F.substring(gap, -CONTEXT_CHARS, CONTEXT_CHARS)).alias("wide_before"),
        F.slice(F.transform(between, lambda gap: F.substring(gap, 1, 1)), 2, 1 << 30).alias("wide_after"),
    ]
    # The output of a generator is computed once, however often lambda functions refer to it.
    matched = docs.select(F.col(key).alias("key"), F.inline(F.array(F.struct(*parts))))

    def strict(kind: int, name: str) -> Column:
        ends = F.slice(running_sums(F.col(f"{name}_steps")), 2, 1 << 30)
        spans = F.zip_with(f"{name}_values", ends, lambda v, end: F.struct(
            F.lit(kind).alias("kind"), (end - F.length(v)).alias("start"), end.alias("end"), is_valid(kind, v).alias("valid")))
        return F.transform(F.filter(spans, lambda s: s["valid"]), lambda s: F.struct(s["kind"], s["start"], s["end"]))

    placed = matched.select(
        "key", F.array(*(strict(k, name) for k, name in enumerate(KINDS))).alias("strict"),
        "wide_values", "wide_before", "wide_after", F.slice(running_sums(F.col("wide_steps")), 2, 1 << 30).alias("wide_ends"),
    )
    zipped = F.filter(F.arrays_zip("wide_values", "wide_before", "wide_after", "wide_ends"), lambda x: x["wide_values"].isNotNull())
    return placed.select("key", "strict", F.transform(zipped, _candidate).alias("candidates"))


class SpanModel(NamedTuple):
    """Log-odds of "personal": one start for each kind, one entry for each kind, feature and value."""

    start: dict[int, float]
    entries: dict[tuple[int, str, str], float]

    def accepts(self, span: Column) -> Column:
        def entry(feature: str) -> Column:
            known = {f"{k}:{value}": odds for (k, name, value), odds in self.entries.items() if name == feature}
            table = F.create_map(*(F.lit(x) for pair in known.items() for x in pair))
            name = F.concat_ws(":", span["kind"].cast("string"), F.coalesce(span[feature].cast("string"), F.lit("none")))
            return F.coalesce(F.try_element_at(table, name), F.lit(0.0))

        start = _by_kind(span["kind"], [F.lit(self.start.get(k, 0.0)) for k in range(4)])
        odds = reduce(Column.__add__, map(entry, FEATURES), start)
        return odds >= math.log(REPORT_FROM / (1 - REPORT_FROM))


def estimate_personal(patterns: list[dict]) -> list[float]:
    """Probability of "personal" for combinations of votes of one kind, each met ``n`` times.

    Votes count as independent of each other, given what the span is.
    """
    rates, share, odds = dict(FIRST_RATES), 0.5, []
    for _ in range(ROUNDS):
        odds = []
        for pattern in patterns:
            total = math.log(share / (1 - share))
            for labeler, (right, right_no) in rates.items():
                if pattern[labeler] is not None:
                    total += math.log(right / (1 - right_no)) if pattern[labeler] else math.log((1 - right) / right_no)
            odds.append(1 / (1 + math.exp(-total)))
        personal = [p["n"] * odd for p, odd in zip(patterns, odds, strict=True)]
        other = [p["n"] - n for p, n in zip(patterns, personal, strict=True)]
        for labeler, first in FIRST_RATES.items():
            new = []
            for weights, vote, before in zip((personal, other), (1, 0), first, strict=True):
                voted = sum(w for w, p in zip(weights, patterns, strict=True) if p[labeler] is not None)
                rightly = sum(w for w, p in zip(weights, patterns, strict=True) if p[labeler] == vote)
                new.append((rightly + PRIOR_VOTES * before) / (voted + PRIOR_VOTES))
            rates[labeler] = tuple(new)
        share = (sum(personal) + PRIOR_VOTES / 2) / (sum(personal) + sum(other) + PRIOR_VOTES)
    return odds


def train_classifier(patterns: list[dict]) -> SpanModel:
    """Fit the span classifier on the labelers' votes: ``patterns`` has each combination of
    kind, votes and features once, with its number ``n``."""
    start, entries = {}, {}
    for kind in range(4):
        mine = [p for p in patterns if p["kind"] == kind]
        weights = defaultdict(lambda: [1.0, 1.0])  # so that a value met once or twice decides little
        for pattern, odds in zip(mine, estimate_personal(mine), strict=True):
            for name in [None, *FEATURES]:
                value = "" if name is None else "none" if pattern[name] is None else str(pattern[name])
                weights[name, value][0] += pattern["n"] * odds
                weights[name, value][1] += pattern["n"] * (1 - odds)
        if mine:
            yes, no = weights.pop((None, ""))
            start[kind] = math.log(yes / no)
            entries |= {(kind, name, value): math.log(a / b * no / yes) for (name, value), (a, b) in weights.items()}
    return SpanModel(start, entries)


def find_personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Return ``key``, ``base`` and ``added`` of every row: arrays of ``kind, start, end``.

    Kinds are places in ``KINDS``. ``base`` holds the strict patterns' spans by
    kind and start, ``added`` those that the trained classifier adds; they never
    overlap ``base``. Null and empty texts have none. Rows that repeat a key are
    separate texts; other columns are ignored.
    """
    found = staged(_spans(docs, key, text), "spans")
    columns = list(dict.fromkeys(["kind", *LABELERS, *FEATURES]))
    counts = found.select(F.inline("candidates")).groupBy(*columns).agg(F.count("*").alias("n"))
    # At most as many rows as there are combinations of votes and features.
    model = train_classifier([row.asDict() for row in counts.orderBy(*columns).collect()])
    plain = found.select("key", F.flatten("strict").alias("base"), "candidates")
    accepted = F.transform(F.filter("candidates", model.accepts), lambda s: F.struct(s["kind"], s["start"], s["end"]))
    chosen = plain.select(F.col("key").alias(key), F.inline(F.array(F.struct("base", F.array_except(accepted, "base").alias("added")))))
    apart = F.filter("added", lambda s: ~F.exists("base", lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return chosen.select(key, "base", apart.alias("added"))


def joined_spans(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` by kind and start, joined with commas."""
    names = F.array(*map(F.lit, KINDS))
    ordered = F.array_sort(spans)
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")
