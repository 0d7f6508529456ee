"""Quality rules as weak supervision, in DataFrame operations only.

Each rule looks at one measure of a text and votes "bad" (0), "good" (1) or
abstains (null). How far a rule can be trusted is estimated without labels:
expectation-maximisation alternates between the probability that a text is
good, given its votes, and each rule's rate of right votes among good and among
bad texts. A text is kept if its probability of being good is high enough: one
vote of a strict rule can reject it, loose rules must agree.

Bad texts come in kinds that have little in common. Left alone, the estimates
would take the largest kind for "bad" and count the others as good, so each
rule states how many good texts it blames at most, and its estimate stays within
that bound.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .storage import staged

KEEP_FROM = 0.5
ROUNDS = 12
#: Where estimates start: the share of bad texts a rule finds, and of good texts among all.
#: Votes added to every estimate keep rates inside (0, 1).
FIRST_BAD, FIRST_SHARE = 0.4, 0.8
PRIOR_VOTES = 2.0
#: Share of good texts that a strict and a loose rule blame at most.
STRICT, LOOSE = 0.001, 0.05
FALSE_ALARMS = {
    "markup": STRICT, "capitals": STRICT, "shouting": STRICT, "repeated_lines": STRICT, "repeated_words": STRICT,
    "variety": LOOSE, "word_length": LOOSE, "short_words": LOOSE,
}


def rule_votes(measures: str = "measures") -> dict[str, Column]:
    """The rules by name: 0 is a vote for bad, 1 for good, null abstains."""
    m = F.col(measures)

    def vote(bad: Column, good: Column) -> Column:
        return F.when(m["n_words"] == 0, None).when(bad, 0).when(good, 1)

    return {
        "markup": vote(m["symbols"] > 0.1, m["symbols"] < 0.02),
        "capitals": vote(m["capitals"] > 0.3, m["capitals"] < 0.1),
        "shouting": vote(m["shouts"] > 0.2, m["shouts"] < 0.05),
        "repeated_lines": vote(m["dup_lines"] > 0.5, m["dup_lines"] < 0.1),
        "repeated_words": vote(m["repeats"] > 0.2, m["repeats"] < 0.1),
        "variety": vote((m["distinct"] < 0.1) | (m["n_words"] < 100) & (m["distinct"] < 0.5), m["distinct"] > 0.3),
        "word_length": vote(~m["word_length"].between(2, 12), m["word_length"].between(3, 9)),
        "short_words": vote(
            (m["n_words"] >= 50) & (m["short_words"] < 0.05), (m["n_words"] >= 50) & (m["short_words"] > 0.15)
        ),
    }


def _good_probability(rules: list[str], good: list[float], bad: list[float], share: float) -> Column:
    """Posterior from the votes, taken as independent within good and within bad texts."""
    def evidence(rule: str, g: float, b: float) -> Column:
        ratio = F.when(F.col(rule) == 1, F.log(F.lit(g / (1 - b)))).when(F.col(rule) == 0, F.log(F.lit((1 - g) / b)))
        return F.coalesce(ratio, F.lit(0.0))

    odds = reduce(Column.__add__, map(evidence, rules, good, bad), F.log(F.lit(share / (1 - share))))
    return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, alarms: dict[str, float]) -> Column:
    """Estimate the accuracies of the rules in the columns that ``alarms`` names,
    with their bounds on false alarms; returns the probability of "good" as an
    expression over the vote columns.

    The estimates need only the count of each combination of votes, at most
    three to the power of the number of rules.
    """
    rules, least = list(alarms), [1 - bound for bound in alarms.values()]
    patterns = staged(votes.groupBy(*rules).agg(F.count("*").alias("texts")), "vote-counts")
    good, bad, share = least, [FIRST_BAD] * len(rules), FIRST_SHARE
    for _ in range(ROUNDS):
        weighted = patterns.withColumn("p", _good_probability(rules, good, bad, share))
        is_good, is_bad = F.col("texts") * F.col("p"), F.col("texts") * (1 - F.col("p"))

        def rate(rule: str, weight: Column, right: int, before: float) -> Column:
            voted = F.sum(F.when(F.col(rule).isNotNull(), weight))
            rightly = F.sum(F.when(F.col(rule) == right, weight))
            prior = F.lit(PRIOR_VOTES)
            return (F.coalesce(rightly, F.lit(0.0)) + prior * before) / (F.coalesce(voted, F.lit(0.0)) + prior)

        row = weighted.agg(
            *(F.greatest(rate(r, is_good, 1, low), F.lit(low)) for r, low in zip(rules, least, strict=True)),
            *(rate(r, is_bad, 0, FIRST_BAD) for r in rules),
            (F.coalesce(F.sum(is_good), F.lit(0.0)) + PRIOR_VOTES * FIRST_SHARE)
            / (F.coalesce(F.sum("texts"), F.lit(0)) + PRIOR_VOTES),
        ).first()
        good, bad, share = list(row[: len(rules)]), list(row[len(rules) : -1]), row[-1]
    return _good_probability(rules, good, bad, share)


def judge(measured: DataFrame) -> DataFrame:
    """Add ``p_good``, ``base_failed`` and ``kept`` to rows that have ``measures``
    (:func:`~.measures.with_measures`).

    ``base_failed`` marks texts of fewer than 10 words (null and empty texts
    too) and those with over a fifth of their words in repeated windows; they
    are never kept. Columns of the input with a result's name are replaced. The
    input is written once, because both the estimates and the result need it.
    """
    rules = rule_votes()
    votes = [vote.cast("tinyint").alias(f"_vote_{name}") for name, vote in rules.items()]
    voted = staged(measured.drop("p_good", "base_failed", "kept").select("*", *votes), "votes")
    p_good = fit_rules(voted, {f"_vote_{name}": FALSE_ALARMS[name] for name in rules})
    m = F.col("measures")
    failed = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
    return (
        voted.withColumns({"p_good": p_good, "base_failed": failed})
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= KEEP_FROM))
        .drop(*(f"_vote_{name}" for name in rules))
    )
