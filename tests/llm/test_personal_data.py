"""Personal data in made-up texts; none of the addresses and numbers belong to anyone."""

import re

import pytest
from pyspark.sql import functions as F

from stagecraft.llm.personal_data import KINDS, find_personal_data, has_check_digit, joined_spans, running_sums

STRICT = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CARDS = ["4465758382889437", "4785380592391139"]
TEXTS = [
    None, "", "nothing here", "café \U0001f600 write to a.b@mail.example.com, please", "a@b.c_d@e.f x@y @z.w a@.b q@r-s.t.u",
    "ip 10.0.0.1 and 256.1.1.1 or 1.2.3.4.5.6.7.8, 001.002.003.0255 v1.2.3", "call +1 (743) 555-3824 or +49 30 1234567 or +1 2",
    f"card {CARDS[0]} and 4465-7583-8288-9437, not 4465758382889438", "+1 (663) 555-6869 " + CARDS[0], "a" * 50_000 + "@", "1 " * 30_000,
    "1.2.3.4 " * 3000, "+" * 2000 + "12345678",
]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(x - 9 * (x > 9) for x in doubled) % 10 == 0


def _strict(text):
    for kind, pattern in STRICT.items():
        for match in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", match.group())
            if (
                kind == "email"
                or kind == "ip" and all(int(part) <= 255 for part in match.group().split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and luhn(digits)
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                yield f"{kind}:{match.start()}:{match.end()}"


def _found(spark, texts):
    docs = spark.createDataFrame([(i, t, "k", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, base int")
    rows = find_personal_data(docs).select("doc_id", *(joined_spans(F.col(c)).alias(c) for c in ("base", "added"))).collect()
    return {r.doc_id: (r.base, r.added) for r in rows}


def test_strict_spans_equal_the_plain_patterns(spark):
    found = _found(spark, TEXTS)
    assert {i: base for i, (base, _) in found.items()} == {i: ",".join(_strict(t)) for i, t in enumerate(TEXTS)}


def test_numbers_side_by_side_are_added_and_clean_texts_left_alone(spark):
    plain = [f"here {card} is written" for card in CARDS] * 20
    decoys = ["here 4465758382889438 is written", "version 7.0.1 of 2024-01-02", "the 1234567890123 and 300.2.3.4"] * 20
    found = _found(spark, [*plain, *decoys, f"both {CARDS[0]} {CARDS[1]} here"])
    assert found[100] == ("", "card:5:21,card:22:38")
    assert all(found[i] == ("", "") for i in range(40, 100))


def test_empty_table(spark):
    assert _found(spark, []) == {}


@pytest.mark.parametrize("size", [0, 1, 999, 1000, 1001, 2500])
def test_running_sums(spark, size):
    sums = spark.range(1).select(running_sums(F.transform(F.slice(F.sequence(F.lit(1), F.lit(3000)), 1, size), lambda x: x * 2))).first()[0]
    assert sums == [i * (i + 1) for i in range(size + 1)]


def test_check_digits(spark):
    numbers = [*CARDS, "4465758382889438", "79927398713", "0"]
    rows = spark.createDataFrame([(n,) for n in numbers], "n string").select("n", has_check_digit(F.col("n"))).collect()
    assert all(r[1] == luhn(r.n) for r in rows) and KINDS == list(STRICT)
