"""Ranked search against scores summed term by term."""

import math
import random
import re
from collections import Counter

from stagecraft.llm import lexical_search
from stagecraft.llm.lexical_search import ranked_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, terms int"
ITEMS = "item_id long, text string, rank int"


def _terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def _expected(docs, items, k):
    held = [(key, Counter(_terms(text))) for key, text in docs if _terms(text)]
    total = sum(c.total() for _, c in held)
    holding = Counter(term for _, c in held for term in c)
    for item, text in items:
        scores = []
        for key, counts in held:
            length = 25 + 75 * counts.total() * len(held) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(held) + 2) / (2 * holding[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 8 * length))
                for t in _terms(text)
            )
            if score:
                scores.append((-score, key))
        yield from ((item, rank, key, -score) for rank, (score, key) in enumerate(sorted(scores)[:k], 1))


def _rows():
    rng = random.Random(8)
    words = ["Sea", "sea", "Été", "été", "storm-7", "wind_", "42", "rope", "a", "漢字", "b"]
    docs = [(i, " ".join(rng.choices(words, k=rng.randint(0, 30)))) for i in range(700)]
    docs += [(1000 + i, "rope rope storm") for i in range(40)] + [(2000, None), (2001, " .,!\n"), (2002, "wind " * 30_000), (5, "rope")]
    items = [(i, " ".join(rng.choices(words, k=6))) for i in range(12)] + [(50, None), (51, "?"), (52, "rope rope"), (53, "unseen")]
    return docs, items


def _found(spark, docs, items, k=10):
    docs = spark.createDataFrame([(*row, "s", 1) for row in docs], DOCS).repartition(5)
    return [tuple(r) for r in ranked_documents(docs, spark.createDataFrame([(*row, 1) for row in items], ITEMS), k).collect()]


def test_ranks_equal_brute_force(spark):
    docs, items = _rows()
    assert sorted(_found(spark, docs, [*items, items[0]])) == sorted(_expected(docs, items, 10))


def test_small_tiles_and_blocks_change_nothing(spark, monkeypatch):
    # Set in this process; the sizes that tasks use travel with the functions' module, so only blocks shrink there.
    monkeypatch.setattr(lexical_search, "QUERY_CHARS", 60)
    docs, items = _rows()
    assert sorted(_found(spark, docs, items, 3)) == sorted(_expected(docs, items, 3))


def test_tiles_add_up_to_all_weights(monkeypatch):
    monkeypatch.setattr(lexical_search, "VOCABULARY_ROWS", 4)
    queries = lexical_search.Queries.of([(i, text or "") for i, text in _rows()[1]])
    (first, tiles), = queries.tiles(lexical_search.np.ones(len(queries.vocabulary)))
    assert first == 0 and len(tiles) > 1
    assert sum(tile.weights.sum() for tile in tiles) == queries.count.sum()


def test_empty_tables(spark):
    docs, items = _rows()
    assert _found(spark, [], items) == [] == _found(spark, docs, [])
