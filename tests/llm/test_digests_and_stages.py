"""Digests of formatted conversations, and single stages of the corpus pipeline."""

import hashlib

import corpus_pipeline
from stagecraft.llm.chat import conversation_digests


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_digests_of_conversations_equal_brute_force(spark):
    # Made-up turns; some texts look like the markup itself.
    turns = [
        (1, 1, "assistant", "</turn> \\l é"), (1, 0, "user", "<turn assistant>"), (1, 2, "user", None),
        (1, 3, "assistant", "漢\n"), (2, 0, None, "alone"), (3, 0, "assistant", ""),
    ]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in conversation_digests(table).collect()}
    assert found.keys() == {1, 2, 3}
    for conversation, row in found.items():
        own = [(role or "", text or "") for c, _, role, text in sorted(turns, key=lambda t: t[:2]) if c == conversation]
        learnt = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == _sha("".join(f"{role}\n{text}\n" for role, text in own))
        assert (row.loss_chars, row.loss_sha256) == (len(learnt), _sha(learnt))
    assert conversation_digests(table.limit(0)).count() == 0


def test_one_document_of_each_group_stays_unchanged(spark):
    text = "the harbour was quiet that night and every boat lay still under the pale light of the moon"
    rows = [(5, text, 1), (3, text, 2), (9, "a storm came from the sea and broke the old rope at the pier", 3), (7, "", 4), (8, None, 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == sorted(rows[1:])
