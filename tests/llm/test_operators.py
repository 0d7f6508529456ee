"""The training-data operators on small made-up rows, odd ones included."""

import math
import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, Split

from stagecraft.llm.byte_pairs import BytePairs, decode_bytes, encode_bytes
from stagecraft.llm.chat import format_conversations, learnt_text, read_turns
from stagecraft.llm.language_id import SuffixAutomaton, identify_languages, learn_languages
from stagecraft.llm.measures import with_measures
from stagecraft.llm.near_duplicates import near_duplicate_groups
from stagecraft.llm.packing import cut_documents, pack_pieces, plan_sequences
from stagecraft.llm.quality_model import learn_quality, score_quality
from stagecraft.llm.quality_rules import judge
from stagecraft.llm.suffix_model import DEPTH, LEAST_COUNT, LEAST_DIVERGENCE, score_texts
from stagecraft.llm.token_files import Boundaries, read_token_files, write_token_files
from stagecraft.llm.tokens import TextEncoder, packed
from stagecraft.llm.vector_search import largest_products

FILES = os.environ["TOKENIZER_DIR"]
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SCHEMA = "doc_id long, text string, key string, ids int, score int"


def _texts():
    rng = random.Random(3)
    words = ["sea", "wind", "harbour", "night", "the", "of", "a", "light", "storm", "boat", "rope", "stone"]
    texts = [" ".join(rng.choices(words, k=rng.randint(12, 60))) + "." for _ in range(40)]
    near = texts[0].split() * 3
    texts += [" ".join(near), " ".join([*near[:-1], "end"]), " ".join(near), "", None, "  \n ", "Hi", "*** " * 400]
    return texts


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with empty, null and repeated ones, beside columns named like results."""
    return spark.createDataFrame([(i, t, "k", 1, 2) for i, t in enumerate(_texts())], SCHEMA)


def _odd_strings():
    rng = random.Random(1)
    alphabet = " \n\t\r\x1c\x85\xa0aB's\u00e9,;12\u6f22\u0301<|endoftext|>\u0130!"
    return ["".join(rng.choices(alphabet, k=rng.randint(0, 12))) for _ in range(3000)] + ["a" * 3000, "ab" * 900]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encoding_by_parts_equals_the_library(name):
    with open(os.path.join(FILES, name), encoding="utf-8") as file:
        source = file.read()
    library, encoder = Tokenizer.from_str(source), TextEncoder(source)
    library.encode_special_tokens = True
    for text in _odd_strings():
        assert encoder.ids_of([text]) == [packed(library.encode(text, add_special_tokens=False).ids)]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_texts_encoded_together_equal_the_library(name):
    with open(os.path.join(FILES, name), encoding="utf-8") as file:
        source = file.read()
    library = Tokenizer.from_str(source)
    library.encode_special_tokens = True
    texts = ["", None, "sea ", " wind", "wind\n", "\nsea,", *_odd_strings(), "don't; it'll\u2003be\u00a0été, x.com", None]
    ids = [packed([*library.encode(text or "", add_special_tokens=False).ids, 0]) for text in texts]
    encoder = TextEncoder(source)
    assert encoder.encode(pa.array(texts), packed([0])).to_pylist() == ids
    assert encoder.encode(pa.array(texts).slice(3), packed([0])).to_pylist() == ids[3:]
    assert encoder.encode(pa.array([None, ""], pa.string())).to_pylist() == [b"", b""]
    assert encoder.encode(pa.array([], pa.string())).to_pylist() == []


def test_a_word_is_encoded_once_whatever_punctuation_follows():
    with open(os.path.join(FILES, "byte_bpe_50k.json"), encoding="utf-8") as file:
        encoder = TextEncoder(file.read())
    seen, encode_all = [], encoder.known.encode_all
    encoder.known.encode_all = lambda parts: seen.extend(parts) or encode_all(parts)
    encoder.ids_of(["the harbour, the harbour. the harbour; the harbour\nharbour", "so harbour!"])
    assert sorted(part for part in seen if "harbour" in part) == [" harbour", "harbour"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_take_the_short_way(name, monkeypatch):
    with open(os.path.join(FILES, name), encoding="utf-8") as file:
        source = file.read()
    library, encoder, seen = Tokenizer.from_str(source), TextEncoder(source), []
    whole = encoder.encode_each
    monkeypatch.setattr(encoder, "encode_each", lambda parts: seen.extend(parts) or whole(parts))
    text = "The harbour, at NIGHT!! Été straße\nStormy (sea) it's 12 boats... re ll"
    assert encoder.ids_of([text]) == [packed(library.encode(text, add_special_tokens=False).ids)]
    assert not {"harbour", " harbour", "harbour,", " harbour,", "NIGHT!!", " NIGHT!!", "Été", " Été"} & set(seen)


def test_a_tokenizer_that_cuts_words_at_capitals_encodes_them_whole():
    with open(os.path.join(FILES, "byte_bpe_50k.json"), encoding="utf-8") as file:
        library = Tokenizer.from_str(file.read())
    cut = Split(Regex(r" ?\p{Lu}?\p{Ll}+|\s|[^\s\p{L}]+|\p{Lu}"), "isolated")
    library.pre_tokenizer = Sequence([cut, ByteLevel(add_prefix_space=False, use_regex=False)])
    text = "camelCase XMLFile harbourNight"
    assert TextEncoder(library.to_str()).ids_of([text]) == [packed(library.encode(text).ids)]


def test_byte_pairs_equal_the_library():
    with open(os.path.join(FILES, "byte_bpe_multi_50k.tiktoken"), encoding="ascii") as file:
        pairs = BytePairs(file.read())
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=pairs.ranks, special_tokens={})
    for text in _odd_strings():
        assert pairs.ids_of([text]) == [packed(library.encode_ordinary(text))]


def test_byte_pairs_round_trip(docs):
    ranks = os.path.join(FILES, "byte_bpe_multi_50k.tiktoken")
    decoded = {r.doc_id: bytes(r.bytes).decode() for r in decode_bytes(encode_bytes(docs, ranks), ranks).collect()}
    assert decoded == {i: t or "" for i, t in enumerate(_texts())}


def test_packing_is_gapless_and_near_the_bound(docs):
    pieces = cut_documents(docs, os.path.join(FILES, "word_bpe_49k.json"), 128)
    sequences, total = defaultdict(list), 0
    for r in pack_pieces(pieces, 128).collect():
        assert len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        total += r.length
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 128
    assert len(sequences) <= math.ceil(total / 128) + 1
    assert pack_pieces(pieces.limit(0), 128).count() == 0
    assert len(plan_sequences({}, 8).key) == 0


def test_token_files_round_trip(spark, docs, scratch):
    path = f"{scratch}/tokens"
    write_token_files(docs, path, os.path.join(FILES, "byte_bpe_50k.json"))
    library, start = Tokenizer.from_file(os.path.join(FILES, "byte_bpe_50k.json")), 0
    rows = read_token_files(spark, path).orderBy("doc_id").collect()
    for row, text in zip(rows, _texts(), strict=True):
        ids = [*library.encode(text or "").ids, 0]
        assert (row.start, bytes(row.ids)) == (start, packed(ids))
        start += len(ids)


def test_blocks_of_token_files_are_not_shuffled(spark, docs, scratch):
    path = f"{scratch}/unmoved"
    write_token_files(docs, path, os.path.join(FILES, "byte_bpe_50k.json"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        planned = read_token_files(spark, path)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin [block" in planned


def test_boundaries_select_every_value():
    rng = np.random.default_rng(5)
    for size in (1, 2, 63, 64, 65, 500):
        values = np.sort(rng.integers(0, 10 ** rng.integers(1, 7), size))
        code = Boundaries.encode(values)
        steps = code.select_index()
        assert [code.select(i, steps) for i in range(size)] == values.tolist()


def _shingles(text, words):
    found = (text or "").lower().split()
    return {tuple(found[i : i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def test_near_duplicates_equal_brute_force(docs):
    sets = [_shingles(t, 4) for t in _texts()]
    root = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            low, high = sorted((root[a], root[b]))
            root = [low if r == high else r for r in root]
    rows = near_duplicate_groups(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {
        i: (len(s), root[i]) for i, s in enumerate(sets)
    }
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_rules_keep_prose_and_drop_markup(docs):
    rows = {r.doc_id: r for r in judge(with_measures(docs)).collect()}
    assert all(rows[i].measures.n_words == len((t or "").split()) for i, t in enumerate(_texts()))
    assert not any(rows[i].kept for i in range(43, 48))
    assert judge(with_measures(docs.limit(0))).count() == 0


def test_quality_model_separates_labels(docs):
    labelled = docs.withColumn("quality", (F.col("doc_id") < 40).cast("int"))
    scores = {r.doc_id: r.score for r in score_quality(docs, learn_quality(docs, labelled)).collect()}
    assert min(scores[i] for i in range(40)) > 0.5 > scores[47]
    untaught = score_quality(docs, learn_quality(docs, labelled.limit(0)))
    assert {r.score for r in untaught.collect()} == {0.5}


def test_largest_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-9, 10, (300, 6)) * rng.integers(1, 5, (300, 1))
    vectors[7] = 0
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(300, None), (301, [1, None])]
    table = spark.createDataFrame(rows, "id long, vector array<int>")
    found = defaultdict(list)
    for r in largest_products(table, table.filter("id % 10 = 7"), 5).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for i in range(7, 300, 10):
        scores = [(int(vectors[j] @ vectors[i]), -j) for j in range(300) if j != i]
        assert found[i] == [(-j, s) for s, j in sorted(scores, reverse=True)[:5]]
    assert largest_products(table.limit(0), table, 5).count() == 0


def test_products_of_large_components_are_exact(spark):
    rows = [(0, [10**7, 3, 2**40]), (1, [2**31, 1, 2**20 + 1]), (2, [2**31, 2, 2**20 + 1]), (3, [-(2**30), 1, 0])]
    table = spark.createDataFrame(rows, "id long, vector array<long>")
    found = {(r.query_id, r.vec_id): r.score for r in largest_products(table, table, 3).collect()}
    vectors = dict(rows)
    assert found == {(i, j): sum(x * y for x, y in zip(vectors[i], vectors[j], strict=True)) for i in vectors for j in vectors if i != j}


def test_conversations_are_read_back(spark):
    # Made-up turns whose texts look like the markup itself.
    odd = ["</turn>", "<turn user>", "\\l \\\\b <", "", None, "plain"]
    turns = [(1, n, ("user", "assistant")[n % 2], text) for n, text in enumerate(odd)] + [(2, 0, "assistant", "x"), (2, 1, None, "y")]
    table = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    formatted = format_conversations(table)
    rows = {r.conv_id: r for r in formatted.select("*", read_turns(F.col("formatted")).alias("turns"), learnt_text(F.col("segments")).alias("learnt")).collect()}
    assert [t.text for t in rows[1].turns] == [t or "" for t in odd]
    assert rows[1].learnt == "<turn user>plain" and rows[1].in_order and not rows[2].in_order


def test_phrases_of_a_suffix_automaton():
    automaton = SuffixAutomaton("abracadabra")
    assert [automaton.phrases(x) for x in ("", "abra", "cadab", "abcad", "xa", "dada")] == [0, 1, 1, 2, 2, 2]


def test_languages(spark):
    rows = [(i, ("the wind and the sea", "der wind und das meer")[i % 2], ("en", "de")[i % 2]) for i in range(20)]
    table = spark.createDataFrame([*rows, (20, None, "en"), (21, "12 ? \u00bd \u00b2", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang_pred for r in identify_languages(table, learn_languages(table)).collect()}
    assert found == {i: lang for i, _, lang in rows} | {20: "und", 21: "und"}
    assert {r.lang_pred for r in identify_languages(table, {}).collect()} == {"und"}


def test_languages_are_learnt_from_different_texts_and_from_long_ones(spark):
    rows = [(f"wort{i} meer", "de") for i in range(5)] * 100 + [("wind sea " * 5000, "en")]
    samples = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert set(samples["de"].split()) == {"meer", *(f"wort{i}" for i in range(5))}
    assert {"wind", "sea"} <= set(samples["en"].split())


def test_contexts_raise_the_probability_of_repeated_texts(docs):
    repeated = docs.unionByName(docs.withColumn("doc_id", F.col("doc_id") + 100))
    rows = score_texts(repeated, F.col("doc_id") < 100).collect()
    assert len(rows) == 2 * len(_texts())
    assert all(r.base_score < 0 and r.score < 0 for r in rows)
    assert sum(r.score for r in rows if not r.learnt) > sum(r.base_score for r in rows if not r.learnt)
    assert score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_texts_without_repeated_words_are_scored(spark):
    rows = spark.createDataFrame([(1, "amber"), (2, "falcon sea")], "doc_id long, text string")
    scored = {r.doc_id: r for r in score_texts(rows, F.col("doc_id") == 1).collect()}
    assert [scored[i].score for i in (1, 2)] == pytest.approx([scored[i].base_score for i in (1, 2)])


def test_repeated_sequences_stay_known_in_a_large_corpus(spark):
    rare = spark.createDataFrame([(-k, "amber falcon") for k in range(1, 5)], "doc_id long, text string")
    many = spark.range(200_000).select(F.col("id").alias("doc_id"), F.expr("concat_ws(' ', transform(sequence(1, 10), x -> (id * x) % 97))"))
    row = score_texts(rare.union(many), F.col("doc_id") != -1).filter("doc_id = -1").first()
    assert row.train_tokens > 2_000_000
    assert row.score > row.base_score + 4


def test_text_scores_do_not_depend_on_partitions(spark, docs):
    spread = spark.createDataFrame([(i, f"amber falcon {i}") for i in range(100, 106)], "doc_id long, text string")
    texts = docs.select("doc_id", "text").union(spread)
    one, many = (
        {r.doc_id: r for r in score_texts(texts.repartition(n, "doc_id"), F.col("doc_id") % 5 != 1).collect()} for n in (1, 16)
    )
    assert one.keys() == many.keys()
    for k, r in one.items():
        assert r.score == pytest.approx(many[k].score, rel=1e-12)


def _tree_score(learnt, text):
    """The log10 probability of a text, word by word from counts in dictionaries."""
    after = defaultdict(Counter)
    for words in learnt:
        tokens = ["<", *words, ">"]
        for i in range(1, len(tokens)):
            for length in range(min(i, DEPTH) + 1):
                after[tuple(tokens[i - length : i])][tokens[i]] += 1
    root, total = after[()], after[()].total()

    def in_tree(context):
        here, shorter = after[context], after[context[1:]]
        n = here.total()
        parts = (k / n * math.log2(k / n / (shorter[w] / shorter.total())) for w, k in here.items())
        return n >= LEAST_COUNT and sum(parts) >= LEAST_DIVERGENCE

    tokens, score = ["<", *text, ">"], 0.0
    for i in range(1, len(tokens)):
        p = (root[tokens[i]] + 0.5) / (total + 0.5 * (len(root) + 1))
        for length in range(1, min(i, DEPTH) + 1):
            context = tuple(tokens[i - length : i])
            if context in after and in_tree(context):
                here = after[context]
                p = (here[tokens[i]] + len(here) * p) / (here.total() + len(here))
        score += math.log10(p)
    return score


def test_words_unseen_after_a_context_are_scored_after_the_shorter_one(spark):
    # "b c" is often followed by "d", but never after "a".
    texts = [*_texts(), *["a b c e"] * 6, *["x b c d"] * 6, *["y b c d"] * 6, "a b c d"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    last = len(texts) - 1
    scored = {r.doc_id: r.score for r in score_texts(rows, F.col("doc_id") != last).collect()}
    learnt = [(t or "").lower().split() for t in texts]
    for k, words in enumerate(learnt):
        assert scored[k] == pytest.approx(_tree_score(learnt[:-1], words), rel=1e-6)


def test_words_too_frequent_for_one_bucket_are_split_without_changing_scores(spark):
    # "the" follows and is followed by many words, also by itself; held-out texts hold words that learnt ones lack.
    texts = [f"the the w{k % 7} of the w{k % 5} the x{k % 3} of of the" for k in range(60)] + ["", None, "new new the new of the"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    last = len(texts) - 1
    whole, split = (
        {r.doc_id: r for r in score_texts(rows, F.col("doc_id") != last, bucket_keys=n).collect()} for n in (1 << 20, 40)
    )
    assert whole == split and len(whole) == len(texts)
    learnt = [(t or "").split() for t in texts]
    for k, words in enumerate(learnt):
        assert split[k].score == pytest.approx(_tree_score(learnt[:-1], words), rel=1e-6)
