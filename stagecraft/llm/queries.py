"""Named jobs over a folder of training-data tables (``documents``, ``labels``,
``embeddings``, ``conversations``), each returning one table.

Tokenizer files are looked up in ``tokenizer_dir``, by default the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from .byte_pairs import decode_bytes, encode_bytes
from .language_id import identify_languages, learn_languages
from .lexical_search import ranked_documents
from .measures import COUNTS, with_measures
from .near_duplicates import near_duplicate_groups
from .packing import cut_documents, pack_pieces
from .personal_data import KINDS, find_personal_data, joined_spans
from .quality_model import learn_quality, score_quality
from .quality_rules import judge
from .storage import read_documents
from .token_files import read_token_files, write_token_files
from .suffix_model import score_texts
from .tokens import ID_BYTES
from .vector_search import largest_products

SEQUENCE_TOKENS = 2048
QUALITY_FROM = 0.7


def _tokenizer(name: str, tokenizer_dir: str | None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    docs = read_documents(spark, folder)
    pieces = cut_documents(docs, _tokenizer("word_bpe_49k.json", tokenizer_dir), SEQUENCE_TOKENS)
    checked = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_pieces(checked, SEQUENCE_TOKENS)


def byte_pair_round_trip(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Length and digests of each document's ids, and of the text they decode to."""
    docs = read_documents(spark, folder)
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    encoded = encode_bytes(docs, ranks)
    keyed = encoded.select(F.struct("doc_id", F.length("ids").alias("size"), F.sha2("ids", 256).alias("sha")).alias("doc"), "ids")
    return decode_bytes(keyed, ranks, key="doc").select(
        "doc.doc_id",
        (F.col("doc.size") / ID_BYTES).cast("long").alias("n_tokens"),
        F.col("doc.sha").alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def token_file_index(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Position, length and checksum of each document in the token files written for the corpus."""
    path = scratch_path(spark, "token-files")
    write_token_files(read_documents(spark, folder), path, _tokenizer("byte_bpe_50k.json", tokenizer_dir))
    return read_token_files(spark, path).select(
        "doc_id", "start", (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def _remainder(key: str, divisor: int) -> Column:
    return F.crc32(F.col(key).cast("string")) % divisor


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each whole text and whether the quality rules keep it."""
    judged = judge(with_measures(read_documents(spark, folder).select("doc_id", "text")).drop("text"))
    return judged.select("doc_id", *(f"measures.{name}" for name in COUNTS), "base_failed", "kept", "p_good")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learnt from labelled documents outside the held-out quarter."""
    docs = read_documents(spark, folder).select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    held_out = _remainder("doc_id", 4) == 2
    model = learn_quality(docs.filter(~held_out), labels)
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= QUALITY_FROM).cast("int").alias("predicted")
    )


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id."""
    return near_duplicate_groups(read_documents(spark, folder), words=4, percent=85)


def detected_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learnt from labelled documents outside the held-out quarter."""
    docs = read_documents(spark, folder)
    held_out = _remainder("doc_id", 4) == 2
    samples = learn_languages(docs.filter(~held_out))
    return identify_languages(docs, samples).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five largest inner products of every 50th vector with all others.

    Components become whole numbers, ``floor(256 * x)``, so products are exact.
    Vectors with a null, infinite or undefined component take no part.
    """
    limit = float("inf")
    stored = spark.read.parquet(f"{folder}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < limit))
    vectors = stored.filter(finite).select(
        F.col("vec_id").alias("id"), F.transform("embedding", lambda x: F.floor(x * 256)).alias("vector")
    )
    return largest_products(vectors, vectors.filter(F.col("id") % 50 == 0), k=5)


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """Log10 probability of every document, learnt from four fifths of them."""
    held_out = _remainder("doc_id", 5) == 1
    scored = score_texts(read_documents(spark, folder), learnt=~held_out)
    return scored.select(
        "doc_id", (~F.col("learnt")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item best, word by word."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return ranked_documents(read_documents(spark, folder), items, k=10)


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where documents hold e-mail and IP addresses, card and phone numbers."""
    found = find_personal_data(read_documents(spark, folder))
    kinds = F.transform("base", lambda span: span["kind"])
    counts = [(F.size("base") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{name}") for k, name in enumerate(KINDS)]
    return found.select(
        "doc_id", *counts, F.sha2(joined_spans(F.col("base")), 256).alias("base_sha256"),
        joined_spans(F.concat("base", "added")).alias("spans"),
    )
