"""From raw documents to packed training sequences.

Each stage is a function of ``(spark, docs, folder)``. All but the last return
documents with their columns unchanged, so stages can be left out or run alone;
``folder`` holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagecraft.llm.measures import with_measures
from stagecraft.llm.near_duplicates import near_duplicate_groups
from stagecraft.llm.packing import cut_documents, pack_pieces
from stagecraft.llm.quality_model import learn_quality, score_quality
from stagecraft.llm.quality_rules import judge
from stagecraft.llm.storage import read_documents, staged

QUALITY_FROM = 0.7
SEQUENCE_TOKENS = 2048


def _set_aside(docs: DataFrame) -> DataFrame:
    """Texts beside their whole rows, so that no column of the input meets a result's name."""
    return docs.select("text", F.struct(*docs.columns).alias("document"))


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject, those without ten words included."""
    return judge(with_measures(_set_aside(docs)).drop("text")).filter("kept").select("document.*")


def keep_by_model(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier finds poor.

    It learns from the labelled documents of the whole corpus: those that the
    rules have left hardly hold a poor one to learn from. Null and empty texts are
    scored like any other.
    """
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = learn_quality(read_documents(spark, folder), labels)
    return score_quality(_set_aside(docs), model).filter(F.col("score") >= QUALITY_FROM).select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates."""
    groups = near_duplicate_groups(docs, words=5, percent=80)
    return docs.join(groups.filter("doc_id != component_id").select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut documents into pieces of token ids and place them in training sequences."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(cut_documents(docs, tokenizer, SEQUENCE_TOKENS), SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", keep_by_rules),
    ("quality classifier", keep_by_model),
    ("near duplicates", keep_one_of_each_group),
    ("packing", pack_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each starts from what the one before has written."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
