"""Prepare a training corpus: from raw documents to packed sequences.

Every stage takes (spark, docs, folder), works on all documents the stage before it
kept, and returns a DataFrame. ``run`` stores each result as Parquet and hands it to
the next stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipshape.llm.language import UNKNOWN, fit, identify, labelled_sample
from shipshape.llm.mixing import mixed
from shipshape.llm.near_duplicates import near_duplicates
from shipshape.llm.packing import pack_documents
from shipshape.llm.repeated_text import remove_repeats
from shipshape.llm.tables import read_table, stored
from shipshape.llm.tokens import BYTE_BPE, tokenizer_path


def _aside(docs: DataFrame, added: list[str]) -> tuple[DataFrame, list[Column]]:
    """``docs`` with its own columns named like ``added`` ones out of the way, and what restores them."""
    names = {c: f"_own_{c}" for c in docs.columns if c in added}
    return docs.withColumnsRenamed(names), [F.col(names.get(c, c)).alias(c) for c in docs.columns]


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a recognisable language, and name it where it is missing.

    Where no document names its language there is none to learn: documents with a letter
    stay, and their language stays missing. Other columns are kept as they are.
    """
    model = fit(labelled_sample(docs))
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    kept, own = _aside(docs, ["lang_pred", "score", "languages"])
    return identify(kept, model).where(F.col("lang_pred") != UNKNOWN).withColumn(
        "lang", F.coalesce("lang", "lang_pred")).select(*own)


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near duplicates."""
    groups = stored(near_duplicates(docs), "groups")
    if groups.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").limit(1).count():
        docs = docs.dropDuplicates(["doc_id", "text"])
    return docs.join(groups.where(~F.col("kept")).select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove passages that earlier documents hold, and documents that nothing is left of.

    n_chars follows the new text; other columns are kept as they are.
    """
    kept, own = _aside(docs, ["n_words", "n_removed"])
    cleaned = remove_repeats(kept).where((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
    return cleaned.withColumn("n_chars", F.length("text").cast("long")).select(*own)


def mixed_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixed(docs)


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return pack_documents(docs, tokenizer_path(BYTE_BPE))


STAGES = [
    ("language", known_languages),
    ("near-duplicates", one_of_near_duplicates),
    ("repeated-passages", without_repeated_passages),
    ("mixing", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``; returns the packed pieces."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name)
    return docs
