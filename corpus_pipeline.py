"""Prepare raw documents as training data: filter, de-duplicate, decontaminate, tokenize.

Each stage takes (spark, docs, folder of input tables) and returns a
DataFrame that is written and read again as the next stage's documents. A
document is known by its id and text together, so repeated ids with other
texts are judged one by one. An empty table passes through all stages. A
filter that had nothing to learn from, as no document carries a language or
no label tells toxic from clean, keeps what it can't judge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from travelfeat.llm import bpe, decontamination, jobs, language, simhash, toxicity
from travelfeat.llm.storage import staged

# Below this mean certainty the network has no language to offer.
LEAST_LANGUAGE_CERTAINTY = 0.5


def _document() -> Column:
    """A document's id and text hash, by which it is known."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _identified(docs: DataFrame) -> DataFrame:
    """``document`` and ``text``; other columns can't clash with those of an operator."""
    return docs.select(_document().alias("document"), "text")


def _carried(docs: DataFrame) -> DataFrame:
    """``text``, and the whole row in ``document``: an operator that judges each row alone then needs no join afterwards."""
    return docs.select(F.struct(*docs.columns).alias("document"), "text")


def _matching(docs: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """Documents that are (``left_semi``) or aren't (``left_anti``) listed in column ``document`` of ``chosen``.

    Column ``document`` is added; rows that are shuffled for the join stay spread by it.
    """
    listed = staged(chosen.select(F.col("document").alias("listed")).distinct(), "documents")
    document = _document().cast(listed.schema["listed"].dataType)  # else the join casts, and another grouping shuffles again
    return docs.withColumn("document", document).join(listed, F.col("document") == F.col("listed"), how)


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter, and those that look like none of the learnt languages.

    A document in several learnt languages stays, whatever the share of each.
    If no language was learnt, all documents with a letter stay.
    """
    network = jobs.language_network(spark, folder)
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.predict(_carried(docs), network, key="document")
    return (found.where((F.col("lang_pred") != language.UNKNOWN) & (F.col("certainty") >= LEAST_LANGUAGE_CERTAINTY))
            .select("document.*"))


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are more likely toxic than not; none if the labels taught nothing."""
    weights = jobs.toxicity_weights(spark, folder)
    if not weights.any():
        return docs
    return toxicity.score(_carried(docs), weights, key="document").where("score < 0.5").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates, and one of equal rows."""
    groups = simhash.near_duplicates(_identified(docs), shingle_words=3, max_distance=3, key="document")
    # Texts are shuffled once: the join leaves equal documents side by side.
    return (_matching(docs, groups.where("document = component_id"), "left_semi")
            .dropDuplicates(["document"]).drop("document"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    found = decontamination.find_passages(_identified(docs), spark.read.parquet(f"{folder}/benchmark.parquet"),
                                          doc="document")
    return _matching(docs, found.where("n_hit > 0"), "left_anti").drop("document")


def tokenize(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document (little-endian unsigned 32-bit), and whether they decode to its text.

    ``docs`` needs all columns of documents but ``n_chars``.
    """
    coded = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), jobs.tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", "lang", "source", "ids", "n_tokens",
                        (F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("round_trip"))


STAGES = [
    ("language", keep_known_languages),
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table in ``folder``; returns the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), f"corpus-{name}")
    return docs
