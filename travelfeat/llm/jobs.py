"""Runnable jobs: each takes a session and the folder of input tables, and returns one row per input row."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from travelfeat.llm import (bpe, decontamination, fill_in_middle, filter_audit, html_text, language, packing, quality, samples,
                            simhash, token_store, toxicity, vectors, warc)
from travelfeat.llm.storage import new_folder

END_OF_DOCUMENT = 2


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to an indexed binary store and read every document back by its key."""
    store = new_folder(spark, "tokens")
    token_store.write_store(_table(spark, folder, "documents"), store, tokenizer("byte_bpe_50k.json"),
                            END_OF_DOCUMENT)
    return (token_store.look_up(spark, store, token_store.stored_keys(spark, store))
            .select(F.col("key").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32")))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold ten consecutive words of a benchmark item, with how much and of which items."""
    found = decontamination.find_passages(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode the ids, and return digests of both."""
    coded = bpe.encode_documents(_table(spark, folder, "documents").select("doc_id", "text"),
                                 tokenizer("byte_bpe_50k.tiktoken"))
    return coded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints over three-word shingles differ in at most three bits."""
    return simhash.near_duplicates(_table(spark, folder, "documents"), shingle_words=3, max_distance=3)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a third of the ids is held out of the training."""
    docs, fold = _table(spark, folder, "documents"), samples.fold("doc_id", 3)
    return (language.predict(docs, language_network(spark, folder))
            .select("doc_id", (fold == 1).alias("held_out"), "lang_pred", "score"))


def language_network(spark: SparkSession, folder: str) -> language.ByteNetwork | None:
    """A network fitted on the documents that carry a language and are not held out."""
    docs = _table(spark, folder, "documents")
    return language.train(samples.labelled_sample(
        docs.select("doc_id", "text"), docs.select("doc_id", "lang"), "lang", samples.fold("doc_id", 3) != 1,
        rows=4_000, characters=4_000))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is of good quality; a fifth of the ids is held out of the training."""
    docs, fold = _table(spark, folder, "documents"), samples.fold("doc_id", 5)
    weights = quality.train(samples.labelled_sample(docs, _table(spark, folder, "labels"), "quality", fold != 0))
    return (quality.score(docs, weights)
            .select("doc_id", (fold == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")))


def toxicity_weights(spark: SparkSession, folder: str):
    """Toxicity classifier fitted on labelled documents that are not held out."""
    return toxicity.train(samples.labelled_sample(
        _table(spark, folder, "documents"), _table(spark, folder, "labels"), "toxic", samples.fold("doc_id", 5) != 0))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that a document is toxic; a fifth of the ids is held out of the training."""
    scored = toxicity.score(_table(spark, folder, "documents"), toxicity_weights(spark, folder))
    return scored.select("doc_id", (samples.fold("doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that are linked by a cosine of at least 0.9; the smallest id of each is kept."""
    return (vectors.near_duplicates(_table(spark, folder, "embeddings"), threshold=0.9)
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return html_text.extract_pages(_table(spark, folder, "pages"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives that hold equal payloads once, and read every record back."""
    archives, pages = new_folder(spark, "warc"), _table(spark, folder, "pages")
    warc.write_archives(pages, archives)
    page_type = pages.schema["page_id"].dataType
    return warc.read_archives(spark, archives).select(
        F.col("page").cast(page_type).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast(page_type).alias("refers_to"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What five quality filters remove per language, in each of their 120 orders, good and toxic documents apart."""
    labels = _table(spark, folder, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    failed = filter_audit.failed_filters(_table(spark, folder, "documents")).join(labels, "doc_id", "left")
    return filter_audit.audit(failed, {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")})


def middle_last_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document as a fill-in-the-middle training text, and put together again from it; digests of both."""
    cut = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    return cut.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                      F.sha2(fill_in_middle.restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens beside documents that share their rare tokens."""
    packed = packing.pack(_table(spark, folder, "documents"), tokenizer("byte_bpe_50k.json"), end_id=0)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
