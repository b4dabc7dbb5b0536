"""Token stores and byte-level BPE against the public tokenizer libraries."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from travelfeat.llm import bpe, token_store
from travelfeat.llm.perfect_hash import PerfectHash

TEXTS = [None, "", " ", "a", "Hello world, it's 12 o'clock.", "tabs\tand\n\nlines    spaces \n", "naïve 漢字 \U0001f642\U0001f642",
         "<|endoftext|> is text", "one word after another " * 20_000, "x" * 3_000, "\x1c\x1d a\x1eb \x85  c"]


def _file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture
def docs(spark):
    rows = [(i, text, "old", i) for i, text in enumerate(TEXTS)]
    rows += [(3, "a", "old", 0), (3, "b", "old", 0), (None, "no key", "old", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string, key long")


def test_a_store_returns_every_document_with_its_place(spark, docs, tmp_path):
    folder = f"file://{tmp_path}/store"
    token_store.write_store(docs, folder, _file("byte_bpe_50k.json"), end_id=2)
    found = token_store.look_up(spark, folder, token_store.stored_keys(spark, folder)).collect()
    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    start = 0
    rows = sorted(docs.collect(), key=lambda r: (r.doc_id is not None, r.doc_id or 0, r.text or ""))
    assert len(found) == len(rows)
    for row, got in zip(rows, sorted(found, key=lambda r: r.start)):
        ids = [*tokenizer.encode(row.text or "", add_special_tokens=False).ids, 2]
        assert (got.key, got.start, got.n_tokens) == (row.doc_id, start, len(ids))
        assert got.ids == np.array(ids, "<u4").tobytes()
        start += len(ids)


def test_unknown_keys_and_empty_tables_give_no_rows(spark, docs, tmp_path):
    folder, nothing = f"file://{tmp_path}/store", f"file://{tmp_path}/nothing"
    token_store.write_store(docs, folder, _file("byte_bpe_50k.json"), end_id=2)
    strange = spark.createDataFrame([(999, 0), (4, 1)], "key long, copy int")
    assert token_store.look_up(spark, folder, strange).count() == 0
    token_store.write_store(docs.limit(0), nothing, _file("byte_bpe_50k.json"), end_id=2)
    assert token_store.look_up(spark, nothing, strange).count() == 0


def test_perfect_hash_numbers_every_key_once():
    keys = np.random.default_rng(1).integers(0, 1 << 63, (5_000, 2)).astype(np.uint64)
    for n in (0, 1, 2, 5_000):
        assert sorted(PerfectHash.build(keys[:n]).find(keys[:n])) == list(range(n))
    with pytest.raises(ValueError):
        PerfectHash.build(keys[[0, 0]])


def test_bpe_gives_the_ids_of_the_rank_file_and_decodes_them(docs):
    ranks = bpe.read_ranks(_file("byte_bpe_50k.tiktoken"))
    expected = tiktoken.Encoding("expected", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coded = bpe.encode_documents(docs, _file("byte_bpe_50k.tiktoken"))
    assert coded.columns == ["doc_id", "text", "key", "ids", "n_tokens", "decoded"]
    rows = coded.collect()
    assert len(rows) == docs.count()
    for row in rows:
        ids = expected.encode_ordinary(row.text or "")
        assert row.ids == np.array(ids, "<u4").tobytes() and row.n_tokens == len(ids)
        assert row.decoded == (row.text or "").encode()
    assert bpe.encode_documents(docs.limit(0), _file("byte_bpe_50k.tiktoken")).count() == 0


def test_texts_are_cut_only_where_their_tokens_end():
    pieces = ["word", "It", "'s", "'", " ", "  ", "\n", "\t", "\xa0", "\x85", " ", "　", "\x1c", "é", "à", "ß", "漢", "12", ".", "...",
              "_", "\U0001f642", "(", "\r\n", "​"]
    draw = random.Random(1)
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randrange(12))) for _ in range(3_000)]
    tokenizer = Tokenizer.from_file(_file("byte_bpe_50k.json"))
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for encoder in (token_store.text_encoder(_file("byte_bpe_50k.json")), bpe.worker_bpe(_file("byte_bpe_50k.tiktoken"))):
        ids, starts = encoder.encode(pa.array(texts))
        assert [part.tolist() for part in np.split(ids, starts[1:-1])] == expected


def test_a_key_with_many_rows_fills_several_shards(spark, tmp_path):
    folder = f"file://{tmp_path}/store"
    docs = spark.range(4_000).selectExpr("if(id % 4 = 0, id, 5) doc_id", "concat('text ', id % 3) text").repartition(4)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        token_store.write_store(docs, folder, _file("byte_bpe_50k.json"), end_id=2)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    keys = token_store.stored_keys(spark, folder)
    assert spark.read.parquet(f"{folder}/keys").where("key = 5").select("shard").distinct().count() > 1
    found = token_store.look_up(spark, folder, keys)
    copies = found.where("key = 5").orderBy("start").select("copy").collect()
    assert [r.copy for r in copies] == list(range(3_000)) and found.count() == 4_000
