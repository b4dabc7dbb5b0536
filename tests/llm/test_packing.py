"""Packed sequences hold every token once, without padding, beside related documents."""

import os
import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.invented import prose
from travelfeat.llm.packing import pack

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def packed(spark, rows, length=1024):
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, length int").repartition(3)
    return pack(docs, FILE, end_id=0, length=length).collect()


def test_every_token_is_in_one_piece_and_sequences_need_no_padding(spark):
    draw = random.Random(4)
    rows = [(i, prose(draw, draw.choice(["aa", "bb", "cc"]), draw.choice([1, 5, 60, 900]))) for i in range(300)]
    rows += [(400, None), (401, ""), (402, "漢字 " * 20_000), (None, "no key"), (7, "same key, other text")]
    pieces = packed(spark, rows)
    tokenizer = Tokenizer.from_file(FILE)
    wanted = sorted((str(key), [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]) for key, text in rows)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length > 0
        documents[p.doc_id, p.doc_tokens].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    found = []
    for (key, total), parts in documents.items():
        parts.sort()
        assert [start for start, _ in parts] == np.cumsum([0, *(len(ids) for _, ids in parts)])[:-1].tolist()
        found.append((str(key), [i for _, ids in parts for i in ids]))
        assert len(found[-1][1]) == total
    assert sorted(found) == wanted
    for parts in sequences.values():
        parts.sort()
        ends = np.cumsum([n for _, n in parts])
        assert [offset for offset, _ in parts] == [0, *ends[:-1]]
        assert ends[-1] <= 1024 and int(ends[-1]).bit_count() == 1


def test_a_sequence_is_filled_with_related_documents(spark):
    draw = random.Random(5)
    names = ("aa", "bb", "cc")
    rows = [(i, prose(draw, names[i % 3], 40)) for i in range(300)]
    together = defaultdict(list)
    for p in packed(spark, rows):
        together[p.sequence_id].append(p.doc_id % 3)
    mixed = sum(len(set(kinds)) > 1 for kinds in together.values())
    assert mixed <= len(together) / 4


def test_no_documents_make_no_sequence(spark):
    assert packed(spark, []) == []
