"""Benchmark passages against a search of every window in every text."""

import random
import re

from travelfeat.llm.decontamination import find_passages

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall((text or "").encode().lower())


def expected(text, items):
    own, hit, named = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(10, len(theirs))
        for window in {tuple(theirs[k:k + size]) for k in range(len(theirs) - size + 1)} if size else ():
            for at in range(len(own) - size + 1):
                if tuple(own[at:at + size]) == window:
                    hit.update(range(at, at + size))
                    named.add(item)
    return len(own), len(hit), sorted(str(i) for i in named if i is not None)


def test_passages_equal_those_of_a_full_search(spark):
    draw = random.Random(6)
    # Few different words, so that shingles repeat and windows overlap.
    text = lambda n: " ".join(draw.choice(["Red", "blue", "grün", "4", "the"]) for _ in range(n))
    items = [(i, text(draw.choice([1, 2, 5, 10, 11, 30, 60]))) for i in range(100, 125)]
    items += [(130, None), (131, ""), (132, "?!"), (133, "same same same same same same same same same same same same"),
              items[0], (100, text(15)), (None, "only the nameless item says this very sentence in its eleven words")]
    docs = [(i, text(draw.randrange(80))) for i in range(60)]
    docs += [(i, f"{text(20)}, {draw.choice(items)[1] or ''} - {text(20)}") for i in range(60, 120)]
    docs += [(200, None), (201, ""), (202, "..."), (203, "Same-" * 30), docs[70], docs[70],
             (204, "It: only the nameless item says this very sentence in its eleven words."), (205, text(5_000) + " end")]
    found = find_passages(spark.createDataFrame([(*d, "old") for d in docs], "doc_id long, text string, item_ids string"),
                          spark.createDataFrame([(*i, "old") for i in items], "item_id long, text string, size string"))
    got = sorted((r.doc_id, r.n_words, r.n_hit, r.item_ids, r.n_items) for r in found.collect())
    assert got == sorted((i, n, hit, named, len(named)) for i, t in docs for n, hit, named in [expected(t, items)])


def test_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = one.withColumnRenamed("doc_id", "item_id")
    assert find_passages(none, items).count() == 0
    assert [(r.n_words, r.n_hit, r.n_items) for r in find_passages(one, items.limit(0)).collect()] == [(2, 0, 0)]


def test_text_that_repeats_a_passage_all_along(spark):
    passage = "ten words that one long text says again and again"
    docs = spark.createDataFrame([(1, f"{passage} " * 5_000), (2, "nothing of it")], "doc_id long, text string")
    items = spark.createDataFrame([(7, passage)], "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in find_passages(docs, items).collect()}
    assert got == {1: (50_000, 50_000, ["7"]), 2: (3, 0, [])}
