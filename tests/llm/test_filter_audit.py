"""The filter audit against applying the filters one after another, in every order."""

import random
import re
from itertools import permutations

from pyspark.sql import functions as F

from travelfeat.llm import filter_audit

WORDS = re.compile("[^ \t-\r]+").findall


def failures(rows):
    """For each row the letters of the filters that it fails, by plain Python."""
    found = []
    for key, text, _, _ in rows:
        text = text or ""
        words = WORDS(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": re.search("[#$%&*|]", text) is not None,
                 "E": any((t or "") == text and k is not None and (key is None or k < key) for k, t, _, _ in rows)}
        found.append({name for name, fail in fails.items() if fail})
    return found


def made_up_rows():
    draw = random.Random(2)
    rows = []
    for key in range(120):
        words = [draw.choice("abcdefgh") * draw.randrange(1, 60) for _ in range(draw.choice([0, 3, 199, 200, 260]))]
        text = draw.choice([" ", "\t \n"]).join(words) + draw.choice(["", "", " $", " Ü", " ABC" * 40])
        rows.append((key, text, draw.choice(["aa", "bb", None, ""]), draw.randrange(2)))
    rows += [(200 + key, rows[key % 7][1], "aa", 1) for key in range(60)]
    return [*rows, (300, None, "bb", 0), (301, "", None, 1), (None, rows[0][1], "cc", 1), (5, rows[5][1], rows[5][2], 0)]


def test_every_order_agrees_with_filtering_step_by_step(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, lang string, good int, part string")
    # A repeated key can't be joined to one row, so the further kind is looked up by what the text is.
    failed = filter_audit.failed_filters(docs).withColumn("odd", F.col("doc_id") % 2 == 1)
    got = {(r.part, r.filter_order, r.step): r[3:] for r in filter_audit.audit(failed, {"odd_lost": F.col("odd")}).collect()}
    expected, shares = {}, {}
    fails = failures(rows)
    for part in {r[2] or "" for r in rows}:
        mine = [(r, f) for r, f in zip(rows, fails) if (r[2] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            kept = mine
            for step, name in enumerate(order, 1):
                gone = [(r, f) for r, f in kept if name in f]
                kept = [(r, f) for r, f in kept if name not in f]
                all_failing = sum(name in f for _, f in mine)
                expected[part, order, step] = (len(kept), len(gone), all_failing - len(gone), sum(f == {name} for _, f in mine),
                                               sum((r[0] or 0) % 2 for r, _ in gone))
                shares[part, name] = shares.get((part, name), 0) + len(gone)
    assert got == {(part, order, step): (*row, shares[part, order[step - 1]]) for (part, order, step), row in expected.items()}


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert filter_audit.audit(filter_audit.failed_filters(docs), {}).count() == 0
