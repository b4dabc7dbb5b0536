"""Fill-in-the-middle texts against cutting decoded strings."""

import hashlib
import random

from travelfeat.llm.fill_in_middle import fill_in_middle, restored


def cut_plainly(key, text):
    digest = hashlib.sha256(f"1:{'' if key is None else key}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[k:k + 8], 16) for k in range(0, 32, 8))
    text = text or ""
    n = len(text)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h3 % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h1 % (n + 1), h2 % (n + 1)))
    if h4 % 100 < 20:
        return n, "spm", a, b - a, f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"
    return n, "psm", a, b - a, f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"


def test_texts_are_cut_between_code_points_and_restored(spark):
    draw = random.Random(3)
    letters = ["a", "é", "漢", "\U0001f642", "\n", "<", ">", "P", "\x00", "́"]
    texts = ["".join(draw.choices(letters, k=draw.choice([1, 2, 7, 8, 9, 31, 64, 500]))) for _ in range(600)]
    texts += [None, "", "with <M> inside", "漢" * 400_000, "a" * 8, "a" * 16]
    rows = [(i, text, "old", 1) for i, text in enumerate(texts)]
    rows += [(None, "no key", "old", 1), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, output string, key int")
    cut = fill_in_middle(docs)
    got = cut.select("*", restored(cut["output"], cut["form"]).alias("again")).collect()
    expected = [(key, *cut_plainly(key, text), text or "") for key, text, _, _ in rows]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.limit(0)).count() == 0
