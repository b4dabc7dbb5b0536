"""Classifiers on invented texts: accuracy on texts they did not learn from, and odd rows."""

import random

import pytest

from tests.llm.invented import insulting, prose
from travelfeat.llm import language, quality, toxicity

ODD = [(-1, None), (-2, ""), (-3, "12 + 34 !?"), (-4, "a"), (-5, "word " * 100_000), (-5, "word " * 100_000), (None, "kala mata")]


def learnt(spark, texts, kind):
    return spark.createDataFrame(texts, f"text string, label {kind}")


def scored(spark, texts, score):
    """Scores of the given texts; checks that odd rows, repeats and clashing columns pass too."""
    rows = [*enumerate(texts), *ODD]
    found = score(spark.createDataFrame([(*r, "old", "old") for r in rows],
                                        "doc_id long, text string, score string, key string")).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert score(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    return {r.doc_id: r for r in found}


def test_languages(spark):
    draw = random.Random(1)
    known = [(prose(draw, name, 40), name) for name in ("aa", "bb") for _ in range(60)] + [("", "aa"), ("", "cc")]
    network = language.train(learnt(spark, known, "string"), steps=150)
    names = ["aa", "bb"] * 50
    found = scored(spark, [prose(draw, n, draw.choice([4, 40, 400])) for n in names], lambda d: language.predict(d, network))
    assert sum(found[i].lang_pred == name for i, name in enumerate(names)) >= 97
    assert [found[i].lang_pred for i in (-1, -2, -3)] == ["und"] * 3
    nothing = language.train(learnt(spark, [], "string"))
    assert {r.lang_pred for r in language.predict(spark.createDataFrame([(1, "kala")], "doc_id long, text string"), nothing).collect()} == {"und"}


def _shouted(draw):
    return " ".join(w.upper() + "!!!" for w in prose(draw, "aa").split())


@pytest.mark.parametrize("module, good, bad", [
    (quality, lambda draw: prose(draw, "aa"), _shouted),
    (toxicity, lambda draw: insulting(draw, draw.choice(["aa", "bb"])), lambda draw: prose(draw, draw.choice(["aa", "bb"])))])
def test_two_classes(spark, module, good, bad):
    draw = random.Random(2)
    known = [(good(draw), 1) if i % 3 == 0 else (bad(draw), 0) for i in range(400)] + [("", 0)]
    weights = module.train(learnt(spark, known, "int"))
    found = scored(spark, [(good, bad)[i % 2](draw) for i in range(100)], lambda d: module.score(d, weights))
    assert sum((found[i].score >= 0.5) == (i % 2 == 0) for i in range(100)) >= 97
    assert not module.train(learnt(spark, [], "int")).any()
