"""What each of several filters removes from a corpus, in every order of applying them.

A document is reduced to the set of filters that it fails. For a set S of
filters let v(S) be the documents that S removes together, which no order
changes. A filter that comes after the set S then removes v(S + filter) - v(S).
Each filter's fair share (its Shapley value) is the difference of two
potentials, one of all filters and one of all but itself, where the potential
of S is P(S) = (v(S) + sum of P(S without i) over i in S) / |S|.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelfeat.llm.storage import staged

FEWEST_WORDS = 200


def text_failures(text: Column) -> dict[str, Column]:
    """The filters that look at a text alone, by letter: too short, repetitive, shouting, with odd marks."""
    words = F.filter(F.split(text, "[ \t-\r]+"), lambda word: word != "")
    n, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    return {"A": n < FEWEST_WORDS, "B": 100 * distinct < 50 * n, "C": 100 * capitals > 3 * F.length(text),
            "D": text.rlike("[#$%&*|]")}


def failed_filters(docs: DataFrame, key: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """Every row's ``key``, ``part`` and ``failed``: a bit for each of the filters A to E, A lowest.

    E fails a document whose text a smaller key has too. Rows with equal keys
    don't fail each other; a null key counts as the largest. A null text is
    empty, and a null part is the part ''.
    """
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    bits = [F.when(fails, 1 << k).otherwise(0) for k, fails in enumerate(text_failures(whole).values())]
    rows = staged(docs.select(F.col(f"`{key}`").alias("key"), F.coalesce(F.col(f"`{part}`"), F.lit("")).alias("part"),
                              sum(bits, F.lit(0)).alias("failed"), F.unhex(F.sha2(whole, 256)).alias("digest")), "failures")
    # Both sides are spread by text and key together, so a text with many copies doesn't gather in one task.
    first = rows.groupBy("digest").agg(F.min("key").alias("first_key")).withColumnRenamed("digest", "first_digest")
    return (rows.join(first, (F.col("digest") == F.col("first_digest")) & F.col("key").eqNullSafe(F.col("first_key")), "left")
            .select(F.col("key").alias(key), "part", (F.col("failed") + F.when(F.col("first_digest").isNull(), 16).otherwise(0))
                    .alias("failed")))


def potentials(removed: list[int], filters: int) -> list[int]:
    """The potential of every set of filters (as a bit mask), times the number of orders, so that it is whole."""
    orders, found = math.factorial(filters), [0]
    for members in range(1, 1 << filters):
        inside = [k for k in range(filters) if members >> k & 1]
        found.append((orders * removed[members] + sum(found[members - (1 << k)] for k in inside)) // len(inside))
    return found


def steps(counts: np.ndarray, names: str) -> Iterator[tuple]:
    """For each order and step of it: order, step, kept, removed, redundant, unique_fails, those removed of each
    further kind, and the share of the step's filter.

    ``counts`` has a row for each set of failed filters (as a bit mask), with
    the number of documents and of those of each further kind.
    """
    every = (1 << len(names)) - 1
    sets = np.arange(every + 1)
    removed = [[int(n) for n in counts[sets & members > 0].sum(axis=0)] for members in sets]
    total, potential = int(counts[:, 0].sum()), potentials([row[0] for row in removed], len(names))
    for order in permutations(range(len(names))):
        before = 0
        for step, own in enumerate(order, 1):
            after = before | 1 << own
            gone = [b - a for a, b in zip(removed[before], removed[after])]
            yield ("".join(names[k] for k in order), step, total - removed[after][0], gone[0], removed[1 << own][0] - gone[0],
                   removed[every][0] - removed[every - (1 << own)][0], *gone[1:],
                   potential[every] - potential[every - (1 << own)])
            before = after


def audit(failed: DataFrame, kinds: dict[str, Column], names: str = "ABCDE") -> DataFrame:
    """For each ``part`` of ``failed``, order of filters and step: what the step's filter removes.

    ``kinds`` are conditions on further columns of ``failed``; a document that
    meets one is counted under its name when it is removed. Columns:
    ``part``, ``filter_order``, ``step``, ``kept``, ``removed``, ``redundant`` (fail it, but
    were removed before), ``unique_fails`` (fail it alone), one for each of
    ``kinds``, and ``shapley``, the documents it removes over all orders together.
    An empty table gives no rows. Only counts, one row for each part and set
    of failed filters, leave the first aggregation.
    """
    counted = failed.groupBy("part", "failed").agg(
        F.count("*").alias("documents"), *(F.count_if(condition).alias(name) for name, condition in kinds.items()))
    more = list(kinds)
    columns = ["filter_order", "step", "kept", "removed", "redundant", "unique_fails", *more, "shapley"]
    kind = "part string, filter_order string, step int, " + ", ".join(f"`{c}` long" for c in columns[2:])

    def list_steps(group: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((1 << len(names), 1 + len(more)), np.int64)
        counts[group["failed"]] = group[["documents", *more]]
        found = pd.DataFrame(steps(counts, names), columns=columns)
        found.insert(0, "part", group["part"].iloc[0])
        return found

    return counted.groupBy("part").applyInPandas(list_steps, kind)
