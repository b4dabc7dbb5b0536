"""Suggested destinations. The users and places are made up."""

from itertools import product

from travelfeat.operators import recommendations

USERS = {f"u{n}": {f"p{k}" for k in range(12) if (n * (k + 3)) % 7 < 2} for n in range(30)}


def expected():
    for user, own in USERS.items():
        others = {p for places in USERS.values() for p in places} - own
        scores = {b: sum({a, b} <= places for a, places in product(own, USERS.values())) for b in others}
        best = sorted((-score, b) for b, score in scores.items() if score)[:10]
        yield from ((user, "P", rank, b, -score) for rank, (score, b) in enumerate(best, 1))


def test_suggestions_match_a_count_of_all_pairs_in_one_and_several_rounds(spark, monkeypatch):
    flights = spark.createDataFrame([(u, "P", p) for u, places in USERS.items() for p in places],
                                    "uuid string, profile_type string, destination string")
    for pairs in (1_000_000, 40):
        monkeypatch.setattr(recommendations, "PAIRS", pairs)
        found = recommendations.destination_recommendations(flights)
        # Scores of all destinations stay in the task of their set.
        assert "other#" not in "".join(line for line in found._jdf.queryExecution().executedPlan().toString().splitlines()
                                       if "Exchange hashpartitioning" in line)
        assert sorted(map(tuple, found.collect())) == sorted(expected())
