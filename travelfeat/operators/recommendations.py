"""New destinations for flight searchers, from what users with shared destinations also searched."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from travelfeat.session import materialize

USER = ["uuid", "profile_type"]
# Destinations of one user that a task pairs with all others of that user.
PART = 256
# Pairs of destinations that are sent to all tasks at a time, and members of sets that a task scores with them.
PAIRS, MEMBERS = 1_000_000, 5_000


def shared_destinations(members: DataFrame) -> DataFrame:
    """How many users searched both of two destinations: ``destination``, ``other``, ``users``.

    ``members`` has a row for each destination of a set of destinations, with
    the set's ``size`` and the ``users`` who have exactly that set. A large set
    is dealt to several tasks: each pairs all its destinations with a part of
    them.
    """
    several = members.where("size > 1").withColumn("parts", F.ceil(F.col("size") / PART).cast("int"))
    own = several.select("set", "users", "destination",
                         F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    others = several.select("set", F.col("destination").alias("other"),
                            F.pmod(F.xxhash64("destination"), "parts").cast("int").alias("part"))
    return (own.join(others, ["set", "part"]).where("destination <> other")
            .groupBy("destination", "other").agg(F.sum("users").alias("users")))


def destination_recommendations(flights: DataFrame, top: int = 10) -> DataFrame:
    """Per (uuid, profile_type) up to ``top`` destinations that the user didn't search, best first.

    A destination's score is the sum, over the user's own destinations, of the
    users who searched both. Ties go to the smaller text. Users without a
    candidate have no row.

    Scores depend on the set of destinations alone, and most users have one
    or two, so each distinct set is scored once, however many users share it.
    """
    sets = materialize(
        flights.select(*USER, "destination").distinct()
        .groupBy(*USER).agg(F.array_sort(F.collect_set("destination")).alias("destinations"))
        .withColumn("set", F.unhex(F.sha2(F.to_json("destinations"), 256))), "destination-sets")
    members = materialize(
        sets.groupBy("set").agg(F.first("destinations").alias("destinations"), F.count("*").alias("users"))
        .select("set", "users", F.size("destinations").alias("size"), F.explode("destinations").alias("destination")),
        "destination-members")
    # A destination paired with itself marks what a set holds already.
    own = members.select("destination", F.col("destination").alias("other"), F.lit(None).cast("long").alias("users")).distinct()
    shared = materialize(shared_destinations(members).union(own), "shared-destinations")
    rounds = shared.count() // PAIRS + 1
    # All scores of a set arise in one task, so only the best ones leave it.
    dealt = members.select("set", "destination").repartition(members.count() // MEMBERS + 1, "set")
    best = Window.partitionBy("set").orderBy(F.desc("score"), "other")

    def leading(scores: DataFrame) -> DataFrame:
        return scores.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)

    def scores(number: int) -> DataFrame:
        pairs = shared.where(F.pmod(F.xxhash64("other"), F.lit(rounds)) == number)
        return (dealt.join(F.broadcast(pairs), "destination").groupBy("set", "other")
                .agg(F.sum("users").alias("score"), F.max(F.col("users").isNull()).alias("known"))
                .where("NOT known").select("set", "other", "score"))

    ranked = leading(scores(0))
    if rounds > 1:
        ranked = leading(reduce(DataFrame.union, [leading(scores(k)).drop("rank") for k in range(rounds)]))
    return (sets.select(*USER, "set").join(ranked, "set")
            .select(*USER, "rank", F.col("other").alias("destination"), "score"))
