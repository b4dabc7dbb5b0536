"""Which lines of business a user will search in the coming week.

One logistic regression covers all lobs: every input counts once for all of
them and once more for the row's own lob. It learns from the users that are
not held out, is stored with its run date, and can score later run dates,
whose week is still to come.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import Interaction, OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from travelfeat.functions.dates import as_date, date_lit, utc_date
from travelfeat.functions.lob import LOB_CODES, lob_pass1
from travelfeat.operators.bookings import confirmed_bookings
from travelfeat.plans.model import USER, holdout_flag
from travelfeat.session import materialize

# Searches are counted over these spans of days before the run date.
SPANS = [7, 28, 180]
INPUTS = [*(f"{of}_{days}" for of in ("lob", "all") for days in SPANS), "lob_recency", "all_recency", "lob_bookings", "lob_in_profile"]
LEAST_SCORE = 1e-6


def next_lob_examples(users: DataFrame, search: DataFrame, bookings: DataFrame, run_date, days: int = 7) -> DataFrame:
    """One row per distinct (uuid, profile_type) of ``users`` and lob: the model's inputs, and ``searched``.

    ``users`` are profile rows of the run date. Inputs are known before the
    run date or stand in those rows; ``searched`` is 1 if the user searches
    the lob in the ``days`` from the run date on. Users without searches or
    with a null key have zero counts.
    """
    run = date_lit(as_date(run_date))
    age = F.datediff(run, "date_part")  # 1 for the day before the run date
    lobs = (search.where((F.col("date_part") >= F.date_sub(run, max(SPANS))) & (F.col("date_part") < F.date_add(run, days)))
            .groupBy(*USER, lob_pass1(F.col("lob_name")).alias("lob")).agg(
                *[F.count_if(age.between(1, span)).alias(f"lob_{span}") for span in SPANS],
                F.min(F.when(age > 0, age)).alias("lob_age"), F.max((age <= 0).cast("int")).alias("searched")))
    lobs = materialize(lobs, "lob-searches")
    totals = lobs.groupBy(*USER).agg(*[F.sum(f"lob_{span}").alias(f"all_{span}") for span in SPANS],
                                     F.min("lob_age").alias("all_age"))
    day = utc_date(F.col("booked_at"))
    booked = (confirmed_bookings(bookings.where((day >= F.date_sub(run, max(SPANS))) & (day < run)))
              .groupBy("uuid", lob_pass1(F.col("lob_name")).alias("lob")).agg(F.count("*").alias("bookings")))
    listed = F.transform(F.coalesce("last_searched_lobs", F.array().cast("array<string>")), lob_pass1)
    asked = (users.select(*USER, F.explode(F.array(*map(F.lit, LOB_CODES))).alias("lob"), listed.alias("listed"))
             .groupBy(*USER, "lob").agg(F.max(F.coalesce(F.array_contains("listed", F.col("lob")), F.lit(False))
                                              .cast("double")).alias("lob_in_profile")))

    def log_count(name: str) -> Column:
        return F.log1p(F.coalesce(name, F.lit(0)).cast("double"))

    def closeness(name: str) -> Column:
        return F.coalesce(1 / F.sqrt(F.col(name).cast("double")), F.lit(0.0))

    return (asked.join(lobs, [*USER, "lob"], "left").join(totals, USER, "left").join(booked, ["uuid", "lob"], "left")
            .select(*USER, "lob", F.coalesce("searched", F.lit(0)).alias("searched"), "lob_in_profile",
                    *[log_count(f"{of}_{span}").alias(f"{of}_{span}") for of in ("lob", "all") for span in SPANS],
                    *[closeness(f"{of}_age").alias(f"{of}_recency") for of in ("lob", "all")],
                    log_count("bookings").alias("lob_bookings")))


def _indexed(examples: DataFrame) -> DataFrame:
    return examples.withColumn("lob_index", F.array_position(F.array(*map(F.lit, LOB_CODES)), F.col("lob")).cast("double") - 1)


def fit_next_lob(examples: DataFrame) -> PipelineModel | None:
    """The model fitted on ``examples``; None if there are none."""
    if examples.isEmpty():
        return None
    return Pipeline(stages=[
        VectorAssembler(inputCols=INPUTS, outputCol="inputs"),
        OneHotEncoder(inputCol="lob_index", outputCol="own", dropLast=False, handleInvalid="keep"),
        Interaction(inputCols=["own", "inputs"], outputCol="own_inputs"),
        VectorAssembler(inputCols=["inputs", "own", "own_inputs"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="searched", regParam=0.001, maxIter=100),
    ]).fit(_indexed(examples))


def score_next_lob(model: PipelineModel | None, examples: DataFrame) -> DataFrame:
    """``examples`` with ``score``, the probability that the lob is searched, strictly between 0 and 1; 0.5 without a model."""
    if model is None:
        return examples.withColumn("score", F.lit(0.5))
    score = F.least(F.greatest(vector_to_array("probability")[1], F.lit(LEAST_SCORE)), F.lit(1 - LEAST_SCORE))
    return model.transform(_indexed(examples)).select(*examples.columns, score.alias("score"))


def next_lob_scores(users: DataFrame, search: DataFrame, bookings: DataFrame, run_date, model_path: str) -> DataFrame:
    """Fit on four fifths of the users, store the model under its run date, and score all users.

    ``held_out`` is 1 for users whose searches the model has not learnt from.
    """
    examples = materialize(next_lob_examples(users, search, bookings, run_date)
                           .withColumn("held_out", holdout_flag().cast("int")), "next-lob")
    model = fit_next_lob(examples.where("held_out = 0"))
    if model is not None:
        model.write().overwrite().save(f"{model_path}/trained_on={as_date(run_date).isoformat()}")
    return score_next_lob(model, examples).select(*USER, "lob", "searched", "held_out", "score")
