"""Purchase-propensity label and model on the daily cohort features.

The label looks two weeks past the run date; the model is a Spark ML
logistic regression on the numeric feature columns, trained on a fixed
hash-based four fifths of the users and applied to all of them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from travelfeat.functions.dates import as_date, date_lit, utc_date
from travelfeat.session import ensure_checkpoint_dir
from travelfeat.functions.lob import lob_pass1
from travelfeat.functions.text import status_norm

USER = ["uuid", "profile_type"]
HOLDOUT_SEED = 20260301


def propensity_label(cohort_users: DataFrame, bookings: DataFrame, run_date, days: int = 14,
                     lob: str = "df") -> DataFrame:
    """1 when the uuid makes a confirmed ``lob`` booking in [run, run + days)."""
    run = date_lit(as_date(run_date))
    day = utc_date(F.col("booked_at"))
    booked = (bookings.where((status_norm(F.col("status")) == "CONFIRMED")
                             & (lob_pass1(F.col("lob_name")) == lob)
                             & (day >= run) & (day < F.date_add(run, days)))
              .select("uuid").distinct().withColumn("__hit", F.lit(1)))
    users = cohort_users.select(*USER).distinct()
    return (users.join(booked, "uuid", "left")
            .select(*USER, F.coalesce("__hit", F.lit(0)).cast("int").alias("label")))


def numeric_features(features: DataFrame) -> tuple[DataFrame, list[str]]:
    """Numeric model inputs from the feature view; nulls become 0 with a flag
    for the search block, home tier is one-hot encoded."""
    skip = set(USER) | {"date_part", "lob"}
    cols = []
    exprs = []
    for f in features.schema.fields:
        if f.name in skip:
            continue
        if isinstance(f.dataType, (T.IntegerType, T.LongType, T.DoubleType, T.FloatType, T.ShortType)):
            c = F.col(f.name).cast("double")
            exprs.append(F.when(c.isNull() | F.isnan(c), F.lit(0.0)).otherwise(c).alias(f"x_{f.name}"))
            cols.append(f"x_{f.name}")
    for tier in ["1", "2", "3", "INTL"]:
        exprs.append((F.col("home_tier") == tier).cast("double").alias(f"x_home_tier_{tier}"))
        cols.append(f"x_home_tier_{tier}")
    for c in ["hit_counts", "hit_counts_active_search", "time_spent", "total_listing_pageviews"]:
        if c in features.columns:
            exprs.append(F.log1p(F.greatest(F.coalesce(F.col(c).cast("double"), F.lit(0.0)), F.lit(0.0)))
                         .alias(f"x_log_{c}"))
            cols.append(f"x_log_{c}")
    return features.select(*USER, *exprs), cols


def holdout_flag(seed: int = HOLDOUT_SEED):
    """A fixed fifth of users (by hash of the key) is held out from training."""
    return F.pmod(F.xxhash64(F.col("uuid"), F.col("profile_type"), F.lit(seed)), F.lit(5)) == 0


def train_and_score(features: DataFrame, labels: DataFrame, run_date,
                    model_path: str | None = None, scores_path: str | None = None) -> DataFrame:
    """Fit on the training users, score every user; optionally store model and scores."""
    ensure_checkpoint_dir(features.sparkSession)
    x, cols = numeric_features(features)
    # Materialised once: the optimiser passes over the training rows many times.
    data = x.join(labels, USER).withColumn("__holdout", holdout_flag()).checkpoint()
    assembler = VectorAssembler(inputCols=cols, outputCol="raw", handleInvalid="keep")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01,
                            elasticNetParam=0.0, maxIter=100)
    train = data.where(~F.col("__holdout")).withColumn("label", F.col("label").cast("double"))
    model: PipelineModel = Pipeline(stages=[assembler, scaler, lr]).fit(train)
    if model_path:
        model.write().overwrite().save(f"{model_path}/trained_on={as_date(run_date).isoformat()}")
    scored = model.transform(data).select(
        *USER, vector_to_array("probability")[1].alias("score"))
    if scores_path:
        from travelfeat.sources.sinks import write_partitions
        write_partitions(scored.withColumn("run_date", date_lit(as_date(run_date))), scores_path, "run_date",
                         [as_date(run_date)])
    return scored
