import datetime as dt
import math
import os

import pytest
from pyspark.ml import PipelineModel

from tests.conftest import data_dir
from travelfeat.functions.lob import LOB_CODES
from travelfeat.plans import jobs
from travelfeat.plans.next_lob import INPUTS, fit_next_lob, next_lob_examples, score_next_lob
from travelfeat.session import table_root

RUN = dt.date(2026, 3, 1)


def _tables(spark, users, searches, bookings=()):
    return (spark.createDataFrame(users, "uuid string, profile_type string, last_searched_lobs array<string>"),
            spark.createDataFrame(searches, "uuid string, profile_type string, lob_name string, date_part date"),
            spark.createDataFrame(list(bookings), "booking_id string, uuid string, lob_name string, status string, booked_at timestamp"))


def test_inputs_end_before_the_run_date_and_the_week_is_half_open(spark):
    day = dt.timedelta(days=1)
    users, searches, bookings = _tables(
        spark, [("a", "P", ["Dom Flt"]), ("a", "P", None), ("b", "P", []), (None, "P", None)],
        [("a", "P", "dom htl", RUN - day), ("a", "P", "DH", RUN - 8 * day), ("a", "P", "dh", RUN),
         ("a", "P", "bus", RUN + 6 * day), ("a", "P", "rail", RUN + 7 * day), ("a", "p", "visa", RUN),
         ("a", "P", None, RUN - 2 * day), (None, "P", "df", RUN)],
        [("1", "a", "df", "confirmed", dt.datetime(2026, 2, 20)), ("1", "a", "df", "confirmed", dt.datetime(2026, 2, 20)),
         ("2", "a", "df", "CONFIRMED", dt.datetime(2026, 3, 2))])
    rows = {(r.uuid, r.lob): r for r in next_lob_examples(users, searches, bookings, RUN).collect()}
    assert len(rows) == 3 * len(LOB_CODES)
    assert {key for key, r in rows.items() if r.searched} == {("a", "dh"), ("a", "bus")}
    hotels, flights = rows["a", "dh"], rows["a", "df"]
    assert [round(math.expm1(hotels[c])) for c in ("lob_7", "lob_28", "lob_180", "all_7", "all_28")] == [1, 2, 2, 2, 3]
    assert (hotels.lob_recency, flights.lob_recency, flights.all_recency) == (1, 0, 1)
    assert (flights.lob_in_profile, hotels.lob_in_profile, round(math.expm1(flights.lob_bookings))) == (1, 0, 1)
    assert all(rows["b", lob][c] == 0 for lob in LOB_CODES for c in INPUTS)


def test_scores_stay_between_0_and_1_with_one_outcome_or_no_users(spark):
    users, searches, bookings = _tables(spark, [("a", "P", None), ("b", "P", None)], [])
    examples = next_lob_examples(users, searches, bookings, RUN)
    assert all(0 < r.score < 0.5 for r in score_next_lob(fit_next_lob(examples), examples).collect())
    none = examples.limit(0)
    assert fit_next_lob(none) is None and score_next_lob(None, none).count() == 0


def test_held_out_users_are_predicted_better_than_by_each_lobs_share(spark):
    root = os.path.join(data_dir(), "sf0.1")
    scored = jobs.next_lob_model(spark, root).toPandas()
    assert not scored.duplicated(["uuid", "profile_type", "lob"]).any()
    held = scored[scored.held_out == 1]
    assert 0.15 < len(held) / len(scored) < 0.25
    share = held.lob.map(scored[scored.held_out == 0].groupby("lob").searched.mean())

    def loss(p):
        return -sum(math.log(q if y else 1 - q) for q, y in zip(p, held.searched)) / len(held)

    assert loss(held.score) < 0.9 * loss(share)
    stored = PipelineModel.load(f"{table_root(spark)}/next_lob/{jobs._stream_tag(spark, root)}/trained_on=2026-03-01")
    assert len(stored.stages) == 5


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_every_cohort_user_has_one_row_per_lob(spark, folder):
    root = os.path.join(data_dir(), folder)
    users = jobs.users_scope(spark, root).select("uuid", "profile_type").distinct().count()
    assert jobs.next_lob_model(spark, root).count() == users * len(LOB_CODES)
