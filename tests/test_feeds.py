import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from relgraph.plans import outcomes
from relgraph.sources.tables import read_table


def test_outcome_features_count_a_redelivered_event_once(spark):
    at = lambda day: dt.datetime(2026, 1, day)
    events = [(1, at(1), at(1)), (1, at(1), at(3)), (1, at(1), at(3)), (2, at(2), at(2)), (3, at(9), at(9))]
    interactions = spark.createDataFrame(
        [(e, ts, got, "a", "b", "MEETING", 10) for e, ts, got in events],
        "event_id long, ts timestamp, ingested_at timestamp, src string, dst string, channel string, duration_min int",
    )
    attempts = spark.createDataFrame(
        [(7, at(5), "s", "b", "a", 1)],
        "attempt_id long, requested_at timestamp, requester_id string, introducer_id string, target_id string, meeting_booked int",
    )
    ties = spark.createDataFrame([("a", "b", "FRIEND", 2)], "src string, dst string, rel string, strength int")
    row = outcomes.attempt_features(attempts, ties, interactions).first()
    assert [round(math.expm1(row[c])) for c in ("log_events", "log_meetings", "log_minutes")] == [2, 2, 20]


def test_outcome_model_quality(spark, data_root):
    d = f"{data_root}/sf0.01"
    scores = outcomes.tie_outcome_model(spark, d)
    labels = read_table(spark, d, "intro_outcomes")
    assert scores.count() == labels.count()
    assert scores.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert outcomes.roc_auc(scores, labels) >= 0.75
