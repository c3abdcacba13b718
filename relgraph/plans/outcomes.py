"""Learning which introductions lead to a meeting.

Each past introduction attempt names a requester, an introducer and a target,
and whether a meeting was booked. The features describe the tie between the
introducer and the target (recorded ties and their costs) and their contact
history before the request. Scores are cross-fitted: the rows are split into
folds by a hash of the attempt id, and each fold is scored by a logistic
regression fitted on the labelled rows of the other folds, so no labelled
row is scored by a model that saw its label.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relgraph.plans.feeds import (
    MEETING, first_delivery, normalised_channel, pair_columns, plausible_duration,
)
from relgraph.runtime import cut_lineage
from relgraph.sources.tables import read_table

FOLDS = 5
# Relationship kinds of recorded ties, each counted as its own feature.
TIE_KINDS = ("COLLEAGUE", "FRIEND", "EX_COLLEAGUE", "MET_AT", "ALUMNI", "BOARD")
FEATURES = [
    "has_tie", "tie_rows", "min_cost", "mean_cost",
    *[f"kind_{k.lower()}" for k in TIE_KINDS],
    "log_events", "log_meetings", "log_minutes", "recency", "ever_met",
]


def attempt_features(outcomes: DataFrame, ties: DataFrame, interactions: DataFrame) -> DataFrame:
    """One feature row per attempt from its introducer-target tie and contact history."""
    attempts = outcomes.select(
        "attempt_id", "requested_at", "meeting_booked",
        *pair_columns("introducer_id", "target_id"),
    )
    tie_stats = ties.groupBy(*pair_columns()).agg(
        F.count("*").alias("tie_rows"),
        F.min("strength").alias("min_cost"),
        F.avg("strength").alias("mean_cost"),
        *[F.count_if(F.col("rel") == k).alias(f"kind_{k.lower()}") for k in TIE_KINDS],
    )
    events = first_delivery(interactions.select("event_id", "ts", "ingested_at", "src", "dst", "channel", "duration_min"))
    contact = events.select(
        *pair_columns(), "ts",
        (normalised_channel(F.col("channel")) == MEETING).cast("int").alias("_meeting"),
        plausible_duration(F.col("duration_min")).alias("_minutes"),
    )
    pair_keys = attempts.select("node_a", "node_b").distinct()
    history = (
        attempts.select("attempt_id", "requested_at", "node_a", "node_b")
        .join(contact.join(pair_keys, ["node_a", "node_b"], "left_semi"), ["node_a", "node_b"])
        .where(F.col("ts") < F.col("requested_at"))
        .groupBy("attempt_id")
        .agg(
            F.count("*").alias("events"),
            F.sum("_meeting").alias("meetings"),
            F.coalesce(F.sum("_minutes"), F.lit(0)).alias("minutes"),
            F.max("ts").alias("last_ts"),
        )
    )
    x = attempts.join(tie_stats, ["node_a", "node_b"], "left").join(history, "attempt_id", "left")
    days = (F.unix_micros("requested_at") - F.unix_micros("last_ts")) / F.lit(86_400_000_000.0)
    return x.select(
        "attempt_id", "meeting_booked",
        F.col("tie_rows").isNotNull().cast("double").alias("has_tie"),
        F.coalesce("tie_rows", F.lit(0)).cast("double").alias("tie_rows"),
        F.coalesce("min_cost", F.lit(6)).cast("double").alias("min_cost"),
        F.coalesce("mean_cost", F.lit(6.0)).cast("double").alias("mean_cost"),
        *[F.coalesce(f"kind_{k.lower()}", F.lit(0)).cast("double").alias(f"kind_{k.lower()}")
          for k in TIE_KINDS],
        F.log1p(F.coalesce("events", F.lit(0))).alias("log_events"),
        F.log1p(F.coalesce("meetings", F.lit(0))).alias("log_meetings"),
        F.log1p(F.coalesce("minutes", F.lit(0))).alias("log_minutes"),
        F.coalesce(F.exp(-days / F.lit(90.0)), F.lit(0.0)).alias("recency"),
        (F.coalesce("meetings", F.lit(0)) > 0).cast("double").alias("ever_met"),
    )


def cross_fitted_scores(features: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``attempt_id, score``: each fold scored by a model fitted on the other folds."""
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(
        features.withColumn("_fold", F.pmod(F.xxhash64("attempt_id"), F.lit(folds)))
    )
    assembled = cut_lineage(assembled)
    scored = []
    for k in range(folds):
        train = assembled.where((F.col("_fold") != k) & F.col("meeting_booked").isNotNull())
        test = assembled.where(F.col("_fold") == k)
        scaler = StandardScaler(inputCol="_raw", outputCol="features").fit(train)
        model = LogisticRegression(
            featuresCol="features", labelCol="label", regParam=0.01, maxIter=100
        ).fit(scaler.transform(train.withColumn("label", F.col("meeting_booked").cast("double"))))
        out = model.transform(scaler.transform(test))
        scored.append(out.select("attempt_id", vector_to_array("probability")[1].alias("score")))
    return reduce(DataFrame.unionByName, scored)


def tie_outcome_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of a booked meeting for every introduction attempt, cross-fitted."""
    feats = attempt_features(
        read_table(spark, data_dir, "intro_outcomes"),
        read_table(spark, data_dir, "intro_ties"),
        read_table(spark, data_dir, "interactions"),
    )
    return cross_fitted_scores(feats)


def roc_auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``score`` against ``meeting_booked`` (labelled rows)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    df = scored.join(labels.where(F.col("meeting_booked").isNotNull()), "attempt_id").select(
        F.col("score").alias("rawPrediction"), F.col("meeting_booked").cast("double").alias("label")
    )
    return BinaryClassificationEvaluator(metricName="areaUnderROC").evaluate(df)


def introducer_success_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per introducer: attempts, those with a known outcome, booked meetings, and their rate.

    An outcome other than 0 or 1 is unknown and never changes the rate, which
    is NULL for introducers without a known outcome.
    """
    booked = F.col("meeting_booked")
    return (
        read_table(spark, data_dir, "intro_outcomes").groupBy("introducer_id")
        .agg(
            F.count("*").alias("attempts"),
            F.count_if(booked.isin(0, 1)).alias("known"),
            F.count_if(booked == 1).alias("booked"),
        )
        .withColumn("success_rate", F.when(F.col("known") > 0, F.col("booked") / F.col("known")))
    )


INTRODUCER_SUCCESS_RATES_SQL = """
SELECT introducer_id, count(*) AS attempts, count(*) FILTER (meeting_booked IN (0, 1)) AS known,
       count(*) FILTER (meeting_booked = 1) AS booked,
       count(*) FILTER (meeting_booked = 1) / nullif(count(*) FILTER (meeting_booked IN (0, 1)), 0) AS success_rate
FROM intro_outcomes GROUP BY introducer_id
"""


def contact_before(attempts: DataFrame, interactions: DataFrame) -> DataFrame:
    """``attempts`` with the contact between introducer and target known when each was made.

    An event is known once it has both happened and arrived, so it is placed at
    the later of the two times. Attempts and events of a pair of nodes then form
    one timeline, and running totals along it give every attempt its history
    without joining each attempt to each event.
    """
    asked = attempts.select(*pair_columns("introducer_id", "target_id")).distinct()
    events = first_delivery(interactions.select("event_id", "ts", "ingested_at", "src", "dst", "channel", "duration_min"))
    known = (
        events.where(F.col("src") != F.col("dst")).select(
            *pair_columns(), F.greatest("ts", "ingested_at").alias("at"), F.lit(1).alias("contact"),
            (normalised_channel(F.col("channel")) == MEETING).cast("int").alias("meeting"),
            plausible_duration(F.col("duration_min")).alias("minute"), "ts",
        )
        .join(asked, ["node_a", "node_b"], "left_semi")
    )
    line = attempts.select(
        *pair_columns("introducer_id", "target_id"), F.col("requested_at").alias("at"), F.lit(0).alias("contact"),
        F.struct(*attempts.columns).alias("attempt"),
    ).unionByName(known, allowMissingColumns=True)
    # At equal times the attempt comes first: it doesn't see the event.
    so_far = Window.partitionBy("node_a", "node_b").orderBy("at", "contact").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).cast("long")
    return line.select(
        "attempt", total("contact").alias("contacts"), total("meeting").alias("meetings"),
        total("minute").alias("minutes"), F.max("ts").over(so_far).alias("last_contact"),
    ).where(F.col("attempt").isNotNull()).select("attempt.*", "contacts", "meetings", "minutes", "last_contact")


def attempt_contact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was on record about introducer and target when each introduction was requested.

    Models learned from these rows never look ahead: an event that happens or
    arrives later changes none of them.
    """
    attempts = read_table(spark, data_dir, "intro_outcomes").select(
        "attempt_id", "requested_at", "introducer_id", "target_id", "meeting_booked"
    )
    by_time = Window.partitionBy("introducer_id").orderBy("requested_at")
    counted = attempts.withColumn("earlier_requests", (F.rank().over(by_time) - 1).cast("long"))
    return contact_before(counted, read_table(spark, data_dir, "interactions")).select(
        "attempt_id", "requested_at", "introducer_id", "target_id", "contacts", "meetings", "minutes",
        "last_contact", "earlier_requests", "meeting_booked",
    )


ATTEMPT_CONTACT_HISTORY_SQL = """
WITH e AS (SELECT * FROM interactions
           QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1)
SELECT a.attempt_id, a.requested_at, a.introducer_id, a.target_id, count(e.event_id) AS contacts,
       count(*) FILTER (upper(trim(e.channel)) = 'MEETING') AS meetings,
       coalesce(sum(e.duration_min) FILTER (e.duration_min > 0 AND e.duration_min <= 1440), 0) AS minutes,
       max(e.ts) AS last_contact,
       (SELECT count(*) FROM intro_outcomes b
        WHERE b.introducer_id = a.introducer_id AND b.requested_at < a.requested_at) AS earlier_requests,
       a.meeting_booked
FROM intro_outcomes a LEFT JOIN e
  ON least(e.src, e.dst) = least(a.introducer_id, a.target_id)
 AND greatest(e.src, e.dst) = greatest(a.introducer_id, a.target_id)
 AND e.src <> e.dst AND e.ts < a.requested_at AND e.ingested_at < a.requested_at
GROUP BY ALL
"""
