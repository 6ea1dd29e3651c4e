"""Propensity models of sessions and visitors, trained and scored with Spark ML.

Features use only what is known about a session: entry channel, hour and weekday
of its start, session number, duration and the number of its non-conversion
events. The label is whether the session holds a conversion. Users whose id ends
in a chosen digit are held out for scoring, so the split is by user and stable.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchcredit.operators.datadriven import channel_label
from touchcredit.schemas import CONVERSION_TYPES, ENTRY
from touchcredit.sources.sinks import write_scratch

NUMERIC = ("hour", "weekday", "session_num", "duration_s", "browse_events")


def session_features(tagged: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per session with a known user and start: features and label."""
    browse = (tagged.filter(~F.coalesce(F.col("event_type").isin(*CONVERSION_TYPES), F.lit(False)))
              .groupBy("user_id", "session_num").agg(F.count(F.lit(1)).alias("browse_events")))
    s = sessions.filter(F.col("user_id").isNotNull() & F.col("session_start").isNotNull())
    return (
        s.join(browse, ["user_id", "session_num"], "left")
        .select(
            "session_id", "user_id",
            channel_label(*[F.col(c) for c in ENTRY]).alias("channel"),
            F.hour("session_start").cast("double").alias("hour"),
            F.dayofweek("session_start").cast("double").alias("weekday"),
            F.col("session_num").cast("double").alias("session_num"),
            F.timestamp_diff("SECOND", F.col("session_start"), F.col("session_end")).cast("double").alias("duration_s"),
            F.coalesce(F.col("browse_events"), F.lit(0)).cast("double").alias("browse_events"),
            F.col("converting").cast("double").alias("label"),
        )
    )


def conversion_propensity(features: DataFrame, holdout_suffix: str = "7", seed: int = 7) -> DataFrame:
    """Train on users whose id does not end in ``holdout_suffix``; score the others."""
    held = F.col("user_id").endswith(holdout_suffix)
    train, score = features.filter(~held), features.filter(held)
    pipeline = Pipeline(stages=[
        StringIndexer(inputCol="channel", outputCol="channel_ix", handleInvalid="keep"),
        OneHotEncoder(inputCols=["channel_ix"], outputCols=["channel_vec"], handleInvalid="keep"),
        VectorAssembler(inputCols=["channel_vec", *NUMERIC], outputCol="features"),
        GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=4, seed=seed),
    ])
    model = pipeline.fit(train)
    scored = model.transform(score)
    return scored.select("session_id", vector_to_array("probability")[1].alias("score"))


def _history(moment: Column) -> list[Column]:
    """What a visitor did in the 30 and 7 days before ``moment``; ``idle_days`` is NULL without an event before it."""
    age = F.when(F.col("event_ts") < moment, F.timestamp_diff("SECOND", F.col("event_ts"), moment) / 86_400)
    counts = {
        f"{name}_{days}": F.log1p(F.count(F.when((age <= days) & kind, 1)))
        for days in (7, 30) for name, kind in (("events", F.lit(True)), ("purchases", F.col("event_type") == "purchase"),
                                               ("signups", F.col("event_type") == "signup"))
    }
    # Each of the last 30 days is a bit, so that distinct days need no shuffle of their own.
    day = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.datediff(F.to_date(moment), F.to_date("event_ts")))
    active = F.bit_count(F.coalesce(F.bit_or(F.when(age <= 30, day)), F.lit(0).cast("bigint")))
    idle = F.when(F.min(age).isNotNull(), F.log1p(F.least(F.min(age), F.lit(30.0))))
    return [*[c.alias(n) for n, c in counts.items()], F.log1p(active).alias("active_days"), idle.alias("idle_days")]


def next_buyers(events: DataFrame, moment: str, days: int = 30) -> DataFrame:
    """Chance that each visitor known at ``moment`` purchases in the ``days`` after it.

    Learned from the same number of days before ``moment``, so no later event has a part in
    any score. Without visitors to learn from, all scores are 0. The events are read once, into
    one row per visitor that holds what to learn from and what to score.
    """
    now = F.lit(moment).cast("timestamp_ntz")
    earlier = now - F.expr(f"INTERVAL {int(days)} DAYS")
    bought = F.coalesce((F.col("event_type") == "purchase") & (F.col("event_ts") >= earlier), F.lit(False))
    visitors = write_scratch(
        events.filter(F.col("user_id").isNotNull() & (F.col("event_ts") < now)).groupBy("user_id").agg(
            F.struct(*_history(now)).alias("now"), F.struct(*_history(earlier)).alias("past"), F.max(bought.cast("double")).alias("label")),
        "visitors")
    known = visitors.select("user_id", "now.*")
    past = visitors.filter("past.idle_days IS NOT NULL").select("past.*", "label")
    if past.isEmpty():
        return known.select("user_id", F.lit(0.0).alias("score"))
    features = [c for c in known.columns if c != "user_id"]
    model = LogisticRegression(regParam=0.01).fit(VectorAssembler(inputCols=features, outputCol="features").transform(past))
    # The fitted model holds its session, which can't go to the executors once it has observed a write; its numbers can.
    margin = sum((F.col(c) * float(w) for c, w in zip(features, model.coefficients)), F.lit(0.0)) + F.lit(float(model.intercept))
    return known.select("user_id", (1 / (1 + F.exp(-margin))).alias("score"))
