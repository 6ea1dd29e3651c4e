"""Attribution models over touchpoints.

Weights are exact decimals with 18 places (decimal(19,18)); credited revenue is
weight x revenue as decimal(38,22), which is exact. NULL revenue counts as 0. Every
model output keeps ``date`` (the conversion's calendar day) and ``conversion_type``
as context columns so downstream reports need no join back to the conversions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions.numbers import linear_weight_units, position_weight_units, weight_from_units

CREDIT_COLUMNS = ("conversion_id", "model", "utm_source", "utm_medium", "utm_campaign",
                  "weight", "credit_conversions", "credit_revenue")
VIEW_COLUMNS = ("conversion_id", "model", "date", "utm_source", "utm_medium", "utm_campaign",
                "weight", "credit_conversions", "credit_revenue")


def _credit(touches: DataFrame, model: str, weight) -> DataFrame:
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast(schemas.MONEY))
    return touches.select(
        "conversion_id",
        F.lit(model).alias("model"),
        F.to_date("conversion_ts").alias("date"),
        "utm_source", "utm_medium", "utm_campaign",
        weight.alias("weight"),
        weight.alias("credit_conversions"),
        (weight * revenue).cast(schemas.CREDIT_REVENUE).alias("credit_revenue"),
        "conversion_type", "touch_order", "total_touches", "conversion_ts", "session_start", "user_id",
    )


def single_touch(touch: DataFrame, model: str) -> DataFrame:
    """First- or last-touch credit from the one chosen touch per conversion."""
    return _credit(touch, model, F.lit(1).cast(schemas.WEIGHT))


def position_based(touches: DataFrame) -> DataFrame:
    """U-shaped credit: 40% first, 40% last, 20% shared by the middle; one row per touch."""
    units = position_weight_units(F.col("touch_order"), F.col("total_touches"))
    return _credit(touches, "position_based", weight_from_units(units))


def linear(touches: DataFrame) -> DataFrame:
    """Equal credit 1/n for each of the n touches."""
    return _credit(touches, "linear", weight_from_units(linear_weight_units(F.col("total_touches"))))


def time_decay(touches: DataFrame, half_life_days: float = 7.0) -> DataFrame:
    """Credit proportional to 2^(-d / half_life) where d is days from touch to conversion.

    The normaliser is a sum over the conversion's touches (one window partition per
    conversion, so a heavy user's conversions still spread over many tasks).
    """
    micros = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("conversion_ts"))
    days = micros.cast("double") / F.lit(86_400_000_000.0)
    scored = touches.withColumn("_score", F.pow(F.lit(2.0), -days / F.lit(float(half_life_days))))
    weighted = scored.withColumn("_w", F.col("_score") / F.sum("_score").over(Window.partitionBy("conversion_id")))
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast(schemas.MONEY)).cast("double")
    return weighted.select(
        "conversion_id", "touch_order",
        F.lit("time_decay").alias("model"),
        "utm_source", "utm_medium", "utm_campaign",
        F.col("_w").alias("weight"),
        F.col("_w").alias("credit_conversions"),
        (F.col("_w") * revenue).alias("credit_revenue"),
        F.to_date("conversion_ts").alias("date"),
        "conversion_type",
    )


def stacked_models(touches: DataFrame) -> DataFrame:
    """First-touch, last-touch and position-based credit in one pass over the touches.

    Each touch row emits its position-based entry, plus a first-touch entry when it
    is touch 1 and a last-touch entry when it is touch n, via ``explode`` of a small
    array. The result equals the union of the three models but reads the touches once.
    """
    units = position_weight_units(F.col("touch_order"), F.col("total_touches"))
    one = F.lit(1).cast(schemas.WEIGHT)

    def entry(model, w):
        return F.struct(F.lit(model).alias("model"), w.alias("weight"))

    entries = F.array(
        F.when(F.col("touch_order") == 1, entry("first_touch", one)),
        F.when(F.col("touch_order") == F.col("total_touches"), entry("last_touch", one)),
        entry("position_based", weight_from_units(units)),
    )
    revenue = F.coalesce(F.col("revenue"), F.lit(0).cast(schemas.MONEY))
    exploded = touches.select("*", F.explode(entries).alias("_m")).filter(F.col("_m").isNotNull())
    return exploded.select(
        "conversion_id", F.col("_m.model").alias("model"), F.to_date("conversion_ts").alias("date"),
        "utm_source", "utm_medium", "utm_campaign",
        F.col("_m.weight").alias("weight"), F.col("_m.weight").alias("credit_conversions"),
        (F.col("_m.weight") * revenue).cast(schemas.CREDIT_REVENUE).alias("credit_revenue"),
        "conversion_type",
    )


def attribution_view(first: DataFrame, last: DataFrame, position: DataFrame) -> DataFrame:
    """The three models stacked (bag union), dated by the conversion."""
    cols = list(VIEW_COLUMNS) + ["conversion_type"]
    return first.select(*cols).unionByName(last.select(*cols)).unionByName(position.select(*cols))
