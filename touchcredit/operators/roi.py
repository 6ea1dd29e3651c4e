"""Daily credit by channel, the spend join and return-on-spend ratios."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions.numbers import exact_ratio

KEYS = ("date", "utm_source", "utm_medium", "utm_campaign")
DAILY_COLUMNS = KEYS + ("conversions", "customers", "revenue")
ROI_COLUMNS = DAILY_COLUMNS + ("cost", "cpa", "cac", "roas")


def daily_channel_credit(credits: DataFrame, by_model: bool = False) -> DataFrame:
    """Sum one model's credit per conversion date and channel (NULL is a value of its own).

    ``customers`` is fractional purchase credit (sum of weight over purchases), not a
    count of people. With ``by_model`` the model column is kept as a grouping key.
    """
    group = (["model"] if by_model else []) + list(KEYS)
    purchase_weight = F.when(F.col("conversion_type") == "purchase", F.col("weight"))
    return credits.groupBy(*group).agg(
        F.sum("credit_conversions").cast(schemas.SUM_CONVERSIONS).alias("conversions"),
        F.coalesce(F.sum(purchase_weight), F.lit(0)).cast(schemas.SUM_CONVERSIONS).alias("customers"),
        F.sum("credit_revenue").cast(schemas.SUM_REVENUE).alias("revenue"),
    )


def sum_spend(spend: DataFrame) -> DataFrame:
    """Spend lines summed per date and channel (map-side partial sums)."""
    return spend.groupBy(*KEYS).agg(F.sum("cost").cast(schemas.SUM_COST).alias("cost"))


def attach_spend(daily: DataFrame, spend: DataFrame, aggregate_spend: bool = False) -> DataFrame:
    """Same-day, same-channel cost for each credit row under plain equality, else 0.

    By default every matching spend line yields its own row carrying the full credit
    (spend has no key). With ``aggregate_spend`` lines are summed per key first, so
    each credit row appears once. Lines with any NULL key part never match; the join
    planner drops them before the shuffle. The join strategy is left to AQE, which
    broadcasts a side only once its measured size is under the broadcast threshold.
    """
    lines = sum_spend(spend) if aggregate_spend else spend.select(*KEYS, F.col("cost").cast(schemas.SUM_COST))
    joined = daily.join(lines, list(KEYS), "left")
    return joined.select(*DAILY_COLUMNS, F.coalesce(F.col("cost"), F.lit(0).cast(schemas.SUM_COST))
                         .cast(schemas.SUM_COST).alias("cost"))


def with_ratios(df: DataFrame) -> DataFrame:
    """Add cpa = cost/conversions, cac = cost/customers, roas = revenue/cost (exact, 4 places)."""
    return df.select(
        *[c for c in df.columns if c not in ("cpa", "cac", "roas")],
        exact_ratio(F.col("cost"), F.col("conversions")).alias("cpa"),
        exact_ratio(F.col("cost"), F.col("customers")).alias("cac"),
        exact_ratio(F.col("revenue"), F.col("cost")).alias("roas"),
    )


def channel_roi(daily: DataFrame, spend: DataFrame, aggregate_spend: bool = False) -> DataFrame:
    """ROI rows per date and channel: the channel_roi mart (and v_roi view)."""
    return with_ratios(attach_spend(daily, spend, aggregate_spend)).select(*ROI_COLUMNS)


def rollup(roi: DataFrame, by: list[str] | tuple[str, ...],
           measures=("conversions", "customers", "revenue", "cost"),
           ratios=("cpa", "cac", "roas")) -> DataFrame:
    """Exact sums of ROI measures per group, with ratios of the sums (never averages)."""
    types = {"conversions": schemas.SUM_CONVERSIONS, "customers": schemas.SUM_CONVERSIONS,
             "revenue": schemas.SUM_REVENUE, "cost": schemas.SUM_COST}
    aggs = [F.coalesce(F.sum(m), F.lit(0)).cast(types[m]).alias(m) for m in measures]
    out = roi.groupBy(*by).agg(*aggs) if by else roi.agg(*aggs)
    formulas = {
        "cpa": lambda: exact_ratio(F.col("cost"), F.col("conversions")),
        "cac": lambda: exact_ratio(F.col("cost"), F.col("customers")),
        "roas": lambda: exact_ratio(F.col("revenue"), F.col("cost")),
    }
    return out.select(*by, *measures, *[formulas[r]().alias(r) for r in ratios])
