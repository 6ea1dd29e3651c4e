"""Report aggregates over journeys, credit and ROI rows.

All sums are exact decimals; ratios of sums use ``exact_ratio``. Reports that rank
(top paths, heavy users) keep their limit because the ranking is the report.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions.channels import canonical_text
from touchcredit.functions.dates import week_start
from touchcredit.operators import roi
from touchcredit.schemas import CANONICAL_EVENT_TYPES, CONVERSION_TYPES, MODELS, UTM



def _zero_money() -> Column:
    return F.lit(0).cast(schemas.SUM_MONEY)


def _is_conversion(col: str = "event_type") -> Column:
    return F.col(col).isin(*CONVERSION_TYPES)


def _purchase_revenue(type_col: str = "event_type") -> Column:
    return F.when(F.col(type_col) == "purchase", F.coalesce(F.col("revenue"), F.lit(0).cast(schemas.MONEY)))


def channel_traffic_daily(events: DataFrame) -> DataFrame:
    """Events, distinct users, conversion events and purchase revenue per day, source and medium."""
    return (
        events.filter(F.col("event_ts").isNotNull())
        .groupBy(F.to_date("event_ts").alias("date"), "utm_source", "utm_medium")
        .agg(
            F.count(F.lit(1)).alias("events"),
            F.countDistinct("user_id").alias("users"),
            F.count(F.when(_is_conversion(), 1)).alias("conversions"),
            F.coalesce(F.sum(_purchase_revenue()), _zero_money()).cast(schemas.SUM_MONEY).alias("revenue"),
        )
    )


def session_conversion_rate(sessions: DataFrame) -> DataFrame:
    """Share of sessions per entry channel that hold a conversion."""
    return (
        sessions.groupBy(*schemas.ENTRY)
        .agg(F.count(F.lit(1)).alias("sessions"),
             F.count(F.when(F.col("converting"), 1)).alias("converting_sessions"))
        .withColumn("conversion_rate", F.col("converting_sessions").cast("double") / F.col("sessions"))
    )


def session_funnel(sessions: DataFrame) -> DataFrame:
    """Per entry channel: sessions, and those with a page view, a signup and a purchase."""
    return (
        sessions.groupBy(*schemas.ENTRY)
        .agg(F.count(F.lit(1)).alias("sessions"),
             F.count(F.when(F.col("has_view"), 1)).alias("view_sessions"),
             F.count(F.when(F.col("has_signup"), 1)).alias("signup_sessions"),
             F.count(F.when(F.col("has_purchase"), 1)).alias("purchase_sessions"))
        .withColumn("purchase_rate", F.col("purchase_sessions").cast("double") / F.col("sessions"))
    )


def conversion_path_lengths(conversions: DataFrame) -> DataFrame:
    """Histogram of touch counts; no touchpoint rows are needed, only each conversion's n."""
    return (
        conversions.filter(F.col("total_touches").isNotNull())
        .groupBy("total_touches")
        .agg(F.count(F.lit(1)).alias("conversions"),
             F.count(F.when(F.col("conversion_type") == "purchase", 1)).alias("purchases"),
             F.sum(F.coalesce(F.col("revenue"), F.lit(0).cast(schemas.MONEY))).cast(schemas.SUM_MONEY).alias("revenue"))
    )


def top_conversion_paths(lists: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` most frequent source sequences ('a > b > c') leading to a conversion.

    Paths are read off each conversion's ordered touch list; no touch rows are
    exploded or regrouped.
    """
    path = F.array_join(F.transform("_touches", lambda t: F.coalesce(t["utm_source"], F.lit("(none)"))), " > ")
    paths = lists.select(path.alias("path")).groupBy("path").agg(F.count(F.lit(1)).alias("conversions"))
    total = paths.select(F.sum("conversions")).scalar()
    ranked = paths.orderBy(F.desc("conversions"), F.asc("path")).limit(top)
    w = Window.orderBy(F.desc("conversions"), F.asc("path"))
    return ranked.select(
        F.row_number().over(w).cast("int").alias("rank"), "path", "conversions",
        (F.col("conversions").cast("double") / total.cast("double")).alias("share"),
    )


def assisted_conversions(marks: DataFrame) -> DataFrame:
    """Per channel: conversions it opened, closed, and assisted from before the last touch.

    A channel assists every conversion whose last touch comes after the channel's first
    session, so each user's first session of a channel meets the conversions, not every session.
    """
    converted = marks.filter("converts")
    ends = [converted.select(F.col(touch).alias("channel"), F.lit(touch).alias("role"), F.lit(1).cast("bigint").alias("n"))
            for touch in ("first_touch", "last_touch")]
    began = marks.filter("is_session_start").groupBy("user_id", "channel").agg(F.min("session_num").alias("_began"))
    lengths = converted.groupBy("user_id", "sessions_by_ts").agg(F.count(F.lit(1)).alias("n"))
    assists = began.join(lengths, "user_id").filter(F.col("_began") < F.col("sessions_by_ts")).select("channel", F.lit("assists").alias("role"), "n")
    roles = ends[0].unionByName(ends[1]).unionByName(assists)
    out = roles.groupBy("channel").agg(*(F.coalesce(F.sum(F.when(F.col("role") == r, F.col("n"))), F.lit(0)).alias(r)
                                         for r in ("first_touch", "last_touch", "assists")))
    return out.select("channel.*", "first_touch", "last_touch", "assists",
                      F.when(F.col("last_touch") > 0, F.col("assists").cast("double") / F.col("last_touch")).alias("assist_ratio"))


def lower_median(values: DataFrame, keys: list[str], value: str, accuracy: int = 10_000) -> DataFrame:
    """Per group, the smallest value with at least half of the group's values at or below it.

    Exact without holding a group in one task: a rank-bounded quantile summary
    (``percentile_approx``, rank error at most n / accuracy) brackets the target rank
    r = ceil(n / 2) between two values lo <= median <= hi. Values below lo are only
    counted; values inside [lo, hi] -- about 4n / accuracy of them -- are collapsed
    to (value, count) and ranked exactly, continuing from the count below lo.
    """
    eps = 2.0 / accuracy
    alias = {k: f"_key{i}" for i, k in enumerate(keys)}
    stats = values.groupBy(*keys).agg(
        F.count(value).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - eps), min(1.0, 0.5 + eps)], accuracy).alias("_b"))
    stats = stats.select(*[F.col(k).alias(a) for k, a in alias.items()], "_n",
                         F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    on = [F.col(k).eqNullSafe(F.col(a)) for k, a in alias.items()]
    tagged = values.join(stats, on, "inner").select(*keys, value, "_n", "_lo", "_hi")
    below = (tagged.filter(F.col(value) < F.col("_lo")).groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("_below"))
             .select(*[F.col(k).alias(a) for k, a in alias.items()], "_below"))
    window_vals = (tagged.filter((F.col(value) >= F.col("_lo")) & (F.col(value) <= F.col("_hi")))
                   .groupBy(*keys, value, "_n").agg(F.count(F.lit(1)).alias("_c")))
    cand = (window_vals.join(below, on, "left")
            .select(*keys, value, "_n", "_c", F.coalesce(F.col("_below"), F.lit(0)).alias("_below")))
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = cand.withColumn("_run", F.col("_below") + F.sum("_c").over(w))
    return (ranked.filter(F.col("_run") * 2 >= F.col("_n"))
            .groupBy(*keys).agg(F.min(value).alias("median_" + value)))


def time_to_conversion(first_touch: DataFrame) -> DataFrame:
    """Hours from the first touch's session start to conversion, per first-touch channel."""
    micros = F.timestamp_diff("MICROSECOND", F.col("session_start"), F.col("conversion_ts"))
    hours = first_touch.select(*UTM, (micros.cast("double") / F.lit(3_600_000_000.0)).alias("hours"))
    stats = hours.groupBy(*UTM).agg(F.count(F.lit(1)).alias("conversions"),
                                    F.avg("hours").alias("mean_hours"), F.max("hours").alias("max_hours"))
    med = lower_median(hours, list(UTM), "hours")
    joined = stats.join(med, [stats[c].eqNullSafe(med[c]) for c in UTM], "inner")
    return joined.select(*[stats[c] for c in UTM], "conversions", "median_hours", "mean_hours", "max_hours")


def customer_revenue_summary(conversions: DataFrame) -> DataFrame:
    """Per user: purchases, signups, net purchase revenue, first and last conversion time."""
    return (
        conversions.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.count(F.when(F.col("conversion_type") == "purchase", 1)).alias("purchases"),
             F.count(F.when(F.col("conversion_type") == "signup", 1)).alias("signups"),
             F.coalesce(F.sum(_purchase_revenue("conversion_type")), _zero_money()).cast(schemas.SUM_MONEY).alias("revenue"),
             F.min("event_ts").alias("first_conversion_ts"),
             F.max("event_ts").alias("last_conversion_ts"))
    )


def unattributed_conversions(events: DataFrame) -> DataFrame:
    """Conversions among keyed events that have no touch, with the reason (no user, or no time)."""
    return (
        events.filter(_is_conversion() & (F.col("user_id").isNull() | F.col("event_ts").isNull()))
        .select(F.col("event_id").alias("conversion_id"), "user_id", "event_ts", F.col("event_type").alias("conversion_type"),
                "revenue", F.when(F.col("user_id").isNull(), "no_user").otherwise("no_time").alias("reason"))
    )


def unattributed_spend(spend: DataFrame, daily: DataFrame) -> DataFrame:
    """Dated spend per date and channel that no credit row matches under plain equality."""
    grouped = (spend.filter(F.col("date").isNotNull()).groupBy(*roi.KEYS)
               .agg(F.sum("cost").cast(schemas.SUM_COST).alias("cost"),
                    F.count(F.lit(1)).alias("spend_lines")))
    return grouped.join(daily.select(*roi.KEYS), list(roi.KEYS), "left_anti")


def spend_daily_totals(spend: DataFrame) -> DataFrame:
    """Cost, line count and negative-line count per date and channel, as delivered."""
    return spend.groupBy(*roi.KEYS).agg(
        F.sum("cost").cast(schemas.SUM_COST).alias("cost"),
        F.count(F.lit(1)).alias("spend_lines"),
        F.count(F.when(F.col("cost") < 0, 1)).alias("negative_lines"),
    )


def model_credit_reconciliation(view: DataFrame) -> DataFrame:
    """Per model: distinct conversions credited and the credit sums (they should agree)."""
    per_conv = view.groupBy("model", "conversion_id").agg(
        F.sum("credit_conversions").alias("_cc"), F.sum("credit_revenue").alias("_cr"))
    return per_conv.groupBy("model").agg(
        F.count(F.lit(1)).alias("conversions"),
        F.sum("_cc").cast(schemas.SUM_CONVERSIONS).alias("credit_conversions"),
        F.sum("_cr").cast(schemas.SUM_REVENUE).alias("credit_revenue"),
    )


def model_comparison(daily: DataFrame) -> DataFrame:
    """Credited conversions and revenue per campaign, one column pair per model, from daily credit by model."""
    sums = {"conversions": schemas.SUM_CONVERSIONS, "revenue": schemas.SUM_REVENUE}
    return daily.groupBy("utm_campaign").agg(*(
        F.coalesce(F.sum(F.when(F.col("model") == m, F.col(c))), F.lit(0)).cast(t).alias(f"{m}_{c}") for m in MODELS for c, t in sums.items()))


def linear_vs_position(daily: DataFrame) -> DataFrame:
    """Per campaign: credited conversions under linear and position-based weights, and the gap."""
    linear = F.col("model") == "linear"
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast(schemas.SUM_CONVERSIONS)
    # Signed values are summed: subtracting two decimal(38,18) sums would cost a digit.
    return daily.groupBy("utm_campaign").agg(
        total(F.when(linear, F.col("conversions"))).alias("linear_conversions"),
        total(F.when(~linear, F.col("conversions"))).alias("position_conversions"),
        total(F.when(linear, -F.col("conversions")).otherwise(F.col("conversions"))).alias("delta"))


def weekly_channel_roi(roi_rows: DataFrame) -> DataFrame:
    """ROI rolled up to Monday-starting weeks per channel."""
    return roi.rollup(roi_rows.withColumn("week", week_start(F.col("date"))), ["week", *UTM])


def kpi_summary(roi_rows: DataFrame) -> DataFrame:
    return roi.rollup(roi_rows, [])


def cpa_by_campaign(roi_rows: DataFrame) -> DataFrame:
    return roi.rollup(roi_rows, ["utm_campaign"], measures=("cost", "conversions"), ratios=("cpa",))


def roas_over_time(roi_rows: DataFrame) -> DataFrame:
    return roi.rollup(roi_rows, ["date"], measures=("revenue", "cost"), ratios=("roas",))


def spend_efficiency(roi_rows: DataFrame) -> DataFrame:
    return roi.rollup(roi_rows, ["utm_campaign"], measures=("cost", "revenue", "conversions"), ratios=())


def filter_report(df: DataFrame, start: dt.date | str | None = None, end: dt.date | str | None = None,
                  sources=None, mediums=None, campaigns=None, date_col: str = "date") -> DataFrame:
    """Slice report rows by an inclusive date range and channel sets (exact matches).

    Apply it to finished ROI or attribution rows so journeys are built from all events.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(date_col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(date_col) <= F.lit(end).cast("date"))
    for col, values in (("utm_source", sources), ("utm_medium", mediums), ("utm_campaign", campaigns)):
        if values is not None:
            cond = cond & F.col(col).isin(*values)
    return df.filter(cond)


def nonstandard_event_types(events: DataFrame) -> DataFrame:
    """Event types other than page_view, signup and purchase (NULL included)."""
    return (
        events.filter(F.col("event_type").isNull() | ~F.col("event_type").isin(*CANONICAL_EVENT_TYPES))
        .groupBy("event_type")
        .agg(F.count(F.lit(1)).alias("events"), F.count("revenue").alias("with_revenue"),
             F.countDistinct("user_id").alias("users"))
    )


def offcanon_values(df: DataFrame, table: str, columns=UTM) -> DataFrame:
    """Values that differ from their trimmed, lower-cased form, with row counts."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    return (
        df.select(cells.alias("_cell"))
        .select("_cell.column_name", "_cell.value")
        .filter(F.col("value").isNotNull() & (F.col("value") != canonical_text(F.col("value"))))
        .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(table).alias("source_table"), "column_name", "value",
                canonical_text(F.col("value")).alias("canonical"), "rows")
    )


def new_vs_returning_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions per day and entry source split by whether it is the user's first day."""
    s = (sessions.filter(F.col("user_id").isNotNull() & F.col("session_start").isNotNull())
         .select("user_id", "entry_source", F.to_date("session_start").alias("date")))
    first = s.groupBy("user_id").agg(F.min("date").alias("_first_date"))
    tagged = s.join(first, "user_id").withColumn("_new", F.col("date") == F.col("_first_date"))
    return tagged.groupBy("date", "entry_source").agg(
        F.count(F.when(F.col("_new"), 1)).alias("new_sessions"),
        F.count(F.when(~F.col("_new"), 1)).alias("returning_sessions"),
        F.countDistinct(F.when(F.col("_new"), F.col("user_id"))).alias("new_users"),
    )
