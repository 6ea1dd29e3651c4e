"""Named jobs over a data folder: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the canonical tables (``web_events``, ``ad_spend``) and the raw
exports (``event_export``, ``spend_export``) as ``<name>.parquet``. Every job reads
whole tables; results are lazy DataFrames with the job's documented output columns.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions.dates import week_start
from touchcredit.operators import attribution, normalize, propensity, reports, roi
from touchcredit.operators.keys import event_key_violations as _key_violations
from touchcredit.operators.keys import keyed_events
from touchcredit.operators.running_credit import daily_credit_by_model as _by_model
from touchcredit.operators.sessions import assign_sessions as _assign_sessions
from touchcredit.operators.sessions import SESSION_COLUMNS
from touchcredit.operators.sessions import user_sessions as _user_sessions
from touchcredit.operators.touchpoints import CONVERSION_COLUMNS, TOUCHPOINT_COLUMNS
from touchcredit.plans import marts, monthly
from touchcredit.plans.journeys import Journeys
from touchcredit.streaming import jobs as streaming
from touchcredit.sources import exports
from touchcredit.sources.sinks import latest_complete, replace_csv, replace_table, scratch_path, target_path, write_scratch
from touchcredit.sources.tables import ad_spend, table_path, web_events

log = logging.getLogger(__name__)

UTM = list(schemas.UTM)


def _j(spark: SparkSession, data_dir: str) -> Journeys:
    return Journeys.from_tables(spark, data_dir)


# --- keys and loading -------------------------------------------------------------

def event_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """event_id values that break the raw events key (NULL, or on several rows)."""
    return _key_violations(web_events(spark, data_dir))


def keyed_web_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw events table: repeats loaded once, key violations withheld."""
    return keyed_events(web_events(spark, data_dir))


# --- sessions and conversions -----------------------------------------------------

def flag_session_starts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed event with whether it opens a new session of its user."""
    return _j(spark, data_dir).tagged.select("event_id", "user_id", "event_ts", "utm_campaign", "is_session_start")


def assign_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each keyed event with its session number and id."""
    return _j(spark, data_dir).tagged.select("event_id", "user_id", "event_ts", "session_num", "session_id")


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sessions mart: bounds and entry channel per session."""
    return _j(spark, data_dir).sessions.select(*SESSION_COLUMNS)


def conversion_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversions mart: signups and purchases with their session."""
    return _j(spark, data_dir).conversions.select(*CONVERSION_COLUMNS)


def conversion_touchpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The touchpoints mart: each conversion paired with its earlier-or-same sessions."""
    return _j(spark, data_dir).touches.select(*TOUCHPOINT_COLUMNS)


# --- attribution models -----------------------------------------------------------

def first_touch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All credit to each conversion's earliest touch."""
    return _j(spark, data_dir).first_touch.select(*attribution.CREDIT_COLUMNS)


def last_touch_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """All credit to each conversion's latest touch."""
    return _j(spark, data_dir).last_touch.select(*attribution.CREDIT_COLUMNS)


def position_based_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """U-shaped 40/20/40 credit, one row per touch."""
    return _j(spark, data_dir).position_based.select(*attribution.CREDIT_COLUMNS)


def linear_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal credit for every touch of a conversion."""
    return attribution.linear(_j(spark, data_dir).touches).select(*attribution.CREDIT_COLUMNS)


def time_decay_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit halving every 7 days of distance between touch and conversion."""
    out = attribution.time_decay(_j(spark, data_dir).touches)
    return out.select("conversion_id", "touch_order", "model", *UTM, "weight", "credit_conversions", "credit_revenue")


def attribution_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three models stacked with the conversion date (v_attribution)."""
    return _j(spark, data_dir).attribution_view.select(*attribution.VIEW_COLUMNS)


# --- credit and ROI ---------------------------------------------------------------

def daily_channel_credit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position-based credit summed per conversion date and channel."""
    return _j(spark, data_dir).daily_credit


def daily_credit_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily credit per channel under each of the three models."""
    return _by_model(_j(spark, data_dir).marks)


def attach_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily credit rows with each matching spend line's cost (repeated per line)."""
    return roi.attach_spend(_j(spark, data_dir).daily_credit, ad_spend(spark, data_dir))


def channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """CPA, CAC and ROAS per date and channel with the line-by-line spend join."""
    return roi.channel_roi(_j(spark, data_dir).daily_credit, ad_spend(spark, data_dir))


def channel_roi_aggregated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel ROI with spend summed per date and channel first."""
    return roi.channel_roi(_j(spark, data_dir).daily_credit, ad_spend(spark, data_dir), aggregate_spend=True)


# --- reports over journeys ----------------------------------------------------------

def unattributed_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend on dates and channels that received no credit (left out of the ROI rows)."""
    return reports.unattributed_spend(ad_spend(spark, data_dir), _j(spark, data_dir).daily_credit)


def unattributed_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversions no model can credit, with the reason."""
    return reports.unattributed_conversions(keyed_events(web_events(spark, data_dir)))


def channel_traffic_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily events, users, conversions and purchase revenue per source and medium."""
    return reports.channel_traffic_daily(keyed_events(web_events(spark, data_dir)))


def session_conversion_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of sessions holding a conversion, per entry channel."""
    return reports.session_conversion_rate(_j(spark, data_dir).sessions)


def session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per entry channel, how many sessions view, sign up and purchase."""
    return reports.session_funnel(_j(spark, data_dir).sessions)


def conversion_path_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of conversion path lengths with purchases and revenue."""
    return reports.conversion_path_lengths(_j(spark, data_dir).conversions)


def top_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most common source sequences leading to a conversion."""
    return reports.top_conversion_paths(_j(spark, data_dir).touch_lists)


def assisted_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per channel: conversions closed, opened and assisted."""
    return reports.assisted_conversions(_j(spark, data_dir).marks)


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours from first touch to conversion per first-touch channel."""
    return reports.time_to_conversion(_j(spark, data_dir).first_touch)


def customer_revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user conversion history."""
    return reports.customer_revenue_summary(_j(spark, data_dir).conversions)


def model_credit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model credited conversions and totals, which must agree across models."""
    return reports.model_credit_reconciliation(_j(spark, data_dir).attribution_view)


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign credit under each model side by side."""
    return reports.model_comparison(_by_model(_j(spark, data_dir).marks))


def new_vs_returning_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sessions from first-day versus returning visitors per entry source."""
    return reports.new_vs_returning_sessions(_j(spark, data_dir).sessions)


def heavy_user_report(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """The users with the most keyed events, with their days, sessions and conversions.

    Per-user counts are one aggregation; only the top users' events are then
    sessionised, so this never runs a window over the whole log.
    """
    events = keyed_events(web_events(spark, data_dir))
    total = events.select(F.count(F.lit(1))).scalar()
    counts = (events.filter(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count(F.when(F.col("event_type").isin(*schemas.CONVERSION_TYPES), 1)).alias("conversions")))
    top_users = counts.orderBy(F.desc("events"), F.asc("user_id")).limit(top)
    theirs = events.join(F.broadcast(top_users.select("user_id")), "user_id", "left_semi")
    days = (theirs.filter(F.col("event_ts").isNotNull()).groupBy("user_id")
            .agg(F.countDistinct(F.to_date("event_ts")).alias("active_days")))
    sessions = (_assign_sessions(theirs.select(*schemas.JOURNEY_COLUMNS)).filter(F.col("is_session_start")).groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("sessions")))
    w = Window.orderBy(F.desc("events"), F.asc("user_id"))
    return (top_users.join(days, "user_id", "left").join(sessions, "user_id", "left")
            .select(F.row_number().over(w).cast("int").alias("rank"), "user_id", "events",
                    (F.col("events").cast("double") / total.cast("double")).alias("share"),
                    F.coalesce("active_days", F.lit(0)).cast("bigint").alias("active_days"),
                    F.coalesce("sessions", F.lit(0)).cast("bigint").alias("sessions"),
                    "conversions"))


def nonstandard_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event types that never count as conversions because they are off-canon."""
    return reports.nonstandard_event_types(keyed_events(web_events(spark, data_dir)))


def offcanon_utm_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """UTM values with stray case or white space in events and spend."""
    events = reports.offcanon_values(keyed_events(web_events(spark, data_dir)), "web_events")
    spend = reports.offcanon_values(ad_spend(spark, data_dir), "ad_spend")
    return events.unionByName(spend)


def spend_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend per date and channel as delivered, with line counts."""
    return reports.spend_daily_totals(ad_spend(spark, data_dir))


# --- ROI reports ------------------------------------------------------------------------

def _roi_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    return roi.channel_roi(_j(spark, data_dir).daily_credit, ad_spend(spark, data_dir), aggregate_spend=True)


def weekly_channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregated channel ROI rolled up to Monday weeks."""
    return reports.weekly_channel_roi(_roi_agg(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline conversions, CPA, CAC and ROAS over all credited dates and channels."""
    return reports.kpi_summary(_roi_agg(spark, data_dir))


def cpa_by_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost, credited conversions and CPA per campaign."""
    return reports.cpa_by_campaign(_roi_agg(spark, data_dir))


def roas_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credited revenue, matched cost and ROAS per conversion date."""
    return reports.roas_over_time(_roi_agg(spark, data_dir))


def spend_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign cost, credited revenue and conversions."""
    return reports.spend_efficiency(_roi_agg(spark, data_dir))


# Report slice used by the filtered ROI job: April 2024, Google and Meta.
FILTER_START, FILTER_END, FILTER_SOURCES = "2024-04-01", "2024-04-30", ("google", "meta")


def filtered_roi_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregated ROI rows of April 2024 for google and meta, sliced after attribution."""
    return reports.filter_report(_roi_agg(spark, data_dir), FILTER_START, FILTER_END, sources=FILTER_SOURCES)


# --- raw exports ------------------------------------------------------------------------

def _event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_event_export(spark, table_path(data_dir, "event_export"))


def _spend_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.read_spend_export(spark, table_path(data_dir, "spend_export"))


def read_event_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The customer marketing export, all text, NA tokens as NULL."""
    return _event_export(spark, data_dir)


def read_spend_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The campaign spend export, all text, NA tokens as NULL."""
    return _spend_export(spark, data_dir)


def normalize_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """utm_source for each event export row."""
    return normalize.normalize_source(_event_export(spark, data_dir)).select(
        "CustomerID", "CampaignChannel", "AdvertisingPlatform", "utm_source")


def derive_medium(spark: SparkSession, data_dir: str) -> DataFrame:
    """utm_medium for each event export row."""
    df = normalize.derive_medium(normalize.normalize_source(_event_export(spark, data_dir)))
    return df.select("CustomerID", "utm_source", "CampaignType", "utm_medium")


def normalize_campaign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Campaign slug for each event export row."""
    return normalize.normalize_campaign(_event_export(spark, data_dir)).select("CustomerID", "CampaignType", "utm_campaign")


def classify_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """purchase / signup / page_view for each event export row."""
    return normalize.classify_events(_event_export(spark, data_dir)).select(
        "CustomerID", "Conversion", "EmailOpens", "EmailClicks", "event_type")


def assign_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic 7-minute timeline over the export sorted by customer id as text."""
    export = _event_export(spark, data_dir).select("CustomerID")
    return normalize.assign_timeline(export, "CustomerID").select("event_ts", "CustomerID")


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Content-derived ids for timed events of known users (repeats kept)."""
    events = web_events(spark, data_dir).filter(F.col("user_id").isNotNull() & F.col("event_ts").isNotNull())
    return normalize.assign_event_ids(events, out="id_hash").select(
        "event_id", "user_id", "event_ts", "utm_campaign", "id_hash")


def coerce_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric acquisition cost per spend export line."""
    return normalize.coerce_cost(_spend_export(spark, data_dir)).select("Campaign_ID", "Acquisition_Cost", "cost")


def coerce_spend_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed spend date; lines without a readable date are dropped.

    The result's ``Date`` and ``date`` differ only in case, so it comes from a session that tells them apart.
    """
    spark = spark.newSession()
    spark.conf.set("spark.sql.caseSensitive", "true")
    return normalize.coerce_spend_date(_spend_export(spark, data_dir)).select(
        "Campaign_ID", "Date", F.col("spend_date").alias("date"))


def spend_export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend export lines that normalisation drops or zeroes, with the reason."""
    return normalize.spend_rejects(_spend_export(spark, data_dir))


def channel_label_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw channel labels of both exports and their utm_source."""
    return normalize.channel_label_mapping(_event_export(spark, data_dir), _spend_export(spark, data_dir))


def campaign_slug_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slugs that several distinct raw campaign labels collapse into."""
    return normalize.campaign_slug_collisions(_event_export(spark, data_dir), _spend_export(spark, data_dir))


def _publish_canonical(export: DataFrame, shape: Callable[..., DataFrame], target: str) -> DataFrame:
    """Publish the canonical form of an export and report the row counts before and after."""
    before = Observation()
    folder, rows = replace_table(shape(export, before=before), target)
    log.info("%s: %d rows before, %d after", shape.__name__, before.get["rows"], rows)
    return export.sparkSession.read.parquet(folder)


def export_events_to_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical web events from the event export, replacing what an earlier run published."""
    return _publish_canonical(_event_export(spark, data_dir), normalize.normalize_events, target_path(spark, "canonical_web_events", data_dir))


def export_spend_to_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical spend lines from the spend export, replacing what an earlier run published."""
    return _publish_canonical(_spend_export(spark, data_dir), normalize.normalize_spend, target_path(spark, "canonical_ad_spend", data_dir))


def publish_canonical_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical events and spend handed on as CSV, in place of the last delivery, and read back from there."""
    tables = {"events": normalize.normalize_events(_event_export(spark, data_dir)), "ad_spend": normalize.normalize_spend(_spend_export(spark, data_dir))}
    written = [df.withColumn("delivery", F.lit(name)) for name, df in replace_csv(tables, target_path(spark, "canonical_csv", data_dir)).items()]
    return written[0].unionByName(written[1], allowMissingColumns=True).select(
        "delivery", "event_id", "user_id", "event_ts", "event_type", "date", *UTM, "referrer", "page_url", "revenue", "cost")


# --- loading and end-to-end builds ---------------------------------------------------------

def load_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed raw events table, written with violators quarantined beside it."""
    return marts.publish_load(marts.load_raw_events, web_events(spark, data_dir), target_path(spark, "raw_web_events", data_dir))


def load_raw_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw spend table as given, written in full."""
    return marts.publish_load(marts.load_raw_spend, ad_spend(spark, data_dir), target_path(spark, "raw_ad_spend", data_dir))


def build_attribution_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all marts from the raw tables and report the eleven relation row counts."""
    build = marts.build_marts(web_events(spark, data_dir), ad_spend(spark, data_dir), target_path(spark, "marts", data_dir))
    return build.counts_frame(spark)


def exports_to_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """From the two raw exports through canonical tables and marts to the ROI view rows."""
    work = target_path(spark, "exports", data_dir)
    events = normalize.normalize_events(_event_export(spark, data_dir))
    spend = normalize.normalize_spend(_spend_export(spark, data_dir))
    events_folder, _ = replace_table(events, os.path.join(work, "web_events"))
    spend_folder, _ = replace_table(spend, os.path.join(work, "ad_spend"))
    build = marts.build_marts(spark.read.parquet(events_folder), spark.read.parquet(spend_folder),
                              os.path.join(work, "marts"))
    return build.tables["v_roi"]


# --- approximate and data-driven -----------------------------------------------------------


def conversion_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion probability for held-out sessions (users whose id ends in 7)."""
    j = _j(spark, data_dir)
    # Sessions and their browsing are counted apart, and fitting makes several passes: sessionise once and keep the features.
    tagged = write_scratch(j.tagged.drop("event_id", "revenue", "sessions_by_ts", "first_touch", "last_touch", "session_id"), "tagged")
    features = propensity.session_features(tagged, _user_sessions(tagged)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        folder, _ = replace_table(propensity.conversion_propensity(features), scratch_path(spark, "propensity"))
    finally:
        features.unpersist()
    return spark.read.parquet(folder)


# --- streaming ---------------------------------------------------------------------------

def streaming_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions kept current while events stream in; final result after the whole log."""
    return streaming.sessions(streaming.event_stream(spark, data_dir), target_path(spark, "streaming_sessions", data_dir))


def streaming_event_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each tracked event once from a stream that resends and corrects rows."""
    return streaming.event_dedup(streaming.event_stream(spark, data_dir), target_path(spark, "streaming_dedup", data_dir))


def streaming_conversion_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running daily signups, purchases and revenue per event channel."""
    return streaming.conversion_counts(streaming.event_stream(spark, data_dir),
                                       target_path(spark, "streaming_counts", data_dir))


def streaming_channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregated channel ROI kept current as events stream in, against the spend table."""
    return streaming.channel_roi(streaming.event_stream(spark, data_dir), ad_spend(spark, data_dir),
                                 target_path(spark, "streaming_roi", data_dir))


def roi_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregated-spend ROI per date and channel under each of the three attribution models."""
    daily = _by_model(_j(spark, data_dir).marks)
    spend = roi.sum_spend(ad_spend(spark, data_dir))
    joined = daily.join(spend, list(roi.KEYS), "left").withColumn(
        "cost", F.coalesce(F.col("cost"), F.lit(0).cast(schemas.SUM_COST)).cast(schemas.SUM_COST))
    return roi.with_ratios(joined).select("model", *roi.ROI_COLUMNS)


def weekly_roi_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """roi_by_model rolled up to Monday weeks per model and channel, with ratios of sums."""
    rows = roi_by_model(spark, data_dir).withColumn("week", week_start(F.col("date")))
    return roi.rollup(rows, ["model", "week", *UTM])


def linear_vs_position_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per campaign, linear versus position-based credited conversions and their difference."""
    return reports.linear_vs_position(_by_model(_j(spark, data_dir).marks, ("linear", "position_based")))


# --- budget planning -----------------------------------------------------------------------

def verify_published_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and covered dates of the marts as last published, which are built first if there are none."""
    target = target_path(spark, "marts", data_dir)
    if latest_complete(spark, target, marts.BUILD_PREFIX) is None:
        build_attribution_marts(spark, data_dir)
    return marts.coverage(marts.current_marts(spark, target))


def append_months_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the attribution marts month by month, going on after the last published month."""
    return monthly.append_months(web_events(spark, data_dir), ad_spend(spark, data_dir), target_path(spark, "monthly_marts", data_dir))


# The moment at which visitors are scored for the month that follows.
SCORING_MOMENT = "2024-05-01 00:00:00"


def next_month_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each known visitor is to purchase in the next 30 days, to choose whom to retarget."""
    events = keyed_events(web_events(spark, data_dir), ("user_id", "event_ts", "event_type"))
    return propensity.next_buyers(events, SCORING_MOMENT)
