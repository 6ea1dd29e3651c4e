"""Normalisation of the raw marketing exports into canonical events and spend.

Every rule is a native Column expression, so a whole export is normalised in one
narrow pass. The only shuffle is the global sort that dates event-export rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from touchcredit import schemas
from touchcredit.functions.channels import campaign_slug, medium_from_source, source_from_label
from touchcredit.functions.dates import iso_date_or_null
from touchcredit.functions.numbers import decimal_or_zero, is_true_flag, plain_number, positive_number
from touchcredit.sources.sinks import cut_lineage

# Synthetic timeline of the event export: first slot and spacing.
TIMELINE_START = "2021-01-01 00:00:00"
TIMELINE_STEP_MINUTES = 7
# Order of rows that share a customer id on the timeline (text, NULL first).
TIMELINE_TIEBREAK = ("CampaignType", "CampaignChannel", "AdvertisingPlatform", "Conversion",
                     "EmailOpens", "EmailClicks")

_PARTITION_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _col(df: DataFrame, name: str | None) -> Column:
    if name is None or name not in df.columns:
        return F.lit(None).cast("string")
    return F.col(name)


def normalize_source(df: DataFrame, channel: str = "CampaignChannel", fallback: str | None = "AdvertisingPlatform") -> DataFrame:
    """Add utm_source from the channel label, or the fallback label when the channel is NULL."""
    label = F.coalesce(_col(df, channel), _col(df, fallback)) if fallback else _col(df, channel)
    return df.withColumn("utm_source", source_from_label(label))


def derive_medium(df: DataFrame, campaign_type: str = "CampaignType") -> DataFrame:
    """Add utm_medium from utm_source, else from hints in the campaign type."""
    return df.withColumn("utm_medium", medium_from_source(F.col("utm_source"), _col(df, campaign_type)))


def normalize_campaign(df: DataFrame, campaign_type: str = "CampaignType") -> DataFrame:
    """Add utm_campaign, the lower-case slug of the campaign type."""
    return df.withColumn("utm_campaign", campaign_slug(_col(df, campaign_type)))


def classify_events(df: DataFrame, conversion: str = "Conversion", opens: str = "EmailOpens",
                    clicks: str = "EmailClicks") -> DataFrame:
    """Add event_type: purchase when the flag is true, signup on positive email counts, else page_view."""
    return df.withColumn(
        "event_type",
        F.when(is_true_flag(_col(df, conversion)), F.lit("purchase"))
        .when(positive_number(_col(df, opens)) | positive_number(_col(df, clicks)), F.lit("signup"))
        .otherwise(F.lit("page_view")),
    )


def assign_timeline(df: DataFrame, key: str = "CustomerID", tiebreak=(), start: str = TIMELINE_START,
                    step_minutes: int = TIMELINE_STEP_MINUTES, out: str = "event_ts") -> DataFrame:
    """Give each row ``start + position x step`` where position is its 0-based rank in key order.

    The key is compared as text by code point with NULL sorted as the text 'nan'; rows
    with equal keys are ordered by ``tiebreak`` (text, NULL first) and then at random,
    which also spreads a huge group of equal rows over several range partitions.

    A global position without a single partition: the rows are range-sorted and
    checkpointed once, so both passes see the same partitions; per-partition row
    counts (one small number per partition) give each partition its offset, and
    ``monotonically_increasing_id`` supplies the row index inside the partition.
    """
    sort_cols = [F.coalesce(F.col(key), F.lit("nan")).asc()]
    sort_cols += [F.col(c).asc_nulls_first() for c in tiebreak]
    sort_cols += [F.rand(17).asc()]
    ordered = cut_lineage(df.orderBy(*sort_cols))
    counts = dict(ordered.groupBy(F.spark_partition_id().alias("p")).count().collect())
    offsets, running = [], 0
    for p in range(ordered.rdd.getNumPartitions()):
        offsets.append(running)
        running += counts.get(p, 0)
    offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.spark_partition_id() + 1) \
        if offsets else F.lit(0).cast("bigint")
    index = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _PARTITION_ROW_BITS) - 1))
    position = offset + index
    return ordered.withColumn(
        out, F.timestamp_add("MINUTE", position * F.lit(step_minutes), F.lit(start).cast("timestamp_ntz")))


def event_id_hash(user: Column, ts: Column, campaign: Column) -> Column:
    """Lower-case hex MD5 of 'user|yyyy-MM-dd HH:mm:ss|campaign' (NULL campaign as empty text)."""
    text = F.concat(user, F.lit("|"), F.date_format(ts, "yyyy-MM-dd HH:mm:ss"), F.lit("|"),
                    F.coalesce(campaign, F.lit("")))
    return F.md5(F.encode(text, "UTF-8"))


def assign_event_ids(df: DataFrame, user: str = "user_id", ts: str = "event_ts",
                     campaign: str = "utm_campaign", out: str = "event_id") -> DataFrame:
    """Add a content-derived id from user, time to the second and campaign."""
    return df.withColumn(out, event_id_hash(F.col(user), F.col(ts), F.col(campaign)))


def coerce_cost(df: DataFrame, cost: str = "Acquisition_Cost") -> DataFrame:
    """Add numeric ``cost``: a plain decimal rounded to 4 places, anything unreadable 0."""
    return df.withColumn("cost", decimal_or_zero(_col(df, cost), 18, 4))


def coerce_spend_date(df: DataFrame, date: str = "Date", out: str = "spend_date") -> DataFrame:
    """Add ``out`` from ISO-style text and drop rows whose date does not parse.

    The default output name differs from the raw ``Date`` column because Spark
    resolves column names without regard to case.
    """
    return df.withColumn(out, iso_date_or_null(_col(df, date))).filter(F.col(out).isNotNull())


def normalize_events(export: DataFrame, before: Observation | None = None) -> DataFrame:
    """Event export (NA tokens nulled) to canonical web events.

    Rows without a customer id take their timeline slot (sorted as 'nan') and are
    dropped afterwards, so other rows' times do not move. ``before`` observes how many ``rows`` there were.
    """
    used = ["CustomerID", *TIMELINE_TIEBREAK]
    dated = assign_timeline(export.select(*[_col(export, c).alias(c) for c in used]), "CustomerID", TIMELINE_TIEBREAK)
    if before:
        dated = dated.observe(before, F.count(F.lit(1)).alias("rows"))
    shaped = classify_events(normalize_campaign(derive_medium(normalize_source(dated))))
    return (
        shaped.filter(F.col("CustomerID").isNotNull())
        .select(
            event_id_hash(F.col("CustomerID"), F.col("event_ts"), F.col("utm_campaign")).alias("event_id"),
            F.col("CustomerID").alias("user_id"),
            "event_ts", "event_type", "utm_source", "utm_medium", "utm_campaign",
            F.lit(None).cast("string").alias("referrer"),
            F.lit(None).cast("string").alias("page_url"),
            F.lit(None).cast(schemas.MONEY).alias("revenue"),
        )
    )


def normalize_spend(export: DataFrame, counts: tuple[str, ...] = (), before: Observation | None = None) -> DataFrame:
    """Spend export (NA tokens nulled) to canonical spend lines; undated lines are dropped, nothing summed.

    ``counts`` names further number columns to keep, in lower case and read like the cost.
    ``before`` observes how many ``rows`` there were.
    """
    if before:
        export = export.observe(before, F.count(F.lit(1)).alias("rows"))
    shaped = coerce_cost(coerce_spend_date(
        normalize_campaign(derive_medium(normalize_source(export, "Channel_Used", None), "Campaign_Type"),
                           "Campaign_Type")))
    return shaped.select(F.col("spend_date").alias("date"), "utm_source", "utm_medium", "utm_campaign", "cost",
                         *[decimal_or_zero(_col(shaped, c)).alias(c.lower()) for c in counts])


def spend_rejects(export: DataFrame) -> DataFrame:
    """Spend export rows that normalisation drops (bad date) or zeroes (missing, unreadable or too large cost)."""
    date_ok = iso_date_or_null(F.col("Date")).isNotNull()
    cost = F.col("Acquisition_Cost")
    reason = (F.when(~date_ok, F.lit("bad_date"))
              .when(cost.isNull(), F.lit("cost_missing"))
              .when(plain_number(cost).try_cast(schemas.MONEY).isNull(), F.lit("cost_unreadable")))
    return (export.select("Campaign_ID", "Date", "Acquisition_Cost", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def channel_label_mapping(event_export: DataFrame, spend_export: DataFrame) -> DataFrame:
    """Every raw channel label of both exports with the utm_source it maps to and its row count."""
    events = event_export.select(F.lit("events").alias("export"),
                                 F.coalesce(F.col("CampaignChannel"), F.col("AdvertisingPlatform")).alias("raw_label"))
    spend = spend_export.select(F.lit("spend").alias("export"), F.col("Channel_Used").alias("raw_label"))
    return (events.unionByName(spend).groupBy("export", "raw_label").agg(F.count(F.lit(1)).alias("rows"))
            .select("export", "raw_label", source_from_label(F.col("raw_label")).alias("utm_source"), "rows"))


def campaign_slug_collisions(event_export: DataFrame, spend_export: DataFrame) -> DataFrame:
    """Campaign slugs produced by two or more distinct raw labels (NULL counts as one label)."""
    labels = (event_export.select(F.col("CampaignType").alias("label"))
              .unionByName(spend_export.select(F.col("Campaign_Type").alias("label")))
              .groupBy("label").agg(F.count(F.lit(1)).alias("_rows")))
    return (labels.withColumn("utm_campaign", campaign_slug(F.col("label")))
            .groupBy("utm_campaign")
            .agg(F.count(F.lit(1)).alias("label_count"),
                 F.array_sort(F.collect_list("label")).alias("labels"),
                 F.sum("_rows").alias("rows"))
            .filter(F.col("label_count") >= 2))
