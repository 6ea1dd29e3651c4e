"""Canonical schemas and shared constants."""

from __future__ import annotations

from pyspark.sql import types as T

UTM = ("utm_source", "utm_medium", "utm_campaign")
ENTRY = ("entry_source", "entry_medium", "entry_campaign")

CONVERSION_TYPES = ("signup", "purchase")
CANONICAL_EVENT_TYPES = ("page_view", "signup", "purchase")

# The three attribution models of the marts, in report order.
MODELS = ("first_touch", "last_touch", "position_based")

MONEY = T.DecimalType(18, 4)
WEIGHT = T.DecimalType(19, 18)
CREDIT_REVENUE = T.DecimalType(38, 22)
SUM_CONVERSIONS = T.DecimalType(38, 18)
SUM_REVENUE = T.DecimalType(38, 22)
SUM_COST = T.DecimalType(38, 4)
SUM_MONEY = T.DecimalType(38, 4)

EVENT_COLUMNS = (
    "event_id", "user_id", "event_ts", "event_type",
    "utm_source", "utm_medium", "utm_campaign",
    "referrer", "page_url", "revenue",
)

#: What journeys need of an event; the long URLs stay behind.
JOURNEY_COLUMNS = ("event_id", "user_id", "event_ts", "event_type", *UTM, "revenue")

RAW_WEB_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("referrer", T.StringType()),
    T.StructField("page_url", T.StringType()),
    T.StructField("revenue", MONEY),
])

AD_SPEND = T.StructType([
    T.StructField("date", T.DateType()),
    T.StructField("utm_source", T.StringType()),
    T.StructField("utm_medium", T.StringType()),
    T.StructField("utm_campaign", T.StringType()),
    T.StructField("cost", MONEY),
])

# Header of the raw customer marketing export.
EVENT_EXPORT_COLUMNS = (
    "CustomerID", "Age", "Gender", "Income", "CampaignChannel", "CampaignType",
    "AdSpend", "ClickThroughRate", "ConversionRate", "WebsiteVisits", "PagesPerVisit",
    "TimeOnSite", "SocialShares", "EmailOpens", "EmailClicks", "PreviousPurchases",
    "LoyaltyPoints", "AdvertisingPlatform", "AdvertisingTool", "Conversion",
)
EVENT_EXPORT_REQUIRED = (
    "CustomerID", "CampaignChannel", "CampaignType", "EmailOpens", "EmailClicks",
    "AdvertisingPlatform", "Conversion",
)

# Header of the raw campaign spend export.
SPEND_EXPORT_COLUMNS = (
    "Campaign_ID", "Company", "Campaign_Type", "Target_Audience", "Duration",
    "Channel_Used", "Conversion_Rate", "Acquisition_Cost", "ROI", "Location",
    "Language", "Clicks", "Impressions", "Engagement_Score", "Customer_Segment", "Date",
)
SPEND_EXPORT_REQUIRED = ("Campaign_Type", "Channel_Used", "Acquisition_Cost", "Date")


def string_schema(columns) -> T.StructType:
    """All-text schema for a raw export header."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])
