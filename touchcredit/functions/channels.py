"""Channel normalisation: source aliases, medium rules and campaign slugs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from touchcredit.functions.text import strip_ws

# Cleaned channel labels (trimmed, lower-cased) and the utm_source they map to.
SOURCE_ALIASES = {
    "meta": ("facebook", "instagram", "meta", "social", "social_media"),
    "google": ("google", "search", "adwords", "organic"),
    "linkedin": ("linkedin",),
    "newsletter": ("email", "newsletter"),
    "direct": ("direct", "(direct)", "none", "(none)", "unknown", "nan", ""),
}

# Sources whose medium is fixed, whatever the campaign type says.
FIXED_MEDIUM = {"google": "cpc", "meta": "cpc", "linkedin": "cpc", "newsletter": "email", "direct": "direct"}

# Substring hints in the lower-cased campaign type, checked in this order.
MEDIUM_HINTS = (("email", ("email",)), ("organic", ("organic",)), ("social", ("influencer", "social")))

UNKNOWN_CAMPAIGN = "unknown_campaign"


def canonical_text(col: Column) -> Column:
    """Outer Unicode white space removed, then lower-cased."""
    return F.lower(strip_ws(col))


def source_from_label(label: Column) -> Column:
    """utm_source for a raw channel label; NULL and empty labels count as direct."""
    clean = F.coalesce(canonical_text(label), F.lit(""))
    expr = None
    for source, aliases in SOURCE_ALIASES.items():
        cond = clean.isin(*aliases)
        expr = F.when(cond, F.lit(source)) if expr is None else expr.when(cond, F.lit(source))
    return expr.otherwise(clean)


def medium_from_source(source: Column, campaign_type: Column) -> Column:
    """utm_medium: fixed for the known sources, else from hints in the campaign type."""
    hint_text = F.coalesce(canonical_text(campaign_type), F.lit(""))
    expr = None
    for src, medium in FIXED_MEDIUM.items():
        cond = source == F.lit(src)
        expr = F.when(cond, F.lit(medium)) if expr is None else expr.when(cond, F.lit(medium))
    for medium, needles in MEDIUM_HINTS:
        cond = None
        for needle in needles:
            hit = hint_text.contains(needle)
            cond = hit if cond is None else (cond | hit)
        expr = expr.when(cond, F.lit(medium))
    return expr.otherwise(F.lit("other"))


def campaign_slug(campaign_type: Column) -> Column:
    """Lower-case slug: runs of non letters/digits become one '_', outer '_' removed."""
    slug = F.regexp_replace(F.lower(campaign_type), r"[^\p{L}\p{N}]+", "_")
    slug = F.regexp_replace(slug, r"^_+|_+$", "")
    return F.coalesce(F.nullif(slug, F.lit("")), F.lit(UNKNOWN_CAMPAIGN))
