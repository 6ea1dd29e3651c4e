"""Reusable Column expressions. Everything here stays JVM-side (no Python UDFs)."""

from touchcredit.functions.text import null_tokens_to_null, strip_ws, NA_TOKENS
from touchcredit.functions.channels import (
    source_from_label, medium_from_source, campaign_slug, canonical_text,
)
from touchcredit.functions.numbers import (
    plain_number, decimal_or_zero, is_true_flag, positive_number,
    exact_ratio, weight_from_units, position_weight_units, linear_weight_units,
)
from touchcredit.functions.dates import iso_date_or_null, week_start, minutes_since_epoch

__all__ = [
    "null_tokens_to_null", "strip_ws", "NA_TOKENS",
    "source_from_label", "medium_from_source", "campaign_slug", "canonical_text",
    "plain_number", "decimal_or_zero", "is_true_flag", "positive_number",
    "exact_ratio", "weight_from_units", "position_weight_units", "linear_weight_units",
    "iso_date_or_null", "week_start", "minutes_since_epoch",
]
