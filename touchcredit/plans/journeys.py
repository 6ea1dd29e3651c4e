"""Lazy wiring of the attribution chain from the canonical tables.

``Journeys`` holds the DataFrames of one build: keyed events, session-tagged
events, sessions, conversions, touchpoints and the model credits. Sessions,
conversions and their first and last touches come straight from the session pass and
stay lazy. Whatever needs sessions and conversions together reads ``marks``: the narrow
rows that credit depends on, written once when they are first asked for, so that the
session pass never runs twice.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from touchcredit.operators import attribution
from touchcredit.operators.keys import keyed_events
from touchcredit.operators.running_credit import daily_credit, journey_marks
from touchcredit.operators.sessions import assign_sessions, user_sessions
from touchcredit.operators.touchpoints import conversion_events, lists_from_touches, touch_at, touches_of_marks
from touchcredit.schemas import JOURNEY_COLUMNS
from touchcredit.sources.sinks import write_scratch
from touchcredit.sources.tables import ad_spend, web_events


@dataclass
class Journeys:
    events: DataFrame
    timeout_minutes: int = 30

    @classmethod
    def from_tables(cls, spark: SparkSession, data_dir: str, **kwargs) -> "Journeys":
        """Journeys over the keyed events of ``<data_dir>/web_events``."""
        return cls(keyed_events(web_events(spark, data_dir), JOURNEY_COLUMNS), **kwargs)

    @cached_property
    def tagged(self) -> DataFrame:
        return assign_sessions(self.events, self.timeout_minutes)

    @cached_property
    def sessions(self) -> DataFrame:
        return user_sessions(self.tagged)

    @cached_property
    def conversions(self) -> DataFrame:
        return conversion_events(self.tagged)

    @cached_property
    def marks(self) -> DataFrame:
        """Session starts and conversions, written to the scratch folder."""
        return write_scratch(journey_marks(self.tagged), "journey_marks")

    @cached_property
    def touches(self) -> DataFrame:
        return touches_of_marks(self.marks)

    @cached_property
    def first_touch(self) -> DataFrame:
        return attribution.single_touch(touch_at(self.conversions, "first"), "first_touch")

    @cached_property
    def last_touch(self) -> DataFrame:
        return attribution.single_touch(touch_at(self.conversions, "last"), "last_touch")

    @cached_property
    def position_based(self) -> DataFrame:
        return attribution.position_based(self.touches)

    @cached_property
    def touch_lists(self) -> DataFrame:
        """Conversions with their ordered touch lists (``_touches``)."""
        return lists_from_touches(self.touches)

    @cached_property
    def attribution_view(self) -> DataFrame:
        return attribution.stacked_models(self.touches)

    @cached_property
    def daily_credit(self) -> DataFrame:
        """Position-based credit per day and channel, from running session counts."""
        return daily_credit(self.marks)


def spend_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad_spend(spark, data_dir)
