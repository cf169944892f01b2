"""Topic routing of raw device messages by ordered (topic, regex) rules."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The gateway's routing rule: messages whose topic name is "sensor" followed
# by any number of "s" go to the sensors topic.
SENSOR_RULES: list[tuple[str, str]] = [("sensors", "sensors*")]


def full_match(c: Column | str, regex: str) -> Column:
    """True when the regular expression matches the whole text, case-sensitive.

    Java's ``$`` also matches before a final line break, so the match is
    anchored with ``\\A`` and ``\\z``.
    """
    col = F.col(c) if isinstance(c, str) else c
    return col.rlike(f"\\A(?:{regex})\\z")


def route_topic(c: Column | str, rules: Sequence[tuple[str, str]]) -> Column:
    """Topic of the first rule whose expression matches, null when none does."""
    expr = None
    for topic, regex in rules:
        cond = full_match(c, regex)
        expr = F.when(cond, F.lit(topic)) if expr is None else expr.when(cond, F.lit(topic))
    return expr if expr is not None else F.lit(None).cast("string")


def route(messages: DataFrame, source_col: str = "mqtt_topic",
          rules: Sequence[tuple[str, str]] = SENSOR_RULES) -> DataFrame:
    """Messages with a ``topic`` column; messages matching no rule are dropped."""
    return (messages.withColumn("topic", route_topic(source_col, rules))
            .where(F.col("topic").isNotNull()))


def unrouted(messages: DataFrame, source_col: str = "mqtt_topic",
             rules: Sequence[tuple[str, str]] = SENSOR_RULES) -> DataFrame:
    """Messages that no rule routes."""
    return messages.where(route_topic(source_col, rules).isNull())
