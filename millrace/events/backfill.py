"""Batch backfill of the event table from the log."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.events.messages import EVENT_TOPIC, event_table, first_events, stamp
from millrace.sources.logs import filter_by_topic


def backfill_events(
    log: DataFrame,
    table: str,
    first_date: date | None = None,
    last_date: date | None = None,
    topic: str = EVENT_TOPIC,
) -> DataFrame:
    """Load the first occurrence of each event id into daily partitions and return the full table.

    Only partitions from `first_date` to `last_date`, inclusive, are overwritten. The full log is still
    scanned, because an event's first occurrence determines its partition and may arrive at any time.
    """
    events = stamp(first_events(filter_by_topic(log, topic)))
    if first_date:
        events = events.filter(F.col("event_date") >= first_date)
    if last_date:
        events = events.filter(F.col("event_date") <= last_date)
    target = event_table(log.sparkSession, table)
    target.replace_partitions(events)
    return target.read()
