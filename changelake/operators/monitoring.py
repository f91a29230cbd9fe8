"""Monitoring of the message log: consumer lag and retention."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changelake.functions.scalars import epoch_millis_of, processing_time
from changelake.spec import DEAD_LETTER_TOPIC

# Topic retention of the message log, in milliseconds: 7 days for change
# topics, 30 days for the dead-letter topic.
CHANGE_RETENTION_MS = 604800000
ERROR_RETENTION_MS = 2592000000


def latest_offsets(messages: DataFrame) -> DataFrame:
    """Greatest offset per topic partition."""
    return messages.groupBy("topic", "partition").agg(F.max("offset").alias("latest_offset"))


def last_commits(commits: DataFrame) -> DataFrame:
    """Per (group, topic, partition) the offset of the latest commit; ties
    in commit time take the greatest offset."""
    last = F.max(F.struct("commit_time", "committed_offset"))
    return (commits.groupBy("consumer_group", "topic", "partition").agg(last.alias("_c"))
            .select("consumer_group", "topic", "partition", F.col("_c.committed_offset").alias("committed_offset")))


def consumer_lag(latest: DataFrame, commits: DataFrame) -> DataFrame:
    """Messages beyond each group's last commit: a commit names the next
    offset to read, so lag = latest + 1 - committed.  Null when the topic
    partition has no message."""
    c = last_commits(commits)
    return (c.join(latest, ["topic", "partition"], "left")
            .select("consumer_group", "topic", "partition", "latest_offset", "committed_offset",
                    (F.col("latest_offset") + 1 - F.col("committed_offset")).alias("lag")))


def apply_retention(messages: DataFrame, at, retention_ms: Mapping[str, int] | None = None,
                    default_ms: int = CHANGE_RETENTION_MS) -> DataFrame:
    """Keep messages whose timestamp is at or after ``at`` minus their
    topic's retention (rows later than ``at`` are kept too)."""
    retention_ms = {DEAD_LETTER_TOPIC: ERROR_RETENTION_MS} if retention_ms is None else retention_ms
    now = dt.datetime.fromtimestamp(epoch_millis_of(at) / 1000, dt.timezone.utc)

    def oldest(ms: int):
        return processing_time(now - dt.timedelta(milliseconds=ms))

    kept = oldest(default_ms)
    for topic, ms in retention_ms.items():
        kept = F.when(F.col("topic") == topic, oldest(ms)).otherwise(kept)
    # the first filter compares with one literal, so the Parquet scan skips old row groups
    return messages.filter(F.col("timestamp") >= oldest(max(default_ms, *retention_ms.values()))).filter(F.col("timestamp") >= kept)


#: Headers in which a consumer's dead letter names the record that it could not deliver, and the reason.
_ERROR = "__connect.errors."


def _header(name: str) -> Column:
    """Text of a header; of repeated ones the last."""
    found = F.filter("headers", lambda h: h["key"] == _ERROR + name)
    return F.make_valid_utf8(F.get(found, F.size(found) - 1)["value"].cast("string"))


def named_errors(errors: DataFrame) -> DataFrame:
    """Delivery errors with the position of the record they are about:
    ``source_topic``, ``source_partition``, ``source_offset``.  A position is null
    when its header is absent, null or no number."""
    number = lambda name: F.when(_header(name).rlike("^[0-9]+$"), _header(name))
    return errors.select("*", _header("topic").alias("source_topic"), number("partition").try_cast("int").alias("source_partition"),
                         number("offset").try_cast("bigint").alias("source_offset"), _header("exception.class.name").alias("exception_class"))


SOURCE = ["source_topic", "source_partition", "source_offset"]


def undelivered_records(errors: DataFrame, log: DataFrame) -> DataFrame:
    """One row per record that a consumer failed to deliver, from its dead
    letters (see ``named_errors``): how often and when it failed, and why last.

    ``superseded`` tells that the log holds a later message with the same key
    that did not fail, so the record need not be replayed.  Of each key only its
    greatest such offset is needed, so a key with many changes is no burden."""
    last = F.struct("timestamp", "partition", "offset")
    failed = (errors.dropna(subset=SOURCE).groupBy(*SOURCE)
              .agg(F.count(F.lit(1)).alias("failures"), F.min("timestamp").alias("first_failed"), F.max("timestamp").alias("last_failed"),
                   F.max_by(F.struct("exception_class", "key"), last).alias("last")))
    position = dict(zip(SOURCE, ["topic", "partition", "offset"]))
    failed = failed.withColumn("key", F.col("last.key")).withColumnsRenamed(position)
    later = (log.select("topic", "partition", "offset", "key").join(failed.select("topic", "partition", "key"), ["topic", "partition", "key"], "left_semi")
             .join(failed.select("topic", "partition", "offset"), ["topic", "partition", "offset"], "left_anti")
             .groupBy("topic", "partition", "key").agg(F.max("offset").alias("delivered")))
    return (failed.join(later, ["topic", "partition", "key"], "left")
            .select(*[F.col(c).alias(s) for s, c in position.items()], "failures", "first_failed", "last_failed",
                    F.col("last.exception_class").alias("exception_class"), F.coalesce(F.col("delivered") > F.col("offset"), F.lit(False)).alias("superseded")))
