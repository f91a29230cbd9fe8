"""Consumer lag as a stream of offset commits, with alerts for silent groups.

Each consumer group has its last commits as state, and a timer.  The timer is set
anew with every commit.  When it runs out, the group has stalled, and an alert is
raised although nothing arrived.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from changelake.functions.scalars import epoch_millis_of
from changelake.sinks import tables
from changelake.streaming.ingest import run_stream

COMMITS = T.StructType([
    T.StructField("consumer_group", T.StringType()), T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("committed_offset", T.LongType()), T.StructField("commit_time", T.TimestampType()), T.StructField("metadata", T.StringType())])

LAG_COLUMNS = ["consumer_group", "topic", "partition", "latest_offset", "committed_offset", "lag", "last_commit_time", "stalled"]
_SLOT, SLOTS = "group_slot", 64
_LAG = ("consumer_group string, topic string, partition int, latest_offset bigint, committed_offset bigint, lag bigint, "
        f"last_commit_time timestamp, stalled boolean, {_SLOT} int")
_ALERT = "consumer_group string, last_commit_time timestamp, raised_at timestamp"

_COMMIT = "consumer_group string, topic string, partition int, committed_offset bigint, commit_micros bigint"
_POSITION = ["consumer_group", "topic", "partition"]


def _last_of_each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The last commit of each partition in a task's rows, so that a busy group sends few rows to its state."""
    for batch in batches:
        yield batch.sort_values(["commit_micros", "committed_offset"]).drop_duplicates(_POSITION, keep="last")


def _watch(silence_ms: int, at_ms: int | None):
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        last = {(t, p): (micros, offset) for t, p, micros, offset in json.loads(state.get[0])} if state.exists else {}
        for batch in batches:
            for t, p, offset, micros in zip(batch["topic"], batch["partition"].tolist(), batch["committed_offset"].tolist(), batch["commit_micros"].tolist()):
                last[t, p] = max(last.get((t, p), (micros, offset)), (micros, offset))
        state.update((json.dumps([(t, p, *c) for (t, p), c in last.items()]),))
        left = max(c[0] for c in last.values()) / 1000 + silence_ms - (time.time() * 1000 if at_ms is None else at_ms)
        if left >= 0 and at_ms is None:
            state.setTimeoutDuration(int(left) + 1)
        yield pd.DataFrame([(key[0], t, p, offset, micros, left < 0) for (t, p), (micros, offset) in last.items()],
                           columns=[*_POSITION, "committed_offset", "commit_micros", "stalled"])

    return update


def stream_consumer_lag(spark: SparkSession, commits: DataFrame, latest: Callable[[], DataFrame], target: str, checkpoint: str, location: str,
                        silence_minutes: float = 60, at=None, trigger: dict | None = None, wait: bool = True) -> StreamingQuery:
    """Keep the lag table ``target`` up to date from a stream of commits, and
    append an alert to ``<target>_alerts`` each time a group falls silent.

    ``latest`` gives the greatest offset per topic partition (see
    ``monitoring.latest_offsets``) and is asked once a micro-batch.  A commit that
    arrives late never replaces a later one.  A group has stalled when none of
    its partitions saw a commit for ``silence_minutes``.

    Without ``at`` silence is measured by the clock and timers raise the alerts.
    Such a stream needs a ``processingTime`` trigger, as it is never done.  With
    ``at``, silence is measured at that instant."""
    tables.ensure_table(spark, target, T.StructType.fromDDL(_LAG), f"{location}/lag", [_SLOT])
    alerts = f"{target}_alerts"
    tables.ensure_table(spark, alerts, T.StructType.fromDDL(_ALERT), f"{location}/alerts")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch, session = batch.persist(), batch.sparkSession
        try:
            slots = [r[0] for r in batch.select(_SLOT).distinct().collect()]  # SLOTS at most
            if not slots:
                return
            rows = (batch.join(latest(), ["topic", "partition"], "left")
                    .withColumn("lag", F.col("latest_offset") + 1 - F.col("committed_offset")).select(*LAG_COLUMNS, _SLOT))
            others = session.table(target).filter(F.col(_SLOT).isin(slots)).join(batch.select("consumer_group").distinct(), "consumer_group", "left_anti")
            tables.swap_partitions(rows.unionByName(others).repartition(_SLOT), target, _SLOT, slots)
            silent = batch.filter("stalled").groupBy("consumer_group").agg(F.max("last_commit_time").alias("last_commit_time"))
            known = session.table(alerts).select("consumer_group", "last_commit_time")
            new = silent.join(known, ["consumer_group", "last_commit_time"], "left_anti")
            tables.append_table(new.withColumn("raised_at", F.current_timestamp()), alerts)
        finally:
            batch.unpersist()

    at_ms = None if at is None else epoch_millis_of(at)
    groups = (commits.select(*_POSITION, "committed_offset", F.unix_micros("commit_time").alias("commit_micros"))
              .mapInPandas(_last_of_each, _COMMIT).groupBy("consumer_group")
              .applyInPandasWithState(_watch(int(silence_minutes * 60_000), at_ms), f"{_COMMIT}, stalled boolean", "commits string", "update",
                                      GroupStateTimeout.ProcessingTimeTimeout if at is None else GroupStateTimeout.NoTimeout))
    groups = groups.select(*_POSITION, "committed_offset", F.timestamp_micros("commit_micros").alias("last_commit_time"), "stalled",
                           F.pmod(F.hash("consumer_group"), F.lit(SLOTS)).alias(_SLOT))
    return run_stream(groups, write, checkpoint, trigger, wait, mode="update", written=[target, alerts])
