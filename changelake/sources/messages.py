"""Message-log sources.

A message frame has the columns a Kafka reader returns:
``key binary, value binary, topic string, partition int, offset bigint,
timestamp timestamp``.  Offline the same columns are read from Parquet, as a
batch or as a file stream.  Given Kafka reader options instead of a path, the
Kafka source is used (it needs the Kafka connector on the classpath).
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.scalars import epoch_millis_of, processing_time
from changelake.spec import TableSpec

MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
])
MESSAGE_COLUMNS = [f.name for f in MESSAGE_SCHEMA.fields]
MESSAGE_ID = ["topic", "partition", "offset"]


def _topics_filter(df: DataFrame, topics) -> DataFrame:
    if topics is None:
        return df
    if isinstance(topics, str):
        topics = [topics]
    return df.filter(F.col("topic").isin(list(topics)))


def kafka_options(source: Mapping[str, str], topics: str | Iterable[str] | None,
                  start: Mapping[int, int] | None = None, end: Mapping[int, int] | None = None) -> dict[str, str]:
    """Options of a Kafka read: those given plus the topics and, for one
    topic, its offset bounds, which must name every partition."""
    names = [topics] if isinstance(topics, str) else list(topics or [])
    options = dict(source) | ({"subscribe": ",".join(names)} if names else {})
    for option, offsets in (("startingOffsets", start), ("endingOffsets", end)):
        if offsets:
            if len(names) != 1:
                raise ValueError("offset bounds need exactly one topic")
            options[option] = json.dumps({names[0]: {str(p): int(o) for p, o in offsets.items()}})
    return options


def read_change_batch(
    spark: SparkSession,
    source: str | Mapping[str, str],
    topics: str | Iterable[str] | None = None,
    start: Mapping[int, int] | None = None,
    end: Mapping[int, int] | None = None,
) -> DataFrame:
    """Bounded read of a message log, earliest to latest by default.

    ``source`` is a Parquet path, or the options of Spark's Kafka reader
    (``kafka.bootstrap.servers``, security settings, ``minPartitions``, ...).
    ``start``/``end`` map a partition to its first offset (inclusive) and last
    offset (exclusive).  For Parquet they become a filter that is pushed down."""
    if isinstance(source, Mapping):
        return spark.read.format("kafka").options(**kafka_options(source, topics, start, end)).load().select(*MESSAGE_COLUMNS)
    df = _topics_filter(spark.read.schema(MESSAGE_SCHEMA).parquet(source), topics)
    return bound_offsets(df, start, end)


def bound_offsets(df: DataFrame, start: Mapping[int, int] | None = None,
                  end: Mapping[int, int] | None = None) -> DataFrame:
    """Keep, per partition, offsets in [start, end); partitions without a
    start bound are read from the earliest offset."""
    if start:
        cond = None
        for p, o in start.items():
            c = (F.col("partition") == p) & (F.col("offset") >= o)
            cond = c if cond is None else cond | c
        others = ~F.col("partition").isin(list(start.keys()))
        df = df.filter(cond | others)
    if end:
        cond = None
        for p, o in end.items():
            c = (F.col("partition") == p) & (F.col("offset") < o)
            cond = c if cond is None else cond | c
        df = df.filter(cond | ~F.col("partition").isin(list(end.keys())))
    return df


def read_change_stream(
    spark: SparkSession,
    source: str | Mapping[str, str],
    topics: str | Iterable[str] | None = None,
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded read of a message log from the earliest message.  ``source``
    is a folder or Kafka reader options, as in ``read_change_batch``."""
    if isinstance(source, Mapping):
        options = {"startingOffsets": "earliest"} | kafka_options(source, topics)
        if max_offsets_per_trigger:
            options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return spark.readStream.format("kafka").options(**options).load().select(*MESSAGE_COLUMNS)
    return _topics_filter(stream_files(spark, source, MESSAGE_SCHEMA, max_files_per_trigger), topics)


def stream_files(spark: SparkSession, source: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files of a folder, or one file, as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, pattern = _stream_folder(spark, source)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def _stream_folder(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file stream reads a folder: a single-file source becomes its folder
    filtered to that file name."""
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.isFile(path):
        return path.getParent().toString(), path.getName()
    return source, None


def read_source_table(spark: SparkSession, url: str, table: str, key: str, lower: int, upper: int,
                      partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read a source database table for an initial snapshot, split into
    ``partitions`` parallel range reads on the numeric ``key`` (needs the
    database's JDBC driver on the classpath)."""
    return spark.read.jdbc(url, table, column=key, lowerBound=lower, upperBound=upper, numPartitions=partitions,
                           properties=dict(properties or {}))


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(name)


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def distinct_messages(messages: DataFrame) -> DataFrame:
    """One row per message.  An offset identifies one record of a topic
    partition, so rows equal in (topic, partition, offset) are verbatim
    copies and a plain ``distinct`` removes them.  Unlike
    ``dropDuplicates(subset)``, whose ``first()`` buffers over text force a
    sort-based aggregate, this plans as a hash aggregate."""
    return messages.distinct()


def route_topics(messages: DataFrame, prefix: str, include: Iterable[str]) -> DataFrame:
    """Keep messages on ``<prefix>.<schema>.<table>`` topics whose table is in
    ``include`` (exact, case-sensitive) and label them with schema and table
    names.  Heartbeats and other topics drop out."""
    parts = F.split(F.col("topic"), r"\.", -1)
    return (messages
            .withColumn("_parts", parts)
            .filter((F.size("_parts") == 3) & (F.col("_parts")[0] == prefix)
                    & F.col("_parts")[2].isin(list(include)))
            .withColumn("schema_name", F.col("_parts")[1])
            .withColumn("table_name", F.col("_parts")[2])
            .drop("_parts"))


def snapshot_events(table: DataFrame, spec: TableSpec, at) -> DataFrame:
    """Initial snapshot: every existing row becomes an ``op='r'`` event with
    a null ``before`` image, the row itself as ``after``, and ``ts_ms`` the
    snapshot clock.  No row is filtered or merged."""
    image = F.struct(*[F.col(c) for c in spec.names])
    ts_ms = epoch_millis_of(at) if isinstance(at, str) else F.unix_millis(processing_time(at))
    return table.select(
        F.lit(None).cast(table.select(image.alias("i")).schema["i"].dataType).alias("before"),
        image.alias("after"),
        F.lit("r").alias("op"),
        F.lit(ts_ms).cast("long").alias("ts_ms") if isinstance(ts_ms, int) else ts_ms.alias("ts_ms"),
    )
