"""Decoding change messages into typed rows, and the inverse.

Every operator here is a projection or filter over a message frame, so it
runs unchanged on batch and streaming input and stays inside whole-stage
code generation.  Each value is parsed once with a declared schema.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changelake.functions.scalars import (
    change_key,
    decode_decimal,
    encode_decimal,
    epoch_to_timestamp,
    is_json_object,
    parse_amount,
    parse_payload,
    payload_text,
    processing_time,
    temporal_text,
    to_epoch_micros,
)
from changelake.sources.messages import MESSAGE_ID
from changelake.spec import CLOCK, TableSpec

ENVELOPE = "e"


# -- envelopes ---------------------------------------------------------------
def decode_envelope(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the parsed envelope ``e`` (before, after, op, ts_ms) under the
    spec's wire schema.  Invalid JSON gives all-null fields; absent or
    mistyped fields are null; unknown fields are ignored."""
    return messages.withColumn(ENVELOPE, parse_payload("value", spec.envelope_schema(), strings_only=True))


def envelope_columns(spec: TableSpec) -> list[Column]:
    """The envelope as top-level ``before, after, op, ts_ms`` columns."""
    return [F.col(f"{ENVELOPE}.{c}").alias(c) for c in ("before", "after", "op", "ts_ms")]


def _typed(spec: TableSpec, name: str, image: Column) -> Column:
    c = spec.col(name)
    v = image[name]
    if c.kind == "decimal":
        if spec.decimal_encoding == "base64":
            return decode_decimal(v, spec.decimal_precision, spec.decimal_scale).cast("double")
        if spec.decimal_encoding == "text":
            return parse_amount(v, f"decimal({spec.decimal_precision},{spec.decimal_scale})").cast("double")
        return v.cast("double")
    if c.kind == "timestamp":
        return epoch_to_timestamp(v, spec.timestamp_unit)
    return v


def change_rows(
    envelopes: DataFrame,
    spec: TableSpec,
    columns: Sequence[str] | None = None,
    at=None,
    keep: Iterable[str] = ("partition", "offset"),
    with_processed_time: bool = True,
) -> DataFrame:
    """Typed change rows from decoded envelopes.

    The key comes from ``after``, else ``before``; every other field comes
    from ``after`` only, so a delete carries its key and nulls.  Adds
    ``operation`` and full-precision ``event_time``; keeps the message
    position columns.  Rows without a key are dropped (they are dead
    letters); tombstones parse to a null envelope and drop too."""
    columns = list(columns or spec.names)
    after = F.col(f"{ENVELOPE}.after")
    out = []
    for name in columns:
        if name in spec.keys:
            out.append(change_key(name, ENVELOPE).alias(name))
        else:
            out.append(_typed(spec, name, after).alias(name))
    out += [F.col(f"{ENVELOPE}.op").alias("operation"),
            epoch_to_timestamp(F.col(f"{ENVELOPE}.ts_ms")).alias("event_time")]
    out += [F.col(k) for k in keep]
    if with_processed_time:
        out.append(processing_time(at).alias("processed_time"))
    return require_key(envelopes.select(*out), spec.keys)


def require_key(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Drop rows whose key is null."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.filter(cond)


def decode_changes(
    messages: DataFrame,
    spec: TableSpec,
    columns: Sequence[str] | None = None,
    at=None,
    keep: Iterable[str] = ("partition", "offset"),
    dedupe: bool = True,
    with_processed_time: bool = True,
) -> DataFrame:
    """Messages of one table's topic to change rows, one per distinct
    message.  Decoding happens before the de-duplication so that the
    shuffle carries only the decoded columns, never the raw payload."""
    keep = list(keep)
    extra = [c for c in MESSAGE_ID if c not in keep]
    rows = change_rows(decode_envelope(messages, spec), spec, columns, at, keep + extra, with_processed_time)
    if dedupe:
        # Copies of a message decode to identical rows (see distinct_messages).
        rows = rows.distinct()
    return rows.drop(*extra)


def dead_letters(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Messages with a value that yield no change row, with the reason:
    ``malformed`` when the value is not a JSON object, else ``keyless``.
    Tombstones are not errors, and a keyed message with a mistyped field is
    a change row."""
    e = decode_envelope(messages, spec)
    key = change_key(spec.key, ENVELOPE)
    reason = F.when(~is_json_object(payload_text("value")), F.lit("malformed")).otherwise(F.lit("keyless"))
    return (e.filter(F.col("value").isNotNull() & key.isNull())
            .select("topic", "partition", "offset", reason.alias("reason"), "key", "value", "timestamp"))


def classify_messages(messages: DataFrame, spec: TableSpec) -> DataFrame:
    """Label each message ``change``, ``tombstone`` or ``dead_letter``."""
    e = decode_envelope(messages, spec)
    key = change_key(spec.key, ENVELOPE)
    kind = (F.when(F.col("value").isNull(), F.lit("tombstone"))
            .when(key.isNotNull(), F.lit("change"))
            .otherwise(F.lit("dead_letter")))
    return e.withColumn("kind", kind).drop(ENVELOPE)


def unwrap_envelope(messages: DataFrame, spec: TableSpec, drop_tombstones: bool = False) -> DataFrame:
    """Envelope messages to flat ones: creates, updates and snapshot reads
    yield their ``after`` image as sent; deletes are dropped; tombstones
    pass with a null value unless ``drop_tombstones``.  Invalid envelopes
    give nothing."""
    text = payload_text("value")
    e = decode_envelope(messages, spec)
    key = change_key(spec.key, ENVELOPE)
    op = F.col(f"{ENVELOPE}.op")
    keep_event = key.isNotNull() & op.isin("c", "u", "r")
    cond = keep_event if drop_tombstones else (keep_event | F.col("value").isNull())
    after_text = F.get_json_object(text, "$.after")
    value = F.when(F.col("value").isNull(), F.lit(None).cast("binary")).otherwise(after_text.cast("binary"))
    return e.filter(cond).select("key", value.alias("value"), "topic", "partition", "offset", "timestamp")


def _wire_value(spec: TableSpec, name: str, col: Column) -> Column:
    kind = spec.col(name).kind
    if kind == "decimal":
        return encode_decimal(col, spec.decimal_scale)
    if kind == "timestamp":
        return to_epoch_micros(col)
    return col


def encode_events(events: DataFrame, spec: TableSpec, topic: str) -> DataFrame:
    """Typed change events (``before, after, op, ts_ms`` with typed row
    images) to keyed, schemaless JSON messages.  Nulls are written, never
    omitted; a tombstone (null value) follows each delete."""
    def image(side: str) -> Column:
        img = F.struct(*[_wire_value(spec, c, F.col(f"{side}.{c}")).alias(c) for c in spec.names])
        return F.when(F.col(side).isNotNull(), img)

    envelope = F.struct(image("before").alias("before"), image("after").alias("after"),
                        F.col("op").alias("op"), F.col("ts_ms").alias("ts_ms"))
    key_struct = F.struct(*[F.coalesce(F.col(f"after.{k}"), F.col(f"before.{k}")).alias(k) for k in spec.keys])
    opts = {"ignoreNullFields": "false"}
    value = F.to_json(envelope, opts).cast("binary")
    # one pass: a delete expands to its message followed by a tombstone
    values = F.when(F.col("op") == "d", F.array(value, F.lit(None).cast("binary"))).otherwise(F.array(value))
    return events.select(F.lit(topic).alias("topic"), F.to_json(key_struct, opts).cast("binary").alias("key"),
                         F.explode(values).alias("value"))


# -- flat messages -----------------------------------------------------------
def decode_flat(messages: DataFrame, spec: TableSpec, at=None, keep: Iterable[str] = ()) -> DataFrame:
    """Flat JSON row images to typed rows: integers as numbers, temporal
    fields kept as wire text, decimals read from trimmed decimal text as
    double.  A row needs a JSON object with an integer key; tombstones and
    junk give none.  Adds ``processed_time``."""
    r = messages.withColumn("_r", parse_payload("value", spec.flat_schema()))
    out = []
    for c in spec.columns:
        v = F.col(f"_r.{c.name}")
        out.append((parse_amount(v, "double") if c.kind == "decimal" else v).alias(c.name))
    out += [F.col(k) for k in keep]
    out.append(processing_time(at).alias("processed_time"))
    return require_key(r.select(*out), spec.keys)


def land_raw(messages: DataFrame, spec: TableSpec, columns: Sequence[str] | None = None,
             keep_position: bool = True) -> DataFrame:
    """Wire-typed fields plus ``kafka_timestamp`` and ``topic``, with no
    filter: tombstones and junk become rows of nulls.  Integers are read as
    numbers (null when absent, mistyped or beyond 64 bits); everything else
    stays as its wire text."""
    columns = list(columns or spec.names)
    numbers = {"long": T.LongType(), "int": T.IntegerType()}
    schema = T.StructType([T.StructField(c, numbers.get(spec.col(c).kind, T.StringType())) for c in columns])
    r = messages.withColumn("_r", parse_payload("value", schema))
    out = [F.col(f"_r.{c}").alias(c) for c in columns]
    out += [F.col("timestamp").alias("kafka_timestamp"), F.col("topic")]
    if keep_position:
        out += [F.col("partition"), F.col("offset")]
    return r.select(*out)


def apply_defaults(messages: DataFrame, spec: TableSpec, at, defaults: dict | None = None,
                   timestamps_typed: Sequence[str] = ()) -> DataFrame:
    """Flat records with omitted fields filled from the source schema's
    defaults.  Only absent fields take a default; an explicit null stays
    null.  ``timestamps_typed`` lists text columns to read as timestamps
    (ISO-8601, null when unreadable).  Other temporal columns keep their wire
    text, and the clock has the same form there (in UTC, to the microsecond)."""
    defaults = spec.defaults if defaults is None else defaults
    keys = F.json_object_keys(payload_text("value"))
    rows = decode_flat(messages.withColumn("_keys", keys), spec, at, keep=["_keys"]).drop("processed_time")
    out = []
    for c in spec.columns:
        v = F.col(c.name)
        if c.name in timestamps_typed:
            v = v.try_cast("timestamp")
        elif c.kind == "timestamp":
            v = temporal_text(v)
        if c.name in defaults:
            d = defaults[c.name]
            lit = processing_time(at) if d == CLOCK else F.lit(d)
            if c.name not in timestamps_typed and c.kind == "timestamp":
                lit = temporal_text(F.date_format(F.to_utc_timestamp(lit, F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"))
            v = F.when(F.array_contains(F.col("_keys"), c.name), v).otherwise(lit)
        out.append(v.alias(c.name))
    return rows.select(*out)

