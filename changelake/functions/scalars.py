"""Built-in-only Column expressions (no Python UDFs), so they stay inside
whole-stage code generation and work the same on batch and streaming frames."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Standard base64 alphabet with padding; anything else is not base64.
_BASE64_RE = r"^([A-Za-z0-9+/]{4})*([A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$"
# A plain decimal numeral: optional sign, digits, optional fraction.
_DECIMAL_TEXT_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"

# Epoch seconds at which year 1 begins and year 9999 ends.
FIRST_SECOND, END_SECOND = -62135596800, 253402300800


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def payload_text(col) -> Column:
    """Message bytes as UTF-8 text, invalid byte sequences replaced."""
    return F.make_valid_utf8(_c(col).cast("string"))


def is_json_object(text) -> Column:
    """True when the text is a valid JSON object; null input gives false."""
    return F.json_object_keys(_c(text)).isNotNull()


def parse_payload(col, schema: T.StructType, binary: bool = True, strings_only: bool = False) -> Column:
    """Bytes (or text) to a struct under a declared schema, permissively:
    absent or mistyped fields become null, unknown fields are ignored.

    A text field takes any JSON value as its text; with ``strings_only`` it
    takes JSON strings, and anything else is null."""
    text = payload_text(col) if binary else _c(col)
    if strings_only:  # a text field with another value gets a name that the schema does not know
        text = F.regexp_replace(text, rf'"({"|".join(sorted(_text_fields(schema)))})"(\s*:\s*[^"n\s])', '"-$1"$2')
    return F.from_json(text, schema)


def _text_fields(schema: T.StructType) -> set[str]:
    inner = [_text_fields(f.dataType) for f in schema.fields if isinstance(f.dataType, T.StructType)]
    return {f.name for f in schema.fields if isinstance(f.dataType, T.StringType)}.union(*inner)


def change_key(name: str, envelope: str = "e") -> Column:
    """Key of a change event: from the new image, else from the old one."""
    return F.coalesce(F.col(f"{envelope}.after.{name}"), F.col(f"{envelope}.before.{name}"))


def epoch_to_timestamp(col, unit: str = "ms", whole_seconds: bool = False) -> Column:
    """Epoch number to a timestamp.  ``unit`` is ``s``, ``ms`` or ``us``.
    Null for times outside the years 1 to 9999."""
    c = _c(col)
    if unit == "ms":
        ts, per_second = F.timestamp_millis(c), 1000
    elif unit == "us":
        ts, per_second = F.timestamp_micros(c), 1_000_000
    elif unit == "s":
        ts, per_second = F.timestamp_seconds(c), 1
    else:
        raise ValueError(f"unknown epoch unit {unit!r}")
    ts = F.when((c >= FIRST_SECOND * per_second) & (c < END_SECOND * per_second), ts)
    return F.date_trunc("second", ts) if whole_seconds else ts


def to_epoch_micros(col) -> Column:
    return F.unix_micros(_c(col).cast("timestamp"))


def parse_amount(col, dtype: str = "double") -> Column:
    """Decimal text to a number after trimming white space; null when the
    text is not a plain decimal numeral (empty, '12,50', ...)."""
    t = F.regexp_replace(_c(col), r"^\s+|\s+$", "")
    return F.when(t.rlike(_DECIMAL_TEXT_RE), t.try_cast(dtype))


def decode_decimal(col, precision: int = 10, scale: int = 2) -> Column:
    """Base64 of a big-endian two's-complement unscaled integer to
    DECIMAL(precision, scale).  Null for empty or non-base64 text and for
    values that do not fit.  Text is never read as a decimal numeral.

    The bytes are read as hex, sign-extended to 8 bytes and converted as a
    signed 64-bit number; wider inputs only fit when their extra leading
    bytes are pure sign extension."""
    text = _c(col)
    h = F.hex(F.try_to_binary(text, F.lit("base64")))
    n = F.length(h)
    high_digits = ["8", "9", "A", "B", "C", "D", "E", "F"]
    negative = F.substring(h, 1, 1).isin(*high_digits)
    short = F.lpad(h, 16, F.when(negative, F.lit("F")).otherwise(F.lit("0")))
    tail = F.substring(h, -16, 16)
    prefix = F.substring(h, F.lit(1), F.greatest(n - F.lit(16), F.lit(0)))
    tail_negative = F.substring(tail, 1, 1).isin(*high_digits)
    wide_ok = (tail_negative & prefix.rlike("^F*$")) | (~tail_negative & prefix.rlike("^0*$"))
    hex16 = F.when(n <= 16, short).when(wide_ok, tail)
    unscaled = F.conv(hex16, 16, -10).cast(T.DecimalType(20, 0))
    value = unscaled / F.lit(10 ** scale).cast(T.DecimalType(20, 0))
    valid = text.rlike(_BASE64_RE) & (F.length(text) > 0) & (n > 0)
    return F.when(valid, value.try_cast(T.DecimalType(precision, scale)))


def encode_decimal(col, scale: int = 2) -> Column:
    """DECIMAL to base64 of its big-endian two's-complement unscaled value
    in the fewest bytes (0.00 is 'AA==', 99.99 is 'Jw8=')."""
    unscaled = (_c(col) * F.lit(10 ** scale)).cast("long")
    h = F.hex(unscaled)  # two's complement, 16 digits for negatives
    even = F.when(F.length(h) % 2 == 1, F.concat(F.lit("0"), h)).otherwise(h)
    positive = F.when(F.substring(even, 1, 1).isin("8", "9", "A", "B", "C", "D", "E", "F"),
                      F.concat(F.lit("00"), even)).otherwise(even)
    negative = F.regexp_replace(h, r"^(FF)+(?=[89A-F][0-9A-F])", "")
    minimal = F.when(unscaled < 0, negative).otherwise(positive)
    return F.when(_c(col).isNotNull(), F.base64(F.unhex(minimal)))


def temporal_text(col) -> Column:
    """Keep a temporal field as its wire text."""
    return _c(col).cast("string")


def processing_time(at=None) -> Column:
    """The run's clock: a fixed instant when ``at`` is given, else now."""
    if at is None:
        return F.current_timestamp()
    if isinstance(at, str):
        return F.lit(at).cast("timestamp")
    if isinstance(at, _dt.datetime):
        if at.tzinfo is None:
            at = at.replace(tzinfo=_dt.timezone.utc)
        return F.lit(at.astimezone(_dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
    return _c(at)


def epoch_millis_of(at) -> int:
    """Epoch milliseconds of an ISO instant (UTC when no offset is given)."""
    if isinstance(at, str):
        at = _dt.datetime.fromisoformat(at.replace("Z", "+00:00"))
    if at.tzinfo is None:
        at = at.replace(tzinfo=_dt.timezone.utc)
    return int(round(at.timestamp() * 1000))


def day_bucket(col) -> Column:
    """Truncate to UTC midnight; the result is a timestamp."""
    return F.date_trunc("day", _c(col))
