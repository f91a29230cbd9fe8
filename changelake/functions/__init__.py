"""Scalar Column functions used by the decoders and reports."""

from changelake.functions.scalars import (
    change_key,
    day_bucket,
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

__all__ = [
    "change_key",
    "day_bucket",
    "decode_decimal",
    "encode_decimal",
    "epoch_to_timestamp",
    "is_json_object",
    "parse_amount",
    "parse_payload",
    "payload_text",
    "processing_time",
    "temporal_text",
    "to_epoch_micros",
]
