"""Column expressions shared by the operators; all run inside the JVM."""

from plateflow.functions.columns import (
    abs_whole_seconds,
    epoch_micros,
    header_int,
    header_long,
    header_text,
    key_hash_partition,
    last_header,
    price_tier,
    seconds_between,
    status_branch,
    utc_date,
    utf8_text,
)

__all__ = [
    "abs_whole_seconds",
    "epoch_micros",
    "header_int",
    "header_long",
    "header_text",
    "key_hash_partition",
    "last_header",
    "price_tier",
    "seconds_between",
    "status_branch",
    "utc_date",
    "utf8_text",
]
