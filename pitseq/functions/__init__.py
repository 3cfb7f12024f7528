"""Column-level helpers: day parsing, UTC time arithmetic, sequence padding."""

from pitseq.functions.days import (
    DAY_MASK,
    as_day,
    day_range,
    day_start_micros,
    day_texts,
    parse_day,
    positive,
    utc_date,
    utc_midnight,
)
from pitseq.functions.sequences import history_length, newest_first, pad_to, zeros

__all__ = [
    "DAY_MASK",
    "as_day",
    "day_range",
    "day_start_micros",
    "day_texts",
    "parse_day",
    "positive",
    "utc_date",
    "utc_midnight",
    "history_length",
    "newest_first",
    "pad_to",
    "zeros",
]
