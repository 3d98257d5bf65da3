"""Column expressions shared by the operators. All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from feedlens.functions.metrics import (
    caption_language,
    caption_length,
    cyrillic_letters,
    engagement,
    hashtag_count,
    is_carousel,
    latin_letters,
    length_bucket,
)
from feedlens.functions.rounding import round_half_even
from feedlens.functions.time import (
    month_name,
    parse_post_time,
    utc_date,
    utc_hour,
    weekday_name,
    weekday_number,
)

__all__ = [
    "caption_length",
    "cyrillic_letters",
    "engagement",
    "hashtag_count",
    "is_carousel",
    "latin_letters",
    "length_bucket",
    "month_name",
    "parse_post_time",
    "round_half_even",
    "utc_date",
    "utc_hour",
    "weekday_name",
    "weekday_number",
]
