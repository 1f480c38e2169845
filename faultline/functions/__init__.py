"""Column expressions: log parsing, surrogate keys, day buckets and rounding."""

from faultline.functions.keys import (day_bucket, open_valid_to, rounded_mean, surrogate_key,
                                      year_ranges)
from faultline.functions.logparse import (clean_time_text, extract_sensor_id, measure_text,
                                          parse_event_time, parse_failure_log, parse_measure,
                                          replace_sentinel, split_fields)

__all__ = [
    "clean_time_text", "day_bucket", "extract_sensor_id", "measure_text", "open_valid_to",
    "parse_event_time", "parse_failure_log", "parse_measure", "replace_sentinel",
    "rounded_mean", "split_fields", "surrogate_key", "year_ranges",
]
