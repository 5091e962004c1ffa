"""Column -> Column building blocks; all are native Spark expressions."""

from payscope.functions.keys import NULL_KEY_TOKEN, surrogate_key
from payscope.functions.masking import (REDACTED, contains_any, is_numeric_id, mask_id,
                                        mask_words, partial_mask)
from payscope.functions.parsing import (is_iso_timestamp_text, is_malformed_number, number_text,
                                        parse_decimal, parse_failed, parse_timestamp, parse_year,
                                        try_parse_decimal, try_parse_year)
from payscope.functions.scoring import (TENURE_LABELS, abs_variance, anomaly_severity,
                                        calendar_day, shift_days, tenure_bracket,
                                        timestamp_literal, total_pay, z_score)
from payscope.functions.text import clean_text, clean_title, clean_upper, trim_spaces

__all__ = [
    "NULL_KEY_TOKEN", "REDACTED", "TENURE_LABELS", "abs_variance", "anomaly_severity",
    "calendar_day", "clean_text", "clean_title", "clean_upper", "contains_any",
    "is_iso_timestamp_text", "is_malformed_number", "is_numeric_id", "mask_id", "mask_words",
    "number_text", "parse_decimal", "parse_failed", "parse_timestamp", "parse_year",
    "partial_mask", "shift_days", "surrogate_key", "tenure_bracket", "timestamp_literal",
    "total_pay", "trim_spaces", "try_parse_decimal", "try_parse_year", "z_score",
]
