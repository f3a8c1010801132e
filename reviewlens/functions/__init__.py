"""Column expressions: parsing of raw review text fields and small helpers."""

from reviewlens.functions.parsing import (
    day_bucket,
    duration_units,
    is_blank,
    month_label,
    parse_rating,
    parse_review_count,
    parse_review_date,
    percentage,
    seconds_between,
    text_length,
    whole_seconds,
)
from reviewlens.functions.keys import record_encoding, row_key
