"""Column expressions shared by the jobs; all run inside the JVM."""

from siteledger.functions.columns import (change_label, change_pct,
                                          change_trend, compact_date,
                                          count_text, date_label,
                                          fits_whole_number, is_compact_date,
                                          is_decimal_text,
                                          is_integer_text, one_decimal_text,
                                          percent_text, ratio_or_zero,
                                          round2_half_even, source_text,
                                          truncate_toward_zero, utc_date)

__all__ = [
    "change_label", "change_pct", "change_trend", "compact_date", "count_text",
    "date_label", "fits_whole_number", "is_compact_date", "is_decimal_text", "is_integer_text",
    "one_decimal_text", "percent_text", "ratio_or_zero", "round2_half_even",
    "source_text", "truncate_toward_zero", "utc_date",
]
