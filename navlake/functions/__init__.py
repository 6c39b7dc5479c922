"""Column expressions: dates, rates, percent returns, labels, name folding and similarity."""

from navlake.functions.expressions import (
    TRADING_DAYS,
    annual_pct_from_raw,
    classify_file,
    daily_factor_from_annual,
    exact_iso_date,
    first_line_trimmed,
    log_to_percent,
    name_date,
    nan_to_null,
    parse_minute_timestamp,
    rate_integer,
    series_label,
    short_name,
    year_month,
)
from navlake.functions.names import (
    edit_similarity,
    fold_name,
    name_similarity,
    sorted_words,
    trigram_overlap,
    trigrams,
)

__all__ = [
    "TRADING_DAYS", "annual_pct_from_raw", "classify_file", "daily_factor_from_annual",
    "exact_iso_date", "first_line_trimmed", "log_to_percent", "name_date", "nan_to_null",
    "parse_minute_timestamp", "rate_integer", "series_label", "short_name", "year_month",
    "edit_similarity", "fold_name", "name_similarity", "sorted_words", "trigram_overlap", "trigrams",
]
