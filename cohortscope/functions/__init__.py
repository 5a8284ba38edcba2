"""Column functions: text cleaning, month dates and the standard normal distribution."""

from cohortscope.functions.dates import month_start, parse_date_lenient, valid_month
from cohortscope.functions.stats import normal_cdf, two_sided_p
from cohortscope.functions.text import clean_label, code_prefix, normalize_key, strip_accents, trim_unicode

__all__ = [
    "clean_label", "code_prefix", "normalize_key", "strip_accents", "trim_unicode",
    "month_start", "parse_date_lenient", "valid_month", "normal_cdf", "two_sided_p",
]
