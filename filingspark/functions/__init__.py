"""Column expressions used by the jobs; all run natively in Spark."""

from filingspark.functions.amounts import (MONEY, MONEY_SUM, parse_amount, parse_int_text,
                                           parse_point_decimal)
from filingspark.functions.identifiers import (clean_cnpj, is_valid_cnpj, is_valid_cnpj_clean,
                                               normalize_registration)
from filingspark.functions.periods import (archive_quarter, archive_year, growth_percent,
                                           is_archive_name, period_key, quarter_index,
                                           quarter_label, reference_date, year_label)
from filingspark.functions.text import is_claims, is_claims_flag, strip_space

__all__ = [
    "MONEY", "MONEY_SUM", "parse_amount", "parse_int_text", "parse_point_decimal",
    "clean_cnpj", "is_valid_cnpj", "is_valid_cnpj_clean", "normalize_registration",
    "archive_quarter", "archive_year", "growth_percent", "is_archive_name", "period_key",
    "quarter_index", "quarter_label", "reference_date", "year_label",
    "is_claims", "is_claims_flag", "strip_space",
]
