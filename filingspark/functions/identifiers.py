"""Registration numbers and company tax ids (CNPJ) as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingspark.functions.text import col_of, strip_space

# A float-read identifier ends in this text, e.g. '123.0'.
FLOAT_SUFFIX = ".0"

CNPJ_DIGITS = 14
CNPJ_SHAPE = r"\A[0-9]{14}\z"
CNPJ_ONE_DIGIT_REPEATED = r"\A([0-9])\1{13}\z"


def normalize_registration(c: Column | str) -> Column:
    """Registration number as a join key.

    Removes one trailing ``.0`` and then strips surrounding whitespace, in
    that order: ``' 123.0'`` becomes ``'123'`` but ``'123.0 '`` becomes
    ``'123.0'``. NULL stays NULL, so it never matches anything.
    """
    text = col_of(c).cast("string")
    without_tail = F.when(text.endswith(FLOAT_SUFFIX), text.substr(F.lit(1), F.length(text) - 2))
    return strip_space(F.coalesce(without_tail, text))


def clean_cnpj(c: Column | str) -> Column:
    """Tax id with every ``.``, ``/`` and ``-`` removed, then stripped."""
    return strip_space(F.translate(col_of(c), "./-", ""))


def _check_digit_ok(digits: list[Column], n: int) -> Column:
    # Digit n is the check digit of the first n digits: weights run 2..9 from
    # the right and repeat; r = weighted sum mod 11 gives 0 if r < 2, else 11 - r.
    total = sum(digits[i] * ((n - 1 - i) % 8 + 2) for i in range(n))
    r = total % 11
    expected = F.when(r < 2, F.lit(0)).otherwise(11 - r)
    return expected == digits[n]


def is_valid_cnpj_clean(cleaned: Column | str) -> Column:
    """Check-digit validation of an already cleaned tax id; never NULL."""
    c = col_of(cleaned)
    digits = [F.ascii(F.substring(c, i + 1, 1)) - 48 for i in range(CNPJ_DIGITS)]
    valid = (c.rlike(CNPJ_SHAPE) & ~c.rlike(CNPJ_ONE_DIGIT_REPEATED)
             & _check_digit_ok(digits, 12) & _check_digit_ok(digits, 13))
    return F.coalesce(valid, F.lit(False))


def is_valid_cnpj(c: Column | str) -> Column:
    """True only for 14 ASCII digits, not all equal, with both check digits right."""
    return is_valid_cnpj_clean(clean_cnpj(c))
