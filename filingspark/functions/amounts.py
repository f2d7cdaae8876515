"""Money parsing for Brazilian-formatted balances."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingspark.functions.text import col_of, strip_space

MONEY = "decimal(15,2)"
MONEY_SUM = "decimal(25,2)"

# After the rewrite below, a parseable amount is an optionally signed plain decimal.
PLAIN_NUMBER = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)\z"
# A point decimal as written in warehouse load files: sign, digits, optional fraction.
POINT_DECIMAL = r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z"
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def parse_amount(c: Column | str) -> Column:
    """Brazilian number text to ``decimal(15,2)``.

    Strips whitespace, deletes every ``.``, turns ``,`` into ``.`` and reads
    the result rounded half-up to cents. Text that is not a plain number, or
    does not fit ``decimal(15,2)``, gives 0.00; NULL stays NULL. So
    ``'1.234,56'`` is 1234.56 and ``'1234.56'`` is 123456.00.
    """
    src = col_of(c)
    rewritten = F.translate(strip_space(src), ",.", ".")
    parsed = F.when(rewritten.rlike(PLAIN_NUMBER), rewritten.try_cast(MONEY))
    return F.when(src.isNotNull(), F.coalesce(parsed, F.lit(0).cast(MONEY)))


def parse_point_decimal(c: Column | str) -> Column:
    """Point-decimal text to ``decimal(15,2)``, NULL when it is not one or overflows."""
    src = col_of(c)
    return F.when(src.rlike(POINT_DECIMAL), src.try_cast(MONEY))


def parse_int_text(c: Column | str) -> Column:
    """Optional sign and digits to ``int``, NULL when not that shape or out of range."""
    src = col_of(c)
    return F.when(src.rlike(INTEGER_TEXT), src.try_cast("int"))
