"""Archive names, reporting periods and reference dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from filingspark.functions.text import ARCHIVE_NAME, col_of, strip_space

ISO_DATE = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
BR_DATE = r"\A[0-9]{2}/[0-9]{2}/[0-9]{4}\z"


def quarter_label(archive: Column | str) -> Column:
    """``'1T'`` from ``'1T2025.zip'``: the first two characters, as the ledger tags it."""
    return F.substring(col_of(archive), 1, 2)


def year_label(archive: Column | str) -> Column:
    """``'2025'`` from ``'1T2025.zip'``: characters 3 to 6."""
    return F.substring(col_of(archive), 3, 4)


def is_archive_name(archive: Column | str) -> Column:
    return col_of(archive).rlike(ARCHIVE_NAME)


def archive_quarter(archive: Column | str) -> Column:
    """Quarter 1-4 of a well-formed archive name, else NULL."""
    a = col_of(archive)
    return F.when(is_archive_name(a), F.substring(a, 1, 1).cast("int"))


def archive_year(archive: Column | str) -> Column:
    """Year of a well-formed archive name, else NULL."""
    a = col_of(archive)
    return F.when(is_archive_name(a), F.substring(a, 3, 4).cast("int"))


def period_key(year: Column | str, quarter: Column | str) -> Column:
    """Sortable period number ``year * 10 + quarter``, e.g. 20251."""
    return col_of(year) * 10 + col_of(quarter)


def quarter_index(year: Column | str, quarter: Column | str) -> Column:
    """Consecutive quarter number ``year * 4 + quarter - 1``; adjacent quarters differ by 1."""
    return col_of(year) * 4 + col_of(quarter) - 1


def reference_date(c: Column | str) -> Column:
    """Date from ``yyyy-MM-dd`` or else ``dd/MM/yyyy`` over the whole stripped text.

    Impossible dates such as 31/02 and any other text give NULL.
    """
    t = strip_space(col_of(c))
    iso = F.when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
    br = F.when(t.rlike(BR_DATE), F.try_to_date(t, "dd/MM/yyyy"))
    return F.coalesce(iso, br)


def growth_percent(first: Column | str, last: Column | str) -> Column:
    """``(last - first) / first * 100`` as a double; NULL when first is 0 or either is NULL."""
    f, l = col_of(first).cast("double"), col_of(last).cast("double")
    return F.when(f != 0, (l - f) / f * 100)
