"""SQL fragments for the reference queries kept beside each job.

Each job module keeps a plain-SQL statement of what it returns, written for
DuckDB over the same Parquet tables (registered as views under their table
names). The test suite runs both and compares rows. These helpers spell the
shared column rules once, in DuckDB's dialect.
"""

from __future__ import annotations


def norm_reg(x: str) -> str:
    """Registration key: drop one trailing '.0', then trim."""
    return f"trim(regexp_replace({x}, '\\.0$', ''))"


def amount(x: str) -> str:
    """Brazilian amount text to DECIMAL(15,2); junk gives 0, NULL stays NULL."""
    t = f"translate(trim({x}), ',.', '.')"
    return (f"(CASE WHEN {x} IS NULL THEN NULL ELSE coalesce(CASE WHEN regexp_full_match({t}, "
            f"'[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN try_cast({t} AS DECIMAL(15,2)) END, "
            f"0::DECIMAL(15,2)) END)")


def claims(x: str) -> str:
    return f"(upper({x}) LIKE '%EVENTOS%' OR upper({x}) LIKE '%SINISTROS%')"


def clean_cnpj(x: str) -> str:
    return f"trim(translate({x}, './-', ''))"


def valid_cnpj(x: str) -> str:
    """Check-digit validation of a tax id text, written out digit by digit."""
    c = clean_cnpj(x)

    def d(i: int) -> str:
        return f"(ascii(substr({c}, {i + 1}, 1)) - 48)"

    def ok(n: int) -> str:
        s = " + ".join(f"{d(i)} * {(n - 1 - i) % 8 + 2}" for i in range(n))
        return f"(CASE WHEN ({s}) % 11 < 2 THEN 0 ELSE 11 - ({s}) % 11 END) = {d(n)}"

    return (f"coalesce(regexp_full_match({c}, '[0-9]{{14}}') AND NOT regexp_full_match({c}, "
            f"'0{{14}}|1{{14}}|2{{14}}|3{{14}}|4{{14}}|5{{14}}|6{{14}}|7{{14}}|8{{14}}|9{{14}}') "
            f"AND CASE WHEN regexp_full_match({c}, '[0-9]{{14}}') THEN ({ok(12)}) AND ({ok(13)}) "
            f"ELSE false END, false)")
