"""Column functions on hand-made values, including odd ones, and property checks."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from filingspark.functions import (archive_quarter, archive_year, clean_cnpj, is_valid_cnpj,
                                   normalize_registration, parse_amount, quarter_label,
                                   reference_date, year_label)


def one_column(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_normalize_registration(spark):
    got = one_column(spark, ["123.0", " 123 ", " 123.0", "123.0 ", "123.00", "0123", None,
                             "\t123 ", "123.0\n"], normalize_registration)
    assert got == ["123", "123", "123", "123.0", "123.00", "0123", None, "123", "123.0"]


def test_clean_cnpj_keeps_other_characters(spark):
    got = one_column(spark, ["11.222.333/0001-81", " 1122 ", "11 222", None], clean_cnpj)
    assert got == ["11222333000181", "1122", "11 222", None]


def test_is_valid_cnpj_cases(spark):
    valid = ["11222333000181", "11.222.333/0001-81", " 11222333000181 ", "01234567000195",
             "11222338000104", "11222335000170"]
    invalid = ["11222333000180", "11222333000171", "1234567000195", "11222333000181.0",
               "00000000000000", "11 222333000181", "1122233300018A", "", None,
               "١١٢٢٢٣٣٣٠٠٠١٨١"]  # Arabic-Indic digits are not ASCII digits
    assert one_column(spark, valid, is_valid_cnpj) == [True] * len(valid)
    assert one_column(spark, invalid, is_valid_cnpj) == [False] * len(invalid)


def test_parse_amount_cases(spark):
    values = ["1.234,56", "1234,5", "-50,00", " 7,5 ", "1.000", "1234.56", "1,005", "-1,005",
              "abc", "R$ 10,00", "1,2,3", "(5,00)", "-", "n/d", "", "1e5", "+5",
              "99999999999999,99", None]
    expected = ["1234.56", "1234.50", "-50.00", "7.50", "1000.00", "123456.00", "1.01", "-1.01",
                "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "0.00", "5.00",
                "0.00", None]
    got = one_column(spark, values, parse_amount)
    assert got == [None if e is None else Decimal(e) for e in expected]


def test_archive_labels_and_numbers(spark):
    df = spark.createDataFrame([("3T2024.zip",), ("5T2025.zip",), ("1t2025.zip",),
                                ("2T2025_retificado.zip",)], "a string")
    rows = df.select(quarter_label("a"), year_label("a"), archive_quarter("a"),
                     archive_year("a")).collect()
    assert [tuple(r) for r in rows] == [("3T", "2024", 3, 2024), ("5T", "2025", None, None),
                                        ("1t", "2025", None, None), ("2T", "2025", None, None)]


def test_reference_date(spark):
    got = one_column(spark, ["2025-04-01", "01/04/2025", " 2025-04-01 ", "31/02/2025", "x",
                             "20250401", "2025-4-1", None], reference_date)
    day = dt.date(2025, 4, 1)
    assert got == [day, day, day, None, None, None, None, None]


def cnpj_with_check_digits(base12: str) -> str:
    digits = [int(c) for c in base12]
    for n in (12, 13):
        r = sum(d * ((n - 1 - i) % 8 + 2) for i, d in enumerate(digits[:n])) % 11
        digits.append(0 if r < 2 else 11 - r)
    return "".join(map(str, digits))


@settings(max_examples=40, deadline=None)
@given(st.text(alphabet="0123456789", min_size=12, max_size=12), st.integers(1, 9))
def test_generated_cnpj_passes_and_changed_digit_fails(spark, base, shift):
    good = cnpj_with_check_digits(base)
    bad = good[:13] + str((int(good[13]) + shift) % 10)
    punctuated = f"{good[:2]}.{good[2:5]}.{good[5:8]}/{good[8:12]}-{good[12:]}"
    got = one_column(spark, [good, bad, punctuated], is_valid_cnpj)
    all_same = len(set(good)) == 1
    assert got == [not all_same, False, not all_same]


@settings(max_examples=40, deadline=None)
@given(st.decimals(min_value=Decimal("-9999999999999.99"), max_value=Decimal("9999999999999.99"),
                   places=2, allow_nan=False, allow_infinity=False))
def test_brazilian_format_round_trips(spark, value):
    sign = "-" if value < 0 else ""
    whole, cents = f"{abs(value):.2f}".split(".")
    grouped = f"{int(whole):,}".replace(",", ".")
    text = f"{sign}{grouped},{cents}"
    assert one_column(spark, [text], parse_amount) == [value]


def test_load_file_value_parsers(spark):
    from filingspark.functions import parse_int_text, parse_point_decimal
    ints = one_column(spark, ["2025", "+5", "-0", " 5", "5 ", "1T", "2147483648", "", None],
                      parse_int_text)
    assert ints == [2025, 5, 0, None, None, None, None, None, None]
    money = one_column(spark, ["1.00", "-1.005", "+2", "1.", ".5", "1,00", "1e3",
                               "9999999999999.99", "10000000000000.00", None], parse_point_decimal)
    assert money == [Decimal("1.00"), Decimal("-1.01"), Decimal("2.00"), None, None, None, None,
                     Decimal("9999999999999.99"), None, None]
