"""Reading the CSV members of quarterly filing archives.

``filing_files`` holds one row per archive member with its raw bytes. A
member is Latin-1 text, ``;`` separated, with ``"`` quoting (quotes doubled
inside), CRLF or LF line ends and a header first. Headers drift between
members: names come in any case and with spaces, columns are reordered,
missing or extra. Fields are therefore bound by header name per member.

Everything runs as built-in Spark expressions: decode, split into lines,
explode, split each line on separators outside quotes, and pick fields by
their position in that member's header. One member is one input row, so
the lines of a member are produced inside one task; members spread across
tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filingspark.functions.text import col_of, is_claims_flag, strip_space

MEMBER_ENCODING = "ISO-8859-1"
# Ledger fields a member can carry, in output order.
MEMBER_FIELDS = ["DATA", "REG_ANS", "CD_CONTA_CONTABIL", "DESCRICAO",
                 "VL_SALDO_INICIAL", "VL_SALDO_FINAL"]
LINE_BREAK = r"\r?\n"
# A ';' followed by an even number of quotes up to the end of the line lies outside quotes
# (possessive quantifiers: the lookahead never backtracks).
FIELD_SEPARATOR = r';(?=(?:[^"]*+"[^"]*+")*+[^"]*+\z)'
QUOTED = r'(?s)\A".*"\z'


def is_csv_member(member_name: Column | str) -> Column:
    return F.lower(col_of(member_name)).endswith(".csv")


def unquote(field: Column | str) -> Column:
    """Field text without its surrounding quotes, doubled quotes undone; empty is NULL."""
    f = col_of(field)
    inner = F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"')
    value = F.when(f.rlike(QUOTED), inner).otherwise(f)
    return F.when(value != "", value)


def split_fields(line: Column | str) -> Column:
    """Fields of one line; only lines holding a quote pay for the quote-aware split."""
    text = col_of(line)
    return F.when(text.contains('"'), F.split(text, FIELD_SEPARATOR, -1)) \
        .otherwise(F.split(text, ";", -1))


def header_names(header_line: Column | str) -> Column:
    """Header names unquoted, stripped and upper-cased, in file order."""
    return F.transform(split_fields(header_line), lambda h: F.coalesce(F.upper(strip_space(unquote(h))), F.lit("")))


def field_by_name(fields: Column, columns: Column, name: str) -> Column:
    """The field under header ``name``, NULL when the member has no such column."""
    pos = F.array_position(columns, name).cast("int")
    return F.when(pos > 0, unquote(F.try_element_at(fields, pos)))


def member_lines(files: DataFrame) -> DataFrame:
    """Every line of every CSV member with its position, plus the member's header names.

    Output: ``path, archive_name, member_name, columns, pos, is_data, line``;
    ``pos`` 0 is the header, and ``is_data`` is false for the header and for
    the empty piece after a final line break.
    """
    text = F.decode(F.col("content"), MEMBER_ENCODING)
    split = (files.filter(is_csv_member("member_name"))
             .select("path", "archive_name", "member_name",
                     F.split(text, LINE_BREAK, -1).alias("lines")))
    with_header = split.select("path", "archive_name", "member_name",
                               header_names(F.col("lines")[0]).alias("columns"),
                               F.size("lines").alias("n"), "lines")
    exploded = with_header.select("path", "archive_name", "member_name", "columns", "n",
                                  F.posexplode("lines").alias("pos", "line"))
    trailing = (F.col("pos") == F.col("n") - 1) & (F.col("line") == "")
    return exploded.select("path", "archive_name", "member_name", "columns", "pos",
                           ((F.col("pos") >= 1) & ~trailing).alias("is_data"), "line")


def bind_fields(lines: DataFrame, fields: list[str] = MEMBER_FIELDS) -> DataFrame:
    """Data lines with the wanted fields bound by header name (text, not trimmed)."""
    data = lines.filter("is_data").withColumn("_f", split_fields("line"))
    return data.select(
        "path", "archive_name", "member_name", "columns",
        (F.col("pos") + 1).cast("bigint").alias("line_no"),
        *[field_by_name(F.col("_f"), F.col("columns"), name).alias(name) for name in fields])


def scan_filing_members(files: DataFrame, fields: list[str] = MEMBER_FIELDS) -> DataFrame:
    """All-text ledger rows of every CSV member, one per data line, repeats kept."""
    return (bind_fields(member_lines(files), fields)
            .select("archive_name", "member_name", "line_no", *fields))


def member_inventory(files: DataFrame) -> DataFrame:
    """One row per member: whether it is read, its header names and line counts.

    Line counts come from the exploded lines aggregated back per member; all
    lines of a member come from one input row, so the partial aggregate in
    that task already holds the member's final counts.
    """
    lines = member_lines(files)
    descr = field_by_name(split_fields("line"), F.col("columns"), "DESCRICAO")
    counted = (lines.groupBy("path", "archive_name", "member_name", "columns")
               .agg(F.count_if("is_data").alias("data_lines"),
                    F.count_if(F.col("is_data") & is_claims_flag(descr)).alias("claims_lines")))
    csv = counted.select(
        "archive_name", "member_name", F.lit(True).alias("is_csv"), "columns",
        F.array_contains("columns", "DESCRICAO").alias("has_descricao"),
        F.array_contains("columns", "VL_SALDO_FINAL").alias("has_valor"),
        "data_lines", "claims_lines")
    other = (files.filter(~is_csv_member("member_name"))
             .select("archive_name", "member_name", F.lit(False).alias("is_csv"),
                     F.lit(None).cast("array<string>").alias("columns"),
                     F.lit(False).alias("has_descricao"), F.lit(False).alias("has_valor"),
                     F.lit(0).cast("bigint").alias("data_lines"),
                     F.lit(0).cast("bigint").alias("claims_lines")))
    return csv.unionByName(other)
