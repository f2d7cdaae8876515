"""Text patterns and predicates shared by the jobs.

All of them are native Spark expressions, so they run inside whole-stage
code generation with no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Regular expressions (Java syntax) used across the jobs:
#   YEAR_DIR      a listing href that is exactly four digits and a slash
#   ARCHIVE       a quarterly archive name: quarter 1-4, "T", four-digit year, ".zip" (case-sensitive)
#   ARCHIVE_NAME  the same name as a whole text
#   HREF          the href value of an anchor tag with its quotes, read attribute by attribute
YEAR_DIR = r"\A[0-9]{4}/\z"
ARCHIVE = r"([1-4]T[0-9]{4}\.zip)"
ARCHIVE_NAME = r"\A[1-4]T[0-9]{4}\.zip\z"
_VALUE = r"""(?:"[^"]*"|'[^']*'|[^\s"'>]+)"""
HREF = rf"""(?i)<a(?:\s+(?!href[\s=])[^\s=>"']+(?:\s*=\s*{_VALUE})?)*\s+href\s*=\s*({_VALUE})"""

# Account descriptions of claims expenses contain one of these words, in any letter case.
CLAIMS_WORDS = ("EVENTOS", "SINISTROS")


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The Unicode White_Space characters (what Java's (?U)\s matches): tab, line feed, vertical
# tab, form feed, carriage return, space, next line, no-break space, ogham space mark,
# en quad through hair space, line separator, paragraph separator, narrow no-break space,
# medium mathematical space and ideographic space.
WHITE_SPACE = ("\u0009\u000a\u000b\u000c\u000d\u0020\u0085\u00a0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` keeps tabs).

    ``btrim`` with the White_Space set does this without a regular expression.
    """
    return F.btrim(col_of(c), F.lit(WHITE_SPACE))


def is_claims(description: Column | str) -> Column:
    """True when the description names a claims account; NULL stays NULL."""
    upper = F.upper(col_of(description))
    cond = upper.contains(CLAIMS_WORDS[0])
    for word in CLAIMS_WORDS[1:]:
        cond = cond | upper.contains(word)
    return cond


def is_claims_flag(description: Column | str) -> Column:
    """Like :func:`is_claims`, with NULL descriptions counted as not claims."""
    return F.coalesce(is_claims(description), F.lit(False))
