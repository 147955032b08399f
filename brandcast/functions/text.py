"""Text expressions: folding, word splitting, URL encoding, regex flags.

All are built-in Spark expressions (Java regex, ICU-backed case mapping), so
they stay inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space at either end of a text (Java regex, Unicode classes on).
EDGE_SPACE = r"(?U)^\s+|\s+$"
# Any run of Unicode white space.
SPACE_RUN = r"(?U)\s+"
# Separators between words: anything that is not a Unicode letter or digit.
NON_WORD = r"[^\p{L}\p{N}]+"
# Characters left as they are by URL encoding; every other UTF-8 byte is escaped.
URL_SAFE = r"[A-Za-z0-9._~-]"


def trim_space(text: Column) -> Column:
    return F.regexp_replace(text, EDGE_SPACE, "")


def fold_case_and_space(text: Column) -> Column:
    """Drop surrounding white space, then lower-case with full Unicode rules."""
    return F.lower(trim_space(text))


def normal_form(text: Column) -> Column:
    """Trim, collapse white-space runs to one space, lower-case; accents kept."""
    return F.lower(F.regexp_replace(trim_space(text), SPACE_RUN, " "))


def words(text: Column) -> Column:
    """Maximal runs of letters and digits, lower-cased, as an array."""
    return F.transform(F.filter(F.split(text, NON_WORD), lambda w: w != ""),
                       lambda w: F.lower(w))


def url_encode_strict(text: Column) -> Column:
    """Percent-encode every UTF-8 byte outside ``A-Z a-z 0-9 - _ . ~``.

    ``url_encode`` follows form encoding (space as ``+``, ``~`` escaped); the
    fixes below turn it into strict RFC 3986 encoding of the same bytes.
    """
    encoded = F.url_encode(text)
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    return F.replace(encoded, F.lit("%7E"), F.lit("~"))


def regex_with_case(pattern: str, ignore_case: bool) -> str:
    """A Java regex that ignores case with Unicode case folding when asked."""
    return ("(?iu)" + pattern) if ignore_case else pattern


def contains_match(text: Column, pattern: str, ignore_case: bool) -> Column:
    """True when ``pattern`` matches anywhere in ``text``; NULL text never matches."""
    return F.coalesce(text.rlike(regex_with_case(pattern, ignore_case)), F.lit(False))
