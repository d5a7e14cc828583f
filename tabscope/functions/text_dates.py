"""Text dates: shape detection, safe parsing, date masks and timestamp formats.

A text date gets the label of the first *shape* it matches as a whole
string, and a parsed date from the first matching shape that also names a
real calendar day.  Parsing never raises: impossible dates such as
``31.02.2024`` give NULL.  Separators are literal and nothing is trimmed.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN_FORMAT = "Unknown"

# Recognised text-date shapes, in the order they are tried:
# (label, whole-string regular expression, Spark datetime pattern).
# Day is [0-3][0-9], month [0-1][0-9], year [1-2][0-9]{3}.
DATE_SHAPES: tuple[tuple[str, str, str], ...] = (
    ("DD.MM.YYYY", r"\A[0-3][0-9]\.[0-1][0-9]\.[1-2][0-9]{3}\z", "dd.MM.yyyy"),
    ("YYYY-MM-DD", r"\A[1-2][0-9]{3}-[0-1][0-9]-[0-3][0-9]\z", "yyyy-MM-dd"),
    ("MM/DD/YYYY", r"\A[0-1][0-9]/[0-3][0-9]/[1-2][0-9]{3}\z", "MM/dd/yyyy"),
    ("DD/MM/YYYY", r"\A[0-3][0-9]/[0-1][0-9]/[1-2][0-9]{3}\z", "dd/MM/yyyy"),
    ("YYYY.MM.DD", r"\A[1-2][0-9]{3}\.[0-1][0-9]\.[0-3][0-9]\z", "yyyy.MM.dd"),
)


def date_format_label(c: Column) -> Column:
    """Label of the first shape the text matches, else ``Unknown``; NULL stays NULL."""
    expr = None
    for label, regex, _ in DATE_SHAPES:
        cond = c.rlike(regex)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        expr.otherwise(F.lit(UNKNOWN_FORMAT)))


def parse_text_date(c: Column) -> Column:
    """Date read by the first shape that matches and names a real day, else NULL.

    Every shape is as long as its pattern, so texts of another length are not searched.
    """
    return F.coalesce(*[
        F.when((F.octet_length(c) == len(pattern)) & c.rlike(regex), F.try_to_date(c, pattern))
        for _, regex, pattern in DATE_SHAPES
    ])


# Date-mask tokens, longest first, and the text each one stands for.
MASK_TOKENS: tuple[tuple[str, str], ...] = (
    ("YYYY", "[0-9]{4}"),
    ("YY", "[0-9]{2}"),
    ("MM", "(?:0[1-9]|1[0-2])"),
    ("DD", "(?:0[1-9]|[12][0-9]|3[01])"),
    ("M", "(?:[1-9]|1[0-2])"),
    ("D", "(?:[1-9]|[12][0-9]|3[01])"),
)


def date_mask_regex(mask: str) -> str:
    """Whole-string regular expression for a date mask such as ``DD.MM.YYYY``.

    Tokens are replaced longest first; every other character is literal.
    The mask tests shape only: ``31.02.2024`` has the shape of ``DD.MM.YYYY``.
    """
    out = []
    i = 0
    while i < len(mask):
        for token, regex in MASK_TOKENS:
            if mask.startswith(token, i):
                out.append(regex)
                i += len(token)
                break
        else:
            out.append(re.escape(mask[i]))
            i += 1
    return r"\A" + "".join(out) + r"\z"


DEFAULT_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Fixed-width datetime pattern letters and their digit counts, for the shape
# guard that keeps the parser from accepting wider or narrower fields.
_FIXED_FIELDS = {"yyyy": 4, "MM": 2, "dd": 2, "HH": 2, "mm": 2, "ss": 2}


def timestamp_shape_regex(fmt: str) -> str | None:
    """Whole-string shape of a fixed-width timestamp format, or None.

    ``yyyy-MM-dd HH:mm:ss`` becomes four digits, dash, two digits and so on.
    Formats with other pattern letters get no guard; the parser alone decides.
    """
    out = []
    i = 0
    while i < len(fmt):
        for token, width in _FIXED_FIELDS.items():
            if fmt.startswith(token, i):
                out.append("[0-9]{%d}" % width)
                i += len(token)
                break
        else:
            ch = fmt[i]
            if ch.isalpha() or ch == "'":
                return None
            out.append(re.escape(ch))
            i += 1
    return r"\A" + "".join(out) + r"\z"


def parses_as_timestamp(c: Column, fmt: str) -> Column:
    """True when the whole text is a real moment in the given format."""
    parsed = F.try_to_timestamp(c, F.lit(fmt)).isNotNull()
    shape = timestamp_shape_regex(fmt)
    return (c.rlike(shape) & parsed) if shape else parsed
