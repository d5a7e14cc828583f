"""Turkish identity number (TCKN) validation as a Spark expression.

A number is valid when it is exactly eleven ASCII digits d1..d11, d1 is not
0, and

* d10 = (7 * (d1 + d3 + d5 + d7 + d9) - (d2 + d4 + d6 + d8)) mod 10,
* d11 = (d1 + ... + d10) mod 10,

taking the non-negative remainder in both.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TCKN_SHAPE = r"\A[1-9][0-9]{10}\z"


def _digit(c: Column, position: int) -> Column:
    # code point of the character minus that of '0'; no cast, so no ANSI error
    return F.ascii(F.substring(c, position, 1)) - F.lit(48)


def tckn_is_valid(c: Column) -> Column:
    """True for a valid identity number, false otherwise, NULL for NULL."""
    d = {i: _digit(c, i) for i in range(1, 12)}
    odd = d[1] + d[3] + d[5] + d[7] + d[9]
    even = d[2] + d[4] + d[6] + d[8]
    tenth_ok = F.pmod(F.lit(7) * odd - even, F.lit(10)) == d[10]
    first_ten = d[1] + d[2] + d[3] + d[4] + d[5] + d[6] + d[7] + d[8] + d[9] + d[10]
    eleventh_ok = F.pmod(first_ten, F.lit(10)) == d[11]
    return F.when(c.isNull(), F.lit(None).cast("boolean")).otherwise(
        F.when((F.octet_length(c) == 11) & c.rlike(TCKN_SHAPE), tenth_ok & eleventh_ok).otherwise(F.lit(False)))
