"""Tell rows that a join may match from rows that it cannot, before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits that mark hashes: 8 MB in all, however many hashes there are.
_BITS = 1 << 26


def split_by_hash(docs: DataFrame, row_hash: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The rows of ``docs`` whose hash may be in ``hashes`` (one column), and the other rows.

    Hashes are marked in a bitmap of fixed size, which every task gets.  A row in the
    second part has no match for certain, so its texts need not be moved for a
    join; with very many hashes more rows without a match are in the first part.
    """
    slot = F.pmod(F.col(hashes.columns[0]), F.lit(_BITS))
    marks = hashes.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    slot = F.pmod(row_hash, F.lit(_BITS))
    place = F.bitmap_bit_position(slot)
    byte = F.substring(F.col("m.bits"), (F.floor(place / 8) + 1).cast("int"), F.lit(1))
    marked = F.coalesce(F.getbit(F.conv(F.hex(byte), 16, 10).cast("int"), (place % 8).cast("int")) == 1, F.lit(False))
    # at most _BITS / 32768 rows of 4 KB each
    both = docs.alias("d").join(F.broadcast(marks).alias("m"), F.bitmap_bucket_number(slot) == F.col("m.bucket"), "left")
    return both.filter(marked).select("d.*"), both.filter(~marked).select("d.*")
