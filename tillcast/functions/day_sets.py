"""Date sets encoded as bitmasks, with 64 consecutive days per long.

Grouping by :func:`day_block` and aggregating with :func:`day_mask` counts and compares distinct
dates exactly, and shuffles up to 64 times fewer rows than grouping by date.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_BLOCK_BITS = 6
_BLOCK_DAYS = 2**_BLOCK_BITS


def day_block(date_col: Column | str) -> Column:
    """Return the index of the 64-day block containing the date, aliased as ``block``."""
    return F.shiftright(F.unix_date(date_col), _BLOCK_BITS).alias("block")


def day_mask(date_col: Column | str) -> Column:
    """Aggregate one block's dates into a bitmask with one bit per date. Nulls are ignored."""
    position = F.unix_date(date_col).bitwiseAND(_BLOCK_DAYS - 1)
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), position)
    return F.coalesce(F.bit_or(bit), F.lit(0))


def decode_day_mask(block: Column, mask: Column) -> Column:
    """Decode a block's bitmask into an array of dates."""
    positions = F.sequence(F.lit(0), F.lit(_BLOCK_DAYS - 1))
    set_bits = F.filter(positions, lambda position: F.bit_get(mask, position) == 1)
    return F.transform(
        set_bits, lambda offset: F.date_from_unix_date(block * _BLOCK_DAYS + offset)
    )
