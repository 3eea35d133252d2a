"""Rewrite the predicate ``number > bound`` as an equality using Fenwick tree range decomposition.

The numbers above a bound form one aligned block per unset bit of the bound, and
a number belongs to one block per set bit of its own. A number and a bound share
exactly one block if the number is greater, and none otherwise. Grouping by
block therefore replaces an inequality join at the cost of log n copies of each row.
"""


def blocks_containing(number: str) -> str:
    """Return SQL for the array of blocks that contain a non-negative number."""
    return _block_starts(
        f"IF(getbit({number}, bit) = 1, shiftright({number}, bit), NULL)", number
    )


def blocks_above(bound: str, greatest: str) -> str:
    """Return SQL for the array of blocks covering the numbers above ``bound``, up to at least ``greatest``."""
    return _block_starts(
        f"IF(getbit({bound}, bit) = 0, shiftright({bound}, bit) + 1, NULL)", greatest
    )


def _block_starts(leading_bits: str, greatest: str) -> str:
    """Return SQL for an array of block IDs, where each ID is the first number in its block."""
    bit_positions = f"sequence(0, length(bin({greatest})) - 1)"
    return f"array_compact(transform({bit_positions}, bit -> shiftleft({leading_bits}, bit)))"
