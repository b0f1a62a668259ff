"""Exact arithmetic on rouble amounts.

Rouble amounts use Spark's maximum decimal precision of 38. Adding or multiplying them directly
makes Spark silently reduce the scale, so these expressions first cast to a lower precision.
"""

from ledgerspark.functions.cleaning import plain_decimal_format
from ledgerspark.schemas import ROUBLE_TYPE, TOTAL_TYPE

_OPERAND_DECIMAL_TYPE = "decimal(37,10)"


def cast_with_headroom(amount: str) -> str:
    """Reduce an amount's precision by one digit so a single addition or subtraction is exact."""
    return f"cast({amount} as {_OPERAND_DECIMAL_TYPE})"


def add_amounts(left: str, right: str) -> str:
    return f"({cast_with_headroom(left)} + {cast_with_headroom(right)})"


def subtract_amounts(left: str, right: str) -> str:
    return f"({cast_with_headroom(left)} - {cast_with_headroom(right)})"


def try_add_or_subtract(left: str, operator: str, right: str) -> str:
    """Add or subtract manually entered amounts that may use all 38 digits; null on overflow.

    The operands are converted to unscaled integers so that Spark does not lose precision.
    """
    unscaled = [
        f"cast(concat({format_amount(operand)}, 'E10') as decimal(38,0))"
        for operand in (left, right)
    ]
    result = (
        f"{'try_add' if operator == '+' else 'try_subtract'}({', '.join(unscaled)})"
    )
    return f"cast(concat(string({result}), 'E-10') as {ROUBLE_TYPE})"


def format_amount(amount: str) -> str:
    return f"trim(to_char(cast({amount} as {ROUBLE_TYPE}), '{plain_decimal_format(38, 10)}'))"


def total(amount: str, condition: str | None = None) -> str:
    """Sum an amount over a group with an optional filter, returning 0 instead of null."""
    return (
        f"nvl(sum({amount}) filter (where {condition}), 0)"
        if condition
        else f"nvl(sum({amount}), 0)"
    )


def to_roubles(amount: str, rate: str) -> str:
    """Convert a currency amount to roubles at ``rate``, keeping all ten decimal places."""
    return f"(cast({amount} as {TOTAL_TYPE}) * {rate})"


def multiply_amount(amount: str, multiplier: str | int, at_most: int) -> str:
    """Multiply an amount by a small integer, which must not exceed ``at_most``."""
    digits = len(str(at_most))
    return f"(cast({amount} as decimal({37 - digits},10)) * cast({multiplier} as decimal({digits},0)))"


def mean_in_kopecks(amount: str, count: str) -> str:
    """Compute ``amount / count`` to two decimal places, rounding half away from zero.

    The quotient is first truncated to three places. Dividing directly would cause double rounding,
    which can push a value just below the midpoint over it.
    """
    remainder = f"{cast_with_headroom(amount)} % (({count}) * 0.001)"
    return f"round({subtract_amounts(amount, remainder)} / ({count}), 2)"
