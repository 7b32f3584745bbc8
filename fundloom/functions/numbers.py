"""Decimal parsing and arithmetic, with results rounded once, half away from zero.

`round(avg(x))` is avoided throughout: Spark first rounds a decimal average to four extra digits,
and double rounding can change the last digit.
"""


def is_number(text: str) -> str:
    """Check for plain or scientific notation. Exponent length is limited, as casting 1e-99999999 takes minutes."""
    return rf"{text} RLIKE r'\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?0*\d{{1,3}})?\s*+\z'"


def parse_decimal(text: str, precision: int, scale: int) -> str:
    """Parse a string as a rounded decimal, returning null if it is not numeric or overflows."""
    return f"CASE WHEN {is_number(text)} THEN try_cast({text} AS decimal({precision}, {scale})) END"


def to_exact_integer(number: str, int_type: str) -> str:
    """Cast a number to an integer type, returning null if it has a fractional part or overflows."""
    return f"CASE WHEN {number} % 1 = 0 THEN try_cast({number} AS {int_type}) END"


def unrounded_mean(value: str) -> str:
    """Aggregate non-null decimals to their mean, at the maximum precision Spark supports."""
    return f"try_divide(sum({value}), count({value}))"


def mean(value: str, precision: int, scale: int) -> str:
    """Aggregate non-null decimals to their rounded mean, or null if there are none."""
    return f"CAST({unrounded_mean(value)} AS decimal({precision}, {scale}))"


def ratio(numerator: str, denominator: str, precision: int, scale: int) -> str:
    """Divide exact numbers to at most five decimal places, returning null for a zero denominator.

    Dividing high-precision decimals can reduce the scale to six. Subtracting the remainder first
    truncates the quotient exactly after one guard digit, which determines the rounding.
    """
    if not 0 <= scale <= 5:
        raise ValueError("scale must be from 0 to 5")
    scale_factor = f"{10 ** (scale + 1)}BD"
    scaled_numerator = f"({numerator}) * {scale_factor}"
    quotient = f"try_divide({scaled_numerator} - try_mod({scaled_numerator}, {denominator}), {denominator})"
    return f"CAST({quotient} / {scale_factor} AS decimal({precision}, {scale}))"


def percent(part: str, total: str, precision: int, scale: int) -> str:
    """Return `part` as a percentage of `total`, or null if `total` is zero."""
    return ratio(f"100BD * ({part})", total, precision, scale)


def percent_change(new: str, old: str, precision: int, scale: int) -> str:
    """Return the percentage change from `old` to `new`, or null if `old` is zero or null."""
    return percent(f"({new}) - ({old})", old, precision, scale)
