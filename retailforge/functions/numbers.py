"""Column rules that read numbers out of raw text.

Every rule is a ``Column -> Column`` function built from Spark's own
expressions, so it runs inside whole-stage code generation and behaves the
same whatever the session's ANSI setting: text is checked against a pattern
before it is converted, and conversions use ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional point fraction.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_float(c: Column | str) -> Column:
    """Point-decimal text as a double, straight from the text.

    A comma decimal, an exponent, spaces or any other text give NULL.
    """
    c = _col(c)
    return F.when(c.rlike(NUMBER_PATTERN), c.try_cast("double"))


def parse_int(c: Column | str) -> Column:
    """Numeric text as an int, its fraction truncated toward zero.

    ``'12.7'`` gives 12 and ``'-3.9'`` gives -3. Text that is not a number,
    or whose integer part does not fit an int, gives NULL.
    """
    c = _col(c)
    whole = F.regexp_extract(c, r"^([+-]?[0-9]*)", 1)
    whole = F.when(whole.rlike("[0-9]"), whole).otherwise(F.lit("0"))
    return F.when(c.rlike(NUMBER_PATTERN), whole.try_cast("int"))


def parse_decimal_comma(c: Column | str, precision: int = 10, scale: int = 2) -> Column:
    """Money written with a decimal comma, as ``decimal(precision, scale)``.

    Every ``,`` becomes ``.`` and the value is rounded half up. Text that
    then does not parse (``'1.234,56'``) or does not fit gives NULL. The sign
    is kept; see :func:`repair_sign`.
    """
    text = F.translate(_col(c), ",", ".")
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast(f"decimal({precision},{scale})"))


def repair_sign(c: Column | str) -> Column:
    """Absolute value: a negative amount is a typing error, not a refund."""
    return F.abs(_col(c))


def clamp_stock(c: Column | str, floor: int = 0) -> Column:
    """Stock count as an int; counts below ``floor`` become ``floor``.

    NULL stays NULL (``greatest`` would turn it into the floor).
    """
    n = parse_int(c)
    return F.when(n < floor, F.lit(floor)).otherwise(n)


def percent_to_fraction(c: Column | str) -> Column:
    """Strip every ``%`` and divide by 100, whether or not ``%`` was there."""
    return parse_float(F.regexp_replace(_col(c), "%", "")) / F.lit(100.0)


def discount_magnitude(c: Column | str) -> Column:
    """Strip every ``%`` and take the absolute value; the unit lives elsewhere."""
    return F.abs(parse_float(F.regexp_replace(_col(c), "%", "")))


def credit_days(c: Column | str) -> Column:
    """All digits of the text joined into one int.

    ``'90 días'`` gives 90 and ``'30-60'`` gives 3060; no digits or an
    overflow gives NULL.
    """
    digits = F.regexp_replace(_col(c), "[^0-9]", "")
    return F.when(digits != "", digits.try_cast("int"))


def low_stock_flag(c: Column | str, threshold: int = 10) -> Column:
    """True when stock is strictly below the threshold; NULL stays NULL."""
    return _col(c) < F.lit(threshold)
