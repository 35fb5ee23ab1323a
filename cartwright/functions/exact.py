"""Exact decimal arithmetic for money and ratings.

Prices and ratings arrive as doubles with a few decimal places. Reports round means and ratios
half away from zero, which must be done on the exact decimal value: a double (or a decimal
division rounded to 6 places first) can land on the wrong side of a half cent. Values are
therefore carried as integers of 1/100,000,000 ("units"), and every rounded ratio is computed with an
exact integer quotient.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact units per 1.0: eight decimal places, beyond any price or rating the API sends.
UNITS = 100_000_000
_INT = "decimal(38,0)"


def to_units(col: Column) -> Column:
    """A double as an exact integer count of units (the double's shortest decimal form)."""
    return (col.cast("decimal(28,8)") * F.lit(UNITS)).cast(_INT)


def half_up_quotient(num: Column, den: Column) -> Column:
    """num / den rounded half away from zero to a whole number, exactly; null when den is 0."""
    n = num.cast(_INT)
    d = den.cast(_INT)
    two_n = F.abs(n) * F.lit(2) + F.abs(d)
    two_d = F.abs(d) * F.lit(2)
    q = ((two_n - two_n % two_d) / two_d).cast(_INT)
    signed = F.when((n < 0) != (d < 0), -q).otherwise(q)
    return F.when(d != 0, signed)


def round_ratio(num: Column, den: Column, places: int = 2) -> Column:
    """num / den (integral columns) rounded half away from zero to ``places``, as a double."""
    scale = 10 ** places
    return half_up_quotient(num.cast(_INT) * F.lit(scale), den).cast("double") / F.lit(float(scale))


def round_units(units: Column, count: Column | None = None, places: int = 2) -> Column:
    """A sum of units (divided by ``count`` when given) rounded to ``places`` as a double."""
    den = F.lit(UNITS) if count is None else count.cast(_INT) * F.lit(UNITS)
    return round_ratio(units, den, places)
