"""Box-score efficiency metrics as exact decimal column expressions.

Every metric is a ratio of small integers. Each is computed as an exact
integer numerator over an integer denominator, rounded half away from
zero at the column's scale, and only then turned into a decimal. Decimal
division in Spark rounds to six places first, which can move a value
that lies within a millionth of a rounding tie; the integer form cannot.

Definitions (``fga + 0.44*fta`` and similar are scaled by 100 or 50 to be
integers):

* minutes: ``MM + SS/60`` from ``MM:SS``, 3 decimals
* true shooting: ``pts / (2*(fga + 0.44*fta))``, NULL unless the
  denominator is positive, 4 decimals
* effective field goal: ``(fgm + 0.5*fg3m) / fga``, NULL unless
  ``fga > 0``, 4 decimals
* possessions: mean over both sides of ``fga + 0.44*fta - oreb + tov``,
  2 decimals, NULL when any input is NULL
* pace: ``48 * poss / (min / 5)``, NULL unless ``min > 0``
* offensive, defensive and net rating: ``100 * pts / poss``,
  ``100 * opp_pts / poss`` and ``100 * (pts - opp_pts) / poss``, NULL
  unless ``poss > 0``; net rating is not derived from rounded ratings.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# A played line's minutes: one or two digits, a colon, two digits 00-59.
MINUTES_PATTERN = r"^[0-9]{1,2}:[0-5][0-9]$"


def _long(c: Column) -> Column:
    return c.cast("long")


def rounded_quotient(num: Column, den: Column) -> Column:
    """Integer nearest to ``num / den`` (``den > 0``), ties away from zero."""
    n, d = _long(num), _long(den)
    return F.signum(n).cast("long") * F.floor((F.abs(n) * 2 + d) / (d * 2)).cast("long")


def scaled_decimal(units: Column, scale: int, precision: int) -> Column:
    """``units * 10**-scale`` as ``decimal(precision, scale)``; NULL if it does not fit."""
    exact = units.cast("decimal(20,0)") * F.lit(Decimal(1).scaleb(-scale))
    return exact.try_cast(f"decimal({precision},{scale})")


def exact_ratio(num: Column, den: Column, scale: int, precision: int) -> Column:
    """``num / den`` rounded half away from zero to ``scale`` places; NULL unless ``den > 0``.

    ``num`` and ``den`` must be integer-valued columns.
    """
    units = rounded_quotient(_long(num) * (10 ** scale), den)
    return F.when(den > 0, scaled_decimal(units, scale, precision))


def minutes_valid(minutes: Column) -> Column:
    """True when the text is a played line's ``M:SS`` or ``MM:SS``."""
    return minutes.rlike(MINUTES_PATTERN)


def played_minutes(minutes: Column) -> Column:
    """Decimal minutes ``MM + SS/60`` (3 places) from valid ``MM:SS`` text."""
    mm = F.split_part(minutes, F.lit(":"), F.lit(1)).try_cast("long")
    ss = F.split_part(minutes, F.lit(":"), F.lit(2)).try_cast("long")
    # 1000 * (60*mm + ss) / 60 == 50 * (60*mm + ss) / 3
    units = rounded_quotient((mm * 60 + ss) * 50, F.lit(3))
    return scaled_decimal(units, 3, 5)


def true_shooting(pts: Column, fga: Column, fta: Column) -> Column:
    """``pts / (2*(fga + 0.44*fta))`` = ``25*pts / (50*fga + 22*fta)``, 4 places."""
    return exact_ratio(_long(pts) * 25, _long(fga) * 50 + _long(fta) * 22, 4, 5)


def effective_fg(fgm: Column, fg3m: Column, fga: Column) -> Column:
    """``(fgm + 0.5*fg3m) / fga`` = ``(2*fgm + fg3m) / (2*fga)``, 4 places."""
    return exact_ratio(_long(fgm) * 2 + _long(fg3m), _long(fga) * 2, 4, 5)


def possession_units(fga: Column, fta: Column, oreb: Column, tov: Column) -> Column:
    """One side's ``100 * (fga + 0.44*fta - oreb + tov)`` as an exact integer."""
    return (_long(fga) - _long(oreb) + _long(tov)) * 100 + _long(fta) * 44


def possessions(side: Column, other: Column) -> Column:
    """Shared possessions from both sides' possession units: ``(a + b) / 200``, 2 places."""
    return scaled_decimal(rounded_quotient(side + other, F.lit(2)), 2, 6)


def pace(both: Column, minutes: Column) -> Column:
    """``48*poss / (min/5)`` = ``6*S / (5*min)`` where S is the units of both sides."""
    return exact_ratio(both * 6, _long(minutes) * 5, 2, 6)


def rating(points: Column, both: Column) -> Column:
    """``100 * points / poss`` = ``20000 * points / S``, 2 places, NULL unless ``S > 0``."""
    return exact_ratio(_long(points) * 20000, both, 2, 6)
