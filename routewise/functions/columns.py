"""Column expressions shared by every job.

All of these build JVM-side Catalyst expressions, so they stay inside
whole-stage code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tab, newline, no-break space,
# ideographic space, ...).  ``(?U)`` turns ``\s`` into the Unicode
# White_Space class in Java regular expressions.
_EDGE_SPACE = r"(?U)^\s+|\s+$"

# A day-month-year date with a one or two digit day and month and a
# four digit year.
_DMY_SHAPE = r"^[0-9]{1,2}-[0-9]{1,2}-[0-9]{4}$"

# Base shipping days per ship mode; any other or missing mode takes the
# fallback.  Matching is exact and case-sensitive.
BASE_DAYS = {
    "Same Day": 0.5,
    "First Class": 1.8,
    "Second Class": 3.4,
    "Standard Class": 5.6,
}
BASE_DAYS_FALLBACK = 4.0

EARTH_RADIUS_KM = 6371.0


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Matches a string with white space at either end; a cheap anchored test
# that lets most values skip the replacement.
_HAS_EDGE_SPACE = r"(?U)^\s|\s$"


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing Unicode white space; null stays null."""
    c = col_(c)
    return F.when(c.rlike(_HAS_EDGE_SPACE), F.regexp_replace(c, _EDGE_SPACE, "")).otherwise(c)


def parse_day_month_year(c: str | Column) -> Column:
    """Parse ``d-M-yyyy`` text; impossible dates and other text become null."""
    c = col_(c)
    return F.when(c.rlike(_DMY_SHAPE), F.try_to_date(c, "d-M-yyyy"))


def round_half_even(c: str | Column, places: int) -> Column:
    """Round a double half to even at ``places`` decimals: rint(x*10^d)/10^d."""
    scale = float(10**places)
    return F.rint(col_(c) * F.lit(scale)) / F.lit(scale)


def r1(c):
    return round_half_even(c, 1)


def r2(c):
    return round_half_even(c, 2)


def r4(c):
    return round_half_even(c, 4)


def keyed_uniform(tag: str, key: str | Column, seed: int = 42) -> Column:
    """A uniform in (0, 1) that depends only on (seed, tag, key).

    ``(h + 0.5) / 2^32`` where ``h`` is the integer value of the first eight
    hex digits of ``md5('<seed>:<tag>:<key>')``.  Because it is a pure
    function of the key, splits, samples and noise do not depend on
    partitioning, input order or later appends.
    """
    text = F.concat(F.lit(f"{seed}:{tag}:"), col_(key).cast("string"))
    h = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double")
    return (h + F.lit(0.5)) / F.lit(4294967296.0)


def keyed_normal(key: str | Column, std: float = 0.6, seed: int = 42) -> Column:
    """Normal noise with mean 0 from two keyed uniforms (Box-Muller)."""
    u1 = keyed_uniform("n1", key, seed)
    u2 = keyed_uniform("n2", key, seed)
    return F.lit(std) * F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * 3.141592653589793) * u2)


def base_days(ship_mode: str | Column) -> Column:
    """Base lead time in days for a ship mode."""
    m = col_(ship_mode)
    expr = None
    for mode, days in BASE_DAYS.items():
        expr = (F.when(m == mode, F.lit(days)) if expr is None
                else expr.when(m == mode, F.lit(days)))
    return expr.otherwise(F.lit(BASE_DAYS_FALLBACK))


def haversine_km(lat1, lon1, lat2, lon2) -> Column:
    """Great-circle distance in km; null when any coordinate is null.

    ``a`` is capped at 1 so rounding never pushes ``asin`` out of range; the
    cap is guarded so that a null ``a`` stays null.
    """
    p1, p2 = F.radians(col_(lat1)), F.radians(col_(lat2))
    dphi = p2 - p1
    dlmb = F.radians(col_(lon2)) - F.radians(col_(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlmb / 2), 2)
    a = F.when(a > 1.0, F.lit(1.0)).otherwise(a)
    return F.lit(2.0 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


def ratio(num, den) -> Column:
    """num / den; null when either is null or den is 0, never infinity."""
    return F.try_divide(col_(num).cast("double"), col_(den).cast("double"))
