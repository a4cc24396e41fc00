"""Column expressions for flights, airports and weather.

All are native Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Central meridian used for longitude deviation, in degrees.
CENTRAL_LONGITUDE = -95.0
# Central latitude used for a state's centrality, in degrees.
CENTRAL_LATITUDE = 39.8

# Airport classes derived from the airport name (case-sensitive substring tests, in order).
MAJOR_INTERNATIONAL = "Major_International"
REGIONAL_SPOKE = "Regional_Spoke"
OTHER_MAJOR_HUB = "Other_Major_Hub"
HUB_CLASSES = [MAJOR_INTERNATIONAL, OTHER_MAJOR_HUB]

# States always flagged high-risk in the airport density report.
HIGH_RISK_STATES = ["CA", "TX", "NY", "FL", "IL", "AK", "MN", "MA", "NJ", "ME", "ND"]


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def delay_band(c: str | Column) -> Column:
    """'early' (< 0), 'on_time' (= 0), 'late' (< 15), 'extreme_late' (>= 15); NULL stays NULL."""
    x = _col(c)
    return (F.when(x < 0, "early").when(x == 0, "on_time").when(x < 15, "late")
            .when(x >= 15, "extreme_late"))


def airport_class(name: str | Column) -> Column:
    """Class of an airport from its name; the tests are case-sensitive."""
    n = _col(name)
    return (F.when(n.contains("International Airport"), MAJOR_INTERNATIONAL)
            .when(n.contains("Regional Airport") | n.contains("Municipal Airport"), REGIONAL_SPOKE)
            .otherwise(OTHER_MAJOR_HUB))


def longitude_deviation(c: str | Column, center: float = CENTRAL_LONGITUDE) -> Column:
    return F.abs(_col(c) - F.lit(center))


def precipitation_band(prcp: str | Column) -> Column:
    """'dry' (0 mm), 'light' (0, 5], 'moderate' (5, 20], 'heavy' (> 20); 'unknown' when NULL."""
    p = _col(prcp)
    return (F.when(p.isNull(), "unknown").when(p == 0, "dry").when(p <= 5, "light")
            .when(p <= 20, "moderate").otherwise("heavy"))


def round_half_even_int(c: str | Column) -> Column:
    """Round to the nearest integer, halves to even (2.5 -> 2, 3.5 -> 4), as an INT."""
    return F.bround(_col(c), 0).cast("int")


def tag_to_boolean(c: str | Column) -> Column:
    """A 0/1 tag (text or number) as a boolean; NULL stays NULL."""
    return _col(c).cast("string") == F.lit("1")


def to_numeric(c: str | Column) -> Column:
    """Text to DOUBLE; anything that is not a number becomes NULL."""
    return _col(c).cast("string").try_cast("double")


def blank_to_null(c: str | Column) -> Column:
    """An empty string counts as missing."""
    x = _col(c)
    return F.when(x != F.lit(""), x)


def sigmoid(score: str | Column, clip: float = 500.0) -> Column:
    """Logistic function of a score clipped to [-clip, clip]."""
    s = F.greatest(F.lit(-clip), F.least(F.lit(clip), _col(score)))
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-s))


def threshold_label(probability: str | Column, cutoff: float = 0.5, inclusive: bool = True) -> Column:
    """0/1 class from a probability: ``p >= cutoff`` (or ``p > cutoff`` when not inclusive)."""
    p = _col(probability)
    hit = p >= F.lit(cutoff) if inclusive else p > F.lit(cutoff)
    return F.when(hit, 1).otherwise(0)
