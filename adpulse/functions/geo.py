"""Coordinates: the China bounding box and standard geohash cells, as column expressions.

Geohash cells are computed with integer arithmetic instead of a per-row
bisection loop, yet give exactly the bisection answer: the index of the
cell along each axis is the number of whole cell widths from the axis start,
and because every cell boundary is an exact binary fraction, one comparison
against the neighbouring boundaries repairs any rounding in the division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from adpulse.functions.parsing import whole

# A coordinate must be a plain decimal number: optional sign, digits, optional fraction.
DECIMAL_PATTERN = whole(r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)")

# The bounding box of points worth geocoding (all bounds strict).
LAT_MIN, LAT_MAX = 3.0, 54.0
LONG_MIN, LONG_MAX = 73.0, 136.0

# Geohash base-32 alphabet.
GEOHASH_ALPHABET = "0123456789bcdefghjkmnpqrstuvwxyz"


def decimal_value(text: Column) -> Column:
    """The double value of a plain decimal string, NULL for anything else."""
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def in_box(lat: Column, long: Column) -> Column:
    """True when both strings are decimals with 3 < lat < 54 and 73 < long < 136."""
    la, lo = decimal_value(lat), decimal_value(long)
    return F.coalesce((la > LAT_MIN) & (la < LAT_MAX) & (lo > LONG_MIN) & (lo < LONG_MAX), F.lit(False))


def _axis_index(value: Column, lo: float, hi: float, bits: int) -> Column:
    """Index of the 2**bits-th part of [lo, hi] holding ``value`` (upper half on a boundary)."""
    cells = 1 << bits
    width = (hi - lo) / cells
    top = cells - 1

    def clamp(c: Column) -> Column:
        return F.least(F.greatest(c, F.lit(0)), F.lit(top))

    guess = clamp(F.floor((value - F.lit(lo)) / F.lit(width)).cast("long"))
    start = F.lit(lo) + guess.cast("double") * F.lit(width)
    end = F.lit(lo) + (guess + 1).cast("double") * F.lit(width)
    fixed = (F.when(value < start, guess - 1)
             .when((value >= end) & (guess < top), guess + 1)
             .otherwise(guess))
    return clamp(fixed)


def axis_bits(precision: int = 8) -> tuple[int, int]:
    """Bits of longitude and of latitude in a geohash of ``precision`` characters."""
    total = precision * 5
    return (total + 1) // 2, total // 2


def lon_index(long: Column, precision: int = 8) -> Column:
    """Cell index along the longitude axis."""
    return _axis_index(long, -180.0, 180.0, axis_bits(precision)[0])


def lat_index(lat: Column, precision: int = 8) -> Column:
    """Cell index along the latitude axis."""
    return _axis_index(lat, -90.0, 90.0, axis_bits(precision)[1])


def geohash(lat: Column, long: Column, precision: int = 8) -> Column:
    """Standard geohash of (lat, long) with ``precision`` characters.

    Bits alternate longitude then latitude from the top; each 5 bits pick one
    character of the base-32 alphabet.
    """
    return geohash_of_indexes(lon_index(long, precision), lat_index(lat, precision), precision)


def geohash_of_indexes(x: Column, y: Column, precision: int = 8) -> Column:
    """Geohash text from the two axis cell indexes."""
    lon_bits, lat_bits = axis_bits(precision)
    chars = []
    for c in range(precision):
        idx = F.lit(0).cast("long")
        for t in range(5):
            pos = 5 * c + t          # bit position from the top of the hash
            if pos % 2 == 0:
                src, bit = x, lon_bits - 1 - pos // 2
            else:
                src, bit = y, lat_bits - 1 - pos // 2
            idx = idx + F.shiftleft(F.shiftright(src, bit).bitwiseAND(1), 4 - t)
        chars.append(F.substr(F.lit(GEOHASH_ALPHABET), (idx + 1).cast("int"), F.lit(1)))
    return F.concat(*chars)


def geohash_sql(lat: str, long: str, precision: int = 8) -> str:
    """The same geohash as a DuckDB SQL expression over double columns ``lat`` and ``long``."""
    total = precision * 5
    lon_bits = (total + 1) // 2
    lat_bits = total // 2

    def axis(v: str, lo: float, hi: float, bits: int) -> str:
        width = (hi - lo) / (1 << bits)
        top = (1 << bits) - 1
        g = f"least(greatest(CAST(floor(({v} - ({lo})) / {width!r}) AS BIGINT), 0), {top})"
        return (f"least(greatest(CASE WHEN {v} < ({lo}) + {g} * {width!r} THEN {g} - 1 "
                f"WHEN {v} >= ({lo}) + ({g} + 1) * {width!r} AND {g} < {top} THEN {g} + 1 "
                f"ELSE {g} END, 0), {top})")

    x = axis(f"CAST({long} AS DOUBLE)", -180.0, 180.0, lon_bits)
    y = axis(f"CAST({lat} AS DOUBLE)", -90.0, 90.0, lat_bits)
    chars = []
    for c in range(precision):
        terms = []
        for t in range(5):
            pos = 5 * c + t
            src, bit = (x, lon_bits - 1 - pos // 2) if pos % 2 == 0 else (y, lat_bits - 1 - pos // 2)
            terms.append(f"(((({src}) >> {bit}) & 1) << {4 - t})")
        chars.append(f"substr('{GEOHASH_ALPHABET}', CAST(({' + '.join(terms)}) AS INTEGER) + 1, 1)")
    return " || ".join(chars)
