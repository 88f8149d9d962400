"""An Earth-centred 3D grid of cubes for spatial indexing.

Working in three dimensions avoids special cases at the poles and the antimeridian. A cube id
packs its three axis indices into one integer.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from velocensus.functions.geo import EARTH_RADIUS_KM

AXES = "xyz"
INDEX_BITS = 21

_INDEX_OFFSET = 1 << (INDEX_BITS - 1)
_STRIDES = (1 << 2 * INDEX_BITS, 1 << INDEX_BITS, 1)


def point_to_cube_id(point_col: str, side_km: float, shift: float = 0.0) -> Column:
    """Return the cube id of an ``x, y, z`` struct, offset by ``shift`` side lengths per axis."""
    if side_km * (_INDEX_OFFSET - 2) < EARTH_RADIUS_KM:
        raise ValueError(f"Cubes of {side_km} km are too small for the grid.")
    terms = [
        f"(floor({point_col}.{axis} / {side_km}D + {shift}D) + {_INDEX_OFFSET}) * {stride}L"
        for axis, stride in zip(AXES, _STRIDES)
    ]
    return F.expr(" + ".join(terms))


def corner_offsets() -> Column:
    """Return the id offsets of the eight cubes in a 2x2x2 block, relative to its first cube."""
    offsets = [sum(corner) for corner in product(*((0, stride) for stride in _STRIDES))]
    return F.expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")


def tile_mask(bits: int) -> int:
    """Return the bitmask that maps a cube id to its tile, for tiles ``2 ** bits`` cubes wide."""
    return sum(((1 << INDEX_BITS) - (1 << bits)) * stride for stride in _STRIDES)
