"""Formulas of the plane as SQL text, so that they nest freely and stay in generated code.

Distances are always compared squared, in doubles: a square root could move a point that lies
exactly on the boundary.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

from pointstream.arguments import MIN_DISTANCE, require_distance
from pointstream.functions.literals import Parameter, double

MAX_COORDINATE = 1e9

# A grid cell has side D / (2 * sqrt(2)), so two cell diagonals make exactly D.
CELLS_PER_DISTANCE = 2.8284271247461903

_LARGEST_EXACT_INDEX = 2.0**51


def is_valid_point(x: str = "x", y: str = "y") -> str:
    """True for usable coordinates; never for null, NaN, infinite or huge sentinel values."""
    limit = double(MAX_COORDINATE)
    return (
        f"({x} >= -{limit} AND {x} <= {limit} AND {y} >= -{limit} AND {y} <= {limit})"
    )


def squared_norm(dx: str, dy: str) -> str:
    return f"(({dx}) * ({dx}) + ({dy}) * ({dy}))"


def cell_index(coordinate: str, d: Parameter) -> str:
    """The grid index of a coordinate: the floor of the exact, unrounded quotient.

    Rounding can only mislead ``floor`` when it lands on a whole number. There the remainder,
    which floating point computes exactly, tells on which side of the border the point lies.
    """
    scaled = f"({coordinate} * {double(CELLS_PER_DISTANCE)})"
    divisor = double(d)
    quotient = f"({scaled} / {divisor})"
    remainder = f"({scaled} % {divisor})"
    return f"""CASE
        WHEN abs({quotient}) > {double(_LARGEST_EXACT_INDEX)}
            THEN raise_error('a coordinate is not finite, or too large for a grid this fine')
        WHEN {quotient} != rint({quotient}) THEN floor({quotient})
        ELSE bigint(rint(({scaled} - {remainder}) / {divisor})) - int({remainder} < 0)
    END"""


# Squared distances from the point (x, y) to the box (min_x, max_x, min_y, max_y). Rounding is
# monotonic, so they bound the computed distance to every point of the box without any slack.
BOX_MIN_DIST_SQ = squared_norm(
    "greatest(min_x - x, x - max_x, 0D)", "greatest(min_y - y, y - max_y, 0D)"
)
BOX_MAX_DIST_SQ = squared_norm(
    "greatest(x - min_x, max_x - x)", "greatest(y - min_y, max_y - y)"
)
BOUNDING_BOX_AGGS = (
    "min(x) AS min_x",
    "max(x) AS max_x",
    "min(y) AS min_y",
    "max(y) AS max_y",
)


@dataclass(frozen=True)
class Ball:
    """A closed ball around each point, and the square buckets that make it an equi-join.

    The fields are SQL. A bucket is a little wider than the ball, which so touches four at most.
    """

    radius: str
    squared: str
    bucket_side: str

    MAX_BUCKETS = 4

    @classmethod
    def of(cls, d: Parameter | Ball) -> Ball:
        if isinstance(d, Ball):
            return d
        if not isinstance(d, str):
            require_distance(d)
        return cls(double(d), f"({double(d)} * {double(d)})", f"(2.01D * {double(d)})")

    @classmethod
    def from_squared(cls, squared: float) -> Ball:
        """The ball whose squared radius is given exactly; zero leaves only coinciding points."""
        return replace(
            cls.of(max(math.sqrt(squared), MIN_DISTANCE)), squared=double(squared)
        )

    def with_finer_buckets(self, cuts: int) -> Ball:
        """Buckets cut ``cuts`` ways per axis; the ball touches up to (cuts + 1)**2 of them."""
        return replace(self, bucket_side=f"({self.bucket_side} / {cuts})")

    def bucket(self, coordinate: str) -> str:
        return f"floor(({coordinate}) / {self.bucket_side})"

    def buckets_touched(self, coordinate: str) -> str:
        """The array of bucket indices that the ball touches along one axis."""
        reach = f"{self.radius} * {double(1 + 1e-9)}"
        low = self.bucket(f"{coordinate} - {reach}")
        high = self.bucket(f"{coordinate} + {reach}")
        return f"sequence({low}, {high})"

    def resolves(self, coordinate: str) -> str:
        """Whether rounding near this coordinate stays far below a hundredth of the radius."""
        is_real = f"{self.radius} > {double(MIN_DISTANCE)}"
        return f"({is_real} AND abs({coordinate}) < {self.radius} * {double(2.0**42)})"

    def clique(self, coordinate: str) -> str:
        """A key along one axis such that points that agree on both axes are all neighbors.

        The squares have side 0.7 radii, which leaves one percent of the diagonal for rounding.
        Coordinates too large for that margin are their own key.
        """
        side = f"(0.7D * {self.radius})"
        corner = f"floor({coordinate} / {side}) * {side}"
        return f"if({self.resolves(coordinate)}, {corner}, {coordinate})"
