"""Column expressions over ``array<double>`` vectors.

Vectors are passed as SQL strings, usually column names. Sums are unrolled term by term because
Spark generates code for plain arithmetic but interprets ``aggregate`` and ``zip_with``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = "float('infinity')"
MAX_BUCKET = 2**31 - 1


def double_literal(value: float) -> str:
    """Return an exact SQL literal for a finite double."""
    return f"({float(value)!r}D)"


def array_of(exprs: Iterable[str]) -> Column:
    """Build an array column from SQL expressions."""
    return F.expr(f"array({', '.join(exprs)})")


def is_finite(vector: str) -> Column:
    """Check that a vector is non-empty and has no null, NaN or infinity. Never returns null."""
    return F.expr(is_finite_sql(vector))


def is_finite_sql(vector: str) -> str:
    """Return the :func:`is_finite` check as a SQL string."""
    # NaN sorts above infinity. Null elements are caught by array_contains, which returns null.
    in_range = f"array_min({vector}) > -{INFINITY} AND array_max({vector}) < {INFINITY}"
    return f"coalesce({in_range} AND NOT array_contains({vector}, {INFINITY}), false)"


def is_vector(vector: str, width: int) -> Column:
    """Check that a vector has exactly ``width`` elements, all finite. Never returns null."""
    return F.expr(f"size({vector}) <=> {width} AND {is_finite_sql(vector)}")


def vector_rejection_reason(vector: str, width: int) -> Column:
    """Return the reason a vector cannot be clustered, or null if it is valid."""
    return F.expr(f"""CASE WHEN {vector} IS NULL THEN 'missing'
                 WHEN size({vector}) <> {width} THEN 'wrong_width'
                 WHEN NOT {is_finite_sql(vector)} THEN 'not_finite' END""")


def is_nonzero(vector: str) -> Column:
    """Check that a finite vector has at least one non-zero coordinate."""
    return F.expr(f"array_min({vector}) <> 0 OR array_max({vector}) <> 0")


def distance(left: str, right: str, width: int) -> Column:
    """Compute the Euclidean distance between two vectors of ``width`` dimensions."""
    diffs = [f"({left}[{dim}] - {right}[{dim}])" for dim in range(width)]
    return F.sqrt(F.expr(" + ".join(f"{diff} * {diff}" for diff in diffs)))


def dot(left: str, right: str, width: int) -> Column:
    """Compute the dot product of two vectors of ``width`` dimensions."""
    return F.expr(" + ".join(f"{left}[{dim}] * {right}[{dim}]" for dim in range(width)))


def norm(vector: str, width: int) -> Column:
    """Compute the Euclidean (L2) norm."""
    return F.sqrt(dot(vector, vector, width))


def max_abs(vector: str) -> Column:
    """Return the largest absolute coordinate.

    Dividing a vector by this value prevents overflow and underflow when computing squares.
    """
    return F.expr(f"greatest(array_max({vector}), -array_min({vector}))")


def over(vector: str, divisor: str, width: int) -> Column:
    """Divide a vector by a scalar. All coordinates are null if the divisor is zero."""
    return array_of(f"try_divide({vector}[{dim}], {divisor})" for dim in range(width))


def cosine(left: str, right: str, width: int) -> Column:
    """Compute the cosine similarity, or null if either vector is all zeros.

    Both vectors must have a moderate :func:`max_abs` to avoid overflow and underflow.
    """
    return F.try_divide(dot(left, right, width), norm(left, width) * norm(right, width))


def divide_elementwise(vector: str, divisors: Sequence[float]) -> Column:
    """Divide each coordinate by the corresponding divisor."""
    return array_of(
        f"{vector}[{dim}] / {double_literal(divisor)}"
        for dim, divisor in enumerate(divisors)
    )


def multiply_elementwise(vector: str, factors: Sequence[float]) -> Column:
    """Multiply each coordinate by the corresponding factor."""
    return array_of(
        f"{vector}[{dim}] * {double_literal(factor)}"
        for dim, factor in enumerate(factors)
    )


def append_group_coordinate(vector: str, group_number: str, radius: float) -> Column:
    """Append a coordinate that separates different groups by much more than ``radius``.

    Distances within a group are unchanged, so a single join can process all groups.
    """
    return F.expr(
        f"concat({vector}, array({group_number} * {double_literal(8 * radius)}))"
    )


def aggregate_per_dimension(agg_func: str, vector: str, width: int) -> Column:
    """Apply a SQL aggregate such as ``sum`` or ``avg`` element-wise to a group's vectors."""
    return array_of(f"{agg_func}({vector}[{dim}])" for dim in range(width))


def explode_coordinates(vector: str) -> Column:
    """Explode a vector into one row per coordinate, with ``dim`` (zero-based) and ``value``."""
    return F.posexplode(vector).alias("dim", "value")


def fingerprint(vector: str) -> Column:
    """Compute a deterministic 64-bit hash of a finite vector. 0.0 and -0.0 have the same hash."""
    return F.xxhash64(vector)


def can_be_bucketed(vector: str) -> Column:
    """Check that a vector is not null and contains no null, NaN or negative values."""
    return F.expr(f"coalesce(forall({vector}, x -> x >= 0 AND NOT isnan(x)), false)")


def integer_buckets(vector: str) -> Column:
    """Round each non-negative value half up to an integer, capped at ``MAX_BUCKET``."""
    bucket = f"if(x < {MAX_BUCKET}, int(x) + int(x - int(x) >= 0.5D), {MAX_BUCKET})"
    return F.expr(f"transform({vector}, x -> {bucket})")


def round_to_multiple(vector: str, step: float, width: int) -> Column:
    """Round each non-negative value half up to the nearest multiple of ``step``.

    The remainder is exact, whereas adding half a step first would round 0.49999999999999994 to 1.
    """
    step_sql = double_literal(step)
    values = (f"{vector}[{dim}]" for dim in range(width))
    return array_of(
        f"{x} - {x} % {step_sql} + if({x} % {step_sql} < {step_sql} / 2, 0, {step_sql})"
        for x in values
    )
