"""Vector expressions on array<double> columns, evaluated in the JVM.

These use Spark's higher-order array functions, so no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _literal_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def all_finite(vec: Column | str) -> Column:
    """True when every element is non-null and neither NaN nor +-Infinity."""
    return F.forall(
        _col(vec),
        lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))),
    )


def squared_distance(a: Column | str, b: Column | str) -> Column:
    """Sum of squared coordinate differences; NULL when the lengths differ."""
    diffs = F.zip_with(_col(a), _col(b), lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, v: acc + v)


def euclidean_distance(a: Column | str, b: Column | str) -> Column:
    return F.sqrt(squared_distance(a, b))


def scaled_distance(x: Column | str, c: Column | str, divisors: Column | str) -> Column:
    """sqrt(sum_j (x_j - c_j)^2 / divisors_j), each squared difference divided by its own divisor."""
    diffs = F.zip_with(_col(x), _col(c), lambda p, q: (p - q) * (p - q))
    scaled = F.zip_with(diffs, _col(divisors), lambda s, d: s / d)
    return F.sqrt(F.aggregate(scaled, F.lit(0.0), lambda acc, v: acc + v))


def row_std(vec: Column | str) -> Column:
    """Population standard deviation of one vector's own coordinates (divisor = its length).

    Exactly 0 when every coordinate is equal, without rounding noise from the mean.
    """
    v = _col(vec)
    n = F.size(v).cast("double")
    mean = F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x) / n
    # as the variable of an outer lambda the mean is computed once, not for every coordinate
    sq = F.transform(F.array(mean), lambda m: F.aggregate(v, F.lit(0.0), lambda acc, x: acc + (x - m) * (x - m)))[0]
    return F.when(F.array_min(v) == F.array_max(v), F.lit(0.0)).otherwise(F.sqrt(sq / n))


def standardize_expr(vec: Column | str, means: Sequence[float], scales: Sequence[float]) -> Column:
    """(x_j - mean_j) / scale_j per coordinate, exactly 0 where scale_j is 0.

    The scaler is a per-dimension value list, so it is inlined into the plan as a
    literal and travels with each task; its size is the vector length, not the data.
    """
    params = F.arrays_zip(_literal_array(means).alias("m"), _literal_array(scales).alias("s"))
    return F.zip_with(
        _col(vec),
        params,
        lambda x, p: F.when(p["s"] == 0, F.lit(0.0)).otherwise((x - p["m"]) / p["s"]),
    )
