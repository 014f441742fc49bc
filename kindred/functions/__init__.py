"""Column expressions over vectors stored as array<double>."""

from kindred.functions.vectors import (
    euclidean_distance,
    row_std,
    scaled_distance,
    squared_distance,
    standardize_expr,
    all_finite,
)
