"""Spark SQL expressions for small dense vectors stored in array columns."""

from collections.abc import Iterable


def dot(left: str, right: str) -> str:
    """Compute the dot product of two equal-length arrays as a double."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> double(a) * b), 0D, (so_far, next) -> so_far + next)"


def array_literal(values: Iterable[float]) -> str:
    """Build an array literal from finite doubles."""
    return f"array({', '.join(f'{float(value)!r}D' for value in values)})"
