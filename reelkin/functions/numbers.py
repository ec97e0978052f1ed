"""Exact rounding and formatting of doubles. Functions that take a column name return Spark SQL expressions."""

import numpy as np


def is_finite(column: str) -> str:
    """Return true for finite values, false for NaN (which Spark sorts last) and infinities, and null for null."""
    return f"abs({column}) < double('Infinity')"


def round_to_hundredths(column: str) -> str:
    """Convert a double to a whole number of hundredths, rounding half-even on its exact binary value.

    ``round`` and ``bround`` use the decimal representation instead, so they differ on values like 0.015, which
    is stored as slightly less. ``format_number`` gives the same result but allocates a string per value.

    ``rint(100 * x)`` is correct unless the product was itself rounded to a tie. Decomposing 100 into 64 + 32 + 4
    recovers that rounding error, as every partial sum is exact, and its sign breaks the tie. The result
    is an integer-valued double: sums are exact in any order up to 2**53, and cannot overflow
    as an integer type would.
    """
    scaled = f"({column} * 100D)"
    error = f"{column} * 64D - {scaled} + {column} * 32D + {column} * 4D"
    is_tie = f"abs({scaled} - rint({scaled})) = 0.5D"
    return f"rint({scaled} + IF({is_tie}, signum({error}) * 0.5D, 0D))"


def high_order_part(column: str) -> str:
    """Round a double to the nearest multiple of 2**30, which is 0 for values of typical magnitude.

    Subtracting it is exact, and the remainder rounds to the same decimals and cannot overflow when scaled.
    """
    return f"rint({column} * {2.0**-30!r}D) * {2**30}D"


def rounded_parts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Compute each value's ``high_order_part`` and ``round_to_hundredths`` of its remainder in NumPy, within a task."""
    high_order = np.rint(values * 2.0**-30) * 2.0**30
    remainders = values - high_order
    scaled = remainders * 100
    rounded = np.rint(scaled)
    ties = np.flatnonzero(np.abs(scaled - rounded) == 0.5)
    remainders = remainders[ties]
    scaled = scaled[ties]
    rounded[ties] = np.rint(
        scaled
        + np.sign(remainders * 64 - scaled + remainders * 32 + remainders * 4) * 0.5
    )
    return high_order, rounded


def format_double(column: str) -> str:
    """Format a double as the shortest string that round-trips: ``2.0``, ``4.25``, ``5.0E-4``.

    Before Java 19, a plain cast prints some very large and small values with too many digits, such as 2e23
    as ``1.9999999999999998E23``. Those values are retried with 15, 16 and 17 significant digits.
    """
    cast_expr = f"CAST({column} AS STRING)"
    when_clauses = " ".join(
        f"WHEN double(format_string('%.{precision}E', {column})) = {column} "
        f"THEN format_string('%.{precision}E', {column})"
        for precision in (14, 15, 16)
    )
    normalized = (
        f"regexp_replace(CASE {when_clauses} END, '([.][0-9]+?)0*E[+]?(-?)0*', '$1E$2')"
    )
    use_cast = f"{column} = 0 OR (abs({column}) >= 1E-3 AND abs({column}) < 1E7) OR length({cast_expr}) < 18"
    return f"IF({use_cast}, {cast_expr}, coalesce({normalized}, {cast_expr}))"
