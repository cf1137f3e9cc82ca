"""The Huber transform as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def huber(x: Column, xi: float) -> Column:
    """``x**2`` inside ``[-xi, xi]``, ``2*xi*|x| - xi**2`` outside.

    Non-negative, even in ``x`` and continuous at ``|x| = xi``.
    """
    a = F.abs(x)
    return F.when(a <= F.lit(xi), x * x).otherwise(F.lit(2.0 * xi) * a - F.lit(xi * xi))


def huber_value(x: float, xi: float) -> float:
    """Scalar twin of :func:`huber` for coefficient vectors on the driver."""
    a = abs(x)
    return x * x if a <= xi else 2.0 * xi * a - xi * xi
