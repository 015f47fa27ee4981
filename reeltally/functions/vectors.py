"""Vector math on array columns, unrolled for Spark code generation where the length is known."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    expr,
    lit,
    size,
    sqrt,
    when,
    zip_with,
)


def dot(left: str, right: str, dim: int) -> Column:
    """Compute the dot product of two array columns in double precision."""
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(dim)))


def l2_norm(vector: str) -> Column:
    """Compute the L2 norm of an array column of any dimension."""
    return sqrt(aggregate(vector, lit(0.0), lambda acc, x: acc + x.cast("double") * x))


def l2_normalize(vector: str) -> Column:
    """Normalize an array column to unit length, leaving zero vectors unchanged."""
    norms = array_repeat(l2_norm(vector), size(vector))
    return zip_with(
        vector, norms, lambda x, norm: when(norm > 0, x / norm).otherwise(0.0)
    )
