"""Vector arithmetic on short arrays of doubles and on groups of rows."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_sum(vector: Column | str) -> Column:
    """Return the sum of a vector's elements."""
    return F.aggregate(vector, F.lit(0.0), lambda acc, x: acc + x)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two vectors of equal size."""
    return array_sum(F.zip_with(left, right, lambda x, y: x * y))


def norm(value: str) -> Column:
    """Aggregate ``value`` into its L2 norm, treating each row as one vector element."""
    return F.sqrt(F.sum(F.col(value) ** 2))


def weighted_sum(vector: str, weight: Column | str, size: int) -> Column:
    """Aggregate vectors into an element-wise sum, scaling each by its row's ``weight``."""
    weight_col = F.col(weight) if isinstance(weight, str) else weight
    return F.array(*(F.sum(F.col(vector)[i] * weight_col) for i in range(size)))
