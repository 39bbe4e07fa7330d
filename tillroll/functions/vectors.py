"""Column expressions for latent factor vectors."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, forall, lit, size, transform


def is_valid_vector(features: Column, num_factors: int) -> Column:
    """Check that a vector is exactly ``num_factors`` finite values. Spark orders NaN above infinity."""
    all_finite = forall(features, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return (size(features) == num_factors) & all_finite


def vector_key(features: Column) -> Column:
    """Return a string key that uniquely identifies a vector and is much faster to sort and join on."""
    # Adding zero normalizes -0.0 to 0.0.
    return transform(features, lambda x: x + lit(0).cast("float")).cast("string")


def dot_product(left_col: str, right_col: str, num_factors: int) -> Column:
    """Compute the dot product of two vector columns, summing left to right in double precision.

    The sum is unrolled because higher-order functions would disable whole-stage code generation.
    """
    return expr(
        " + ".join(
            f"double({left_col}[{i}]) * {right_col}[{i}]" for i in range(num_factors)
        )
    )
