"""Range partitioning of rows into buckets of roughly equal size."""

from pyspark.sql import DataFrame


def compute_split_points(df: DataFrame, sort_expr: str, num_buckets: int) -> list[int]:
    """Return the upper bound of an integer expression for every bucket except the last.

    Returns an empty list if the DataFrame is empty.
    """
    quantiles = ", ".join(
        f"{bucket / num_buckets}D" for bucket in range(1, num_buckets + 1)
    )
    percentiles = f"approx_percentile({sort_expr}, array({quantiles}), {max(1000, 10 * num_buckets)})"
    return (df.selectExpr(percentiles).first()[0] or [])[:-1]


def part_no(sort_expr: str, split_points: list[int]) -> str:
    """Build SQL for a row's zero-based bucket index. Rows with equal values share a bucket.

    Uses binary search over an array literal, so the expression depth does not grow with the
    number of split points.
    """
    if not split_points:
        return "0"
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(split_points).bit_length()))
    )
    exceeds_split = f"{sort_expr} > get(array({', '.join(map(str, split_points))}), passed + stride - 1)"
    next_index = f"IF({exceeds_split}, passed + stride, passed)"
    return f"aggregate(array({strides}), 0, (passed, stride) -> {next_index})"
