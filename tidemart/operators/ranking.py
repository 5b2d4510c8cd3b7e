"""Top-k rows per group and quantile-based range bucketing."""

from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def top_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows per key, numbered from 1 in ``position``.

    Spark pushes the window group limit below the shuffle (for ``k`` up to 1000), so a large group
    shuffles only ``k`` rows per task.
    """
    if k < 1:
        raise ValueError(f"a ranking has at least one place, not {k}")
    position = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("position", position).filter(f"position <= {int(k)}")


def with_range_slices(df: DataFrame, input_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, an ascending quantile bucket of the numeric ``input_col``, sized for one task."""
    num_slices = max(2, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    quantiles = df.approxQuantile(
        input_col, [n / num_slices for n in range(1, num_slices)], 0.25 / num_slices
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    return Bucketizer(
        splits=splits, inputCol=input_col, outputCol=output_col
    ).transform(df)
