"""How a new build of the models differs from the one before it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COMPARISON_COLUMNS = ("model", "column_name", "rows_old", "rows_new", "rows_added", "rows_removed", "rows_changed")


def compare_model(old: DataFrame, new: DataFrame, keys: tuple[str, ...], model: str) -> DataFrame:
    """One row for each column outside the key: rows that appear, vanish or change their value in it.

    Missing keys match each other, and so do missing values.  One join and one aggregate serve all columns.
    """
    values = [c for c in new.columns if c not in keys]

    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*[F.col(c).alias(f"{name}_{c}") for c in (*keys, *values)], F.lit(True).alias(f"in_{name}"))

    same = reduce(lambda a, b: a & b, [F.col(f"old_{k}").eqNullSafe(F.col(f"new_{k}")) for k in keys])
    both = side(old, "old").join(side(new, "new"), same, "full_outer")
    in_old, in_new = F.col("in_old").isNotNull(), F.col("in_new").isNotNull()
    counts = both.agg(
        F.count_if(in_old).alias("rows_old"), F.count_if(in_new).alias("rows_new"),
        F.count_if(in_new & ~in_old).alias("rows_added"), F.count_if(in_old & ~in_new).alias("rows_removed"),
        F.array(*[
            F.struct(F.lit(c).alias("column_name"),
                     F.count_if(in_old & in_new & ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))).alias("rows_changed"))
            for c in values
        ]).alias("columns"),
    )
    return counts.select("*", F.explode("columns").alias("x")).select(F.lit(model).alias("model"), "*", "x.*").select(*COMPARISON_COLUMNS)


def compare_builds(old: dict[str, DataFrame], new: dict[str, DataFrame], keys: dict[str, tuple[str, ...]]) -> DataFrame:
    """``compare_model`` for every model that ``keys`` names."""
    return reduce(DataFrame.unionByName, [compare_model(old[m], new[m], keys[m], m) for m in keys])
