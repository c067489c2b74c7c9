"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flashframe.scratch import task_count


def numbered_within(df: DataFrame, keys: list[str], order: list[str], name: str) -> DataFrame:
    """Adds ``name``: each row's number, from 0 without gaps, among the rows with equal ``keys``.

    A group is dealt by a hash of ``order`` into many slices. Each slice is numbered on its own
    and starts where the slices before it end, so a group that holds most rows is still
    numbered by many tasks. Null keys form a group of their own. Rows that agree in all of
    ``order`` may take each other's numbers.
    """
    slices = 4 * task_count(df.sparkSession)
    dealt = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)))
    before = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"))
        .select(
            *[F.col(k).alias(f"_key{i}") for i, k in enumerate(keys)],
            F.col("_slice").alias("_start_slice"),
            F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"),
        )
    )
    inside = Window.partitionBy(*keys, "_slice").orderBy(*order)
    same = [F.col(k).eqNullSafe(F.col(f"_key{i}")) for i, k in enumerate(keys)]
    numbered = dealt.withColumn("_row", F.row_number().over(inside) - 1)
    joined = numbered.join(starts, [*same, F.col("_slice") == F.col("_start_slice")])
    return joined.select(*df.columns, (F.col("_start") + F.col("_row")).alias(name))
