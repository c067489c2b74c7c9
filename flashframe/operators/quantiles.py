"""Exact quantiles with linear interpolation, computed without gathering a group in one task.

Spark's exact ``percentile`` keeps every value of a group in one task's memory, and
``percentile_approx`` is approximate. Here the values are range-partitioned and sorted across
all tasks; each partition's row counts per group give every row's global rank, and the rows
at the wanted ranks are fetched with a broadcast join against a table of (partition, row)
positions. Only per-partition counts and the picked values reach the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flashframe.scratch import cut_lineage, task_count

# monotonically_increasing_id() puts the partition index above bit 33 and the row index below.
_ROW_BITS = 33


def exact_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    num_partitions: int | None = None,
) -> dict[tuple, dict[float, float]]:
    """``{group key: {p: value}}`` for each group with values; the value at rank ``p*(n-1)``.

    Null and NaN values are left out. Groups are expected to be few (their counts per partition
    reach the driver); the values themselves never do.
    """
    spark = df.sparkSession
    group_cols = list(group_cols)
    vals = df.select(*group_cols, F.col(value_col).cast("double").alias("_v")).where(
        F.col("_v").isNotNull() & ~F.isnan("_v")
    )
    parts = num_partitions or task_count(spark)
    ordered = cut_lineage(
        vals.repartitionByRange(parts, *group_cols, "_v").sortWithinPartitions(*group_cols, "_v")
    )
    counts = ordered.groupBy(F.spark_partition_id().alias("_pid"), *group_cols).count().collect()

    per_part: dict[int, list[tuple[tuple, int]]] = {}
    per_group: dict[tuple, list[tuple[int, int]]] = {}
    for row in counts:
        key = tuple(row[c] for c in group_cols)
        per_part.setdefault(row["_pid"], []).append((key, row["count"]))
        per_group.setdefault(key, []).append((row["_pid"], row["count"]))

    # Row index, within its partition, of each group's first row (groups are sorted there).
    part_start: dict[tuple[int, tuple], int] = {}
    for pid, groups in per_part.items():
        start = 0
        for key, c in sorted(groups, key=lambda kc: tuple((v is not None, v) for v in kc[0])):
            part_start[(pid, key)] = start
            start += c

    marks = []  # (pid, row in partition, group key, global rank)
    plan: dict[tuple, list[tuple[float, int, int, float]]] = {}
    for key, pcs in per_group.items():
        pcs.sort()
        n = sum(c for _, c in pcs)
        ranks = set()
        plan[key] = []
        for p in probs:
            pos = p * (n - 1)
            lo = int(math.floor(pos))
            hi = min(lo + 1, n - 1)
            plan[key].append((p, lo, hi, pos - lo))
            ranks.update((lo, hi))
        offset = 0
        for pid, c in pcs:
            for rank in ranks:
                if offset <= rank < offset + c:
                    marks.append((pid, part_start[(pid, key)] + rank - offset, *key, rank))
            offset += c
    if not marks:
        return {}

    mark_schema = ", ".join(
        ["_pid int", "_row long"]
        + [f"`{c}` {ordered.schema[c].dataType.simpleString()}" for c in group_cols]
        + ["_rank long"]
    )
    mark_df = spark.createDataFrame(marks, mark_schema)
    mono = F.monotonically_increasing_id()
    located = ordered.select(
        F.spark_partition_id().alias("_pid"),
        (mono - F.shiftleft(F.spark_partition_id().cast("long"), _ROW_BITS)).alias("_row"),
        "_v",
    )
    picked = located.join(F.broadcast(mark_df), ["_pid", "_row"]).collect()
    by_rank = {(tuple(r[c] for c in group_cols), r["_rank"]): r["_v"] for r in picked}

    result: dict[tuple, dict[float, float]] = {}
    for key, rows in plan.items():
        result[key] = {}
        for p, lo, hi, frac in rows:
            a, b = by_rank[(key, lo)], by_rank[(key, hi)]
            result[key][p] = float(a + (b - a) * frac) if frac else float(a)
    return result
