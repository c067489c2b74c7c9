"""Exact distributed quantiles against numpy's linear interpolation."""

import numpy as np

from flashframe.operators.quantiles import exact_quantiles


def test_matches_numpy_linear(spark):
    rng = np.random.default_rng(3)
    rows = [("a", float(v)) for v in rng.normal(size=1001)] + [("b", float(v)) for v in rng.exponential(size=10)]
    rows += [("c", 7.0), ("b", float("nan")), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    got = exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], num_partitions=5)
    for g in ("a", "b", "c"):
        vals = np.array([v for k, v in rows if k == g and v is not None and v == v])
        for p in (0.25, 0.5, 0.75):
            assert abs(got[(g,)][p] - np.percentile(vals, p * 100)) < 1e-12
