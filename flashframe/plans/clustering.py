"""Clustering jobs: k-means fits, per-slice models, sweeps of k by silhouette and SSE."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flashframe.functions.geometry import WGS84_SRID, point_wkt
from flashframe.functions.timecols import MICROS_PER_HOUR, day_label, utc_date, utc_hour
from flashframe.operators import kmeans as KM
from flashframe.operators import series as S
from flashframe.operators import slice_kmeans as SL
from flashframe.operators.silhouette import euclidean_silhouette
from flashframe.scratch import cut_lineage, scratch_path, task_count
from flashframe.sinks.catalog import append_by_name, name_table
from flashframe.sinks.files import path_exists
from flashframe.sources.tables import read_table

PIPELINE_K = 12
PIPELINE_SEED = 60
PIPELINE_MAX_ITER = 100
SWEEP_KS = tuple(range(2, 24))
ELBOW_KS = tuple(range(1, 24))
SWEEP_MAX_ITER = 50
SLICE_K = 7
SLICE_SEED = 42
SLICE_MAX_ITER = 100
RESTARTS = 10
STORM_HOUR_OF_DAY = 21


def model_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned, usable points ``ts_date, lon, lat`` with ``pid``, the time in microseconds."""
    pts = S.model_points(read_table(spark, tables_dir, "flash_lon"), read_table(spark, tables_dir, "flash_lat"))
    return pts.withColumn("pid", F.unix_micros("ts_date"))


def slice_of(pid: Column) -> Column:
    """Day-hour slice id: whole hours since the epoch of the point time."""
    return F.floor(pid / F.lit(MICROS_PER_HOUR)).cast("long")


def _time_cols(df: DataFrame) -> DataFrame:
    ts = F.timestamp_micros("pid")
    return df.withColumn("ts_date", ts)


# --- single fit ---------------------------------------------------------------------------------


def fit_points(points: DataFrame, k: int = PIPELINE_K, restarts: int = RESTARTS, max_iter: int = PIPELINE_MAX_ITER,
               seed: int = PIPELINE_SEED) -> KM.KMeansResult:
    """One k-means model over all points (``pid, lon, lat``); fails with fewer than k distinct points."""
    prepared = KM.prepare_points(points, "lon", "lat", "pid")
    return KM.fit(prepared, [k], restarts=restarts, max_iter=max_iter, seed=seed)


def kmeans_centres(spark: SparkSession, tables_dir: str, k: int = PIPELINE_K) -> DataFrame:
    """The k centres (numbered by lon, then lat) with their point counts and SSE."""
    res = fit_points(model_points(spark, tables_dir), k)
    return res.centres_frame().where(F.col("k") == k).select(
        "cluster", F.col("cx").alias("lon"), F.col("cy").alias("lat"), "points", "sse"
    )


# --- per-slice fits -----------------------------------------------------------------------------


def cluster_slices(points: DataFrame, slice_id: Column, k: int = SLICE_K, restarts: int = RESTARTS,
                   max_iter: int = SLICE_MAX_ITER, seed: int = SLICE_SEED) -> DataFrame:
    """Clusters each slice by itself, k capped at its distinct points: ``ts_date, lon, lat, cluster``.

    Slices are fitted inside tasks; only those with more points than a task should hold are spread over all tasks.
    """
    small, large = SL.split_by_size(KM.prepare_points(points, "lon", "lat", "pid", slice_id))
    labelled = SL.label_groups(small, k, restarts, max_iter, seed)
    if not large.isEmpty():
        rest = KM.fit(large, [k], restarts=restarts, max_iter=max_iter, seed=seed, cap_at_points=True).labels()
        labelled = labelled.union(rest.select("gid", "pid", "x", "y", "cluster"))
    return _time_cols(labelled).select("ts_date", F.col("x").alias("lon"), F.col("y").alias("lat"), "cluster")


def kmeans_by_day_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each (day, hour) slice clustered separately: ``day, hour, ts_date, lon, lat, cluster``."""
    pts = model_points(spark, tables_dir)
    lab = cluster_slices(pts, slice_of(F.col("pid")))
    return lab.select(utc_date("ts_date").alias("day"), utc_hour("ts_date").alias("hour"), "ts_date", "lon", "lat", "cluster")


def kmeans_by_hour_of_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour of day (all days pooled) clustered separately: ``hour, ts_date, lon, lat, cluster``."""
    pts = model_points(spark, tables_dir)
    lab = cluster_slices(pts, utc_hour(F.timestamp_micros("pid")))
    return lab.select(utc_hour("ts_date").alias("hour"), "ts_date", "lon", "lat", "cluster")


def kmeans_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-slice clusters with a map geometry per point, the rows behind hourly map frames."""
    lab = kmeans_by_day_hour(spark, tables_dir)
    return lab.select(
        "ts_date",
        "day",
        "hour",
        day_label("day").alias("day_label"),
        "lon",
        "lat",
        "cluster",
        point_wkt("lon", "lat").alias("geometry"),
        F.lit(WGS84_SRID).alias("srid"),
    )


# --- sweeps ---------------------------------------------------------------------------------------


@dataclass
class SweepResult:
    """A sweep's score curve and the labelling behind every row of it."""

    curve: DataFrame  # gid, k, silhouette_coefficient, sse
    labels: DataFrame  # gid, pid, x, y, labels (array, one entry per k in ks[gid])
    fit: KM.KMeansResult


def silhouette_sweep(prepared: DataFrame, ks: Sequence[int] | dict[int, Sequence[int]] = SWEEP_KS,
                     restarts: int = RESTARTS, max_iter: int = SWEEP_MAX_ITER, seed: int = PIPELINE_SEED,
                     sample_size: int | None = None) -> SweepResult:
    """Fits every k and scores each fit by Euclidean silhouette; distances are shared across k.

    The score is exact, or with ``sample_size`` estimated from about that many points per
    group, each scored against every point of its group.
    """
    spark = prepared.sparkSession
    res = KM.fit(prepared, ks, restarts=restarts, max_iter=max_iter, seed=seed)
    labels = KM.assign_arrays(prepared, res.centres)
    k_lists = {g: sorted(k for (gg, k) in res.centres if gg == g) for g in {g for g, _ in res.centres}}
    n_clusters = {g: [len(res.centres[(g, k)]) for k in kl] for g, kl in k_lists.items()}
    sizes = {(g, j): res.sizes[(g, k)] for g, kl in k_lists.items() for j, k in enumerate(kl)}
    scores = euclidean_silhouette(labels, n_clusters, sizes, sample_size=sample_size)
    k_map = spark.createDataFrame(
        [(int(g), j, int(k), float(res.sse[(g, k)])) for g, kl in k_lists.items() for j, k in enumerate(kl)],
        "gid long, labelling int, k int, sse double",
    )
    curve = scores.join(F.broadcast(k_map), ["gid", "labelling"]).select(
        "gid", "k", F.col("silhouette").alias("silhouette_coefficient"), "sse", "scored"
    )
    return SweepResult(curve=curve, labels=labels, fit=res)


def keep_labellings(sweep: SweepResult, path: str) -> str:
    """Writes the labelling behind each k of a sweep as Parquet (``gid, k, pid, cluster``)."""
    spark = sweep.labels.sparkSession
    ks = {g: sorted(k for (gg, k) in sweep.fit.centres if gg == g) for g in {g for g, _ in sweep.fit.centres}}
    k_map = spark.createDataFrame(
        [(int(g), j, int(k)) for g, kl in ks.items() for j, k in enumerate(kl)], "gid long, pos int, k int"
    )
    long_rows = sweep.labels.select("gid", "pid", F.posexplode("labels").alias("pos", "cluster"))
    long_rows.join(F.broadcast(k_map), ["gid", "pos"]).select("gid", "k", "pid", "cluster").write.mode(
        "overwrite"
    ).parquet(path)
    return path


def silhouette_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``k, silhouette_coefficient, sse`` for k = 2..23; the labellings are kept under the scratch folder."""
    prepared = KM.prepare_points(model_points(spark, tables_dir), "lon", "lat", "pid")
    sweep = silhouette_sweep(prepared)
    keep_labellings(sweep, scratch_path(spark, "silhouette_sweep_labels"))
    return sweep.curve.select("k", "silhouette_coefficient", "sse")


def sampled_silhouette_curve(spark: SparkSession, tables_dir: str, sample_size: int = 10_000) -> DataFrame:
    """``k, silhouette_coefficient, sse, sampled`` for k = 2..23, the score estimated from about
    ``sample_size`` points scored against all points: the sweep for inputs where the exact,
    quadratic score is too costly."""
    prepared = KM.prepare_points(model_points(spark, tables_dir), "lon", "lat", "pid")
    sweep = silhouette_sweep(prepared, sample_size=sample_size)
    return sweep.curve.select("k", "silhouette_coefficient", "sse", F.col("scored").alias("sampled"))


def silhouette_curve_for_hour(spark: SparkSession, tables_dir: str, hour: int = STORM_HOUR_OF_DAY) -> DataFrame:
    """The silhouette sweep over the points of one UTC hour of day, for k below the point count."""
    pts = S.filter_hour(model_points(spark, tables_dir), hour)
    prepared = KM.prepare_points(pts, "lon", "lat", "pid")
    n = prepared.count()
    ks = [k for k in SWEEP_KS if k < n]
    if not ks:
        return spark.createDataFrame([], "k int, silhouette_coefficient double, sse double")
    return silhouette_sweep(prepared, ks).curve.select("k", "silhouette_coefficient", "sse")


def elbow_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``k, sse`` for k = 1..23 on lon and lat only; k = 1 is ``n * (var_pop(lon) + var_pop(lat))``."""
    pts = model_points(spark, tables_dir)
    prepared = KM.prepare_points(pts, "lon", "lat", "pid")
    res = KM.fit(prepared, [k for k in ELBOW_KS if k > 1], restarts=RESTARTS, max_iter=SWEEP_MAX_ITER, seed=PIPELINE_SEED)
    one = prepared.agg((F.count(F.lit(1)) * (F.var_pop("x") + F.var_pop("y"))).alias("sse")).select(
        F.lit(1).alias("k"), "sse"
    )
    rest = spark.createDataFrame([(int(k), float(v)) for (_, k), v in sorted(res.sse.items())], "k int, sse double")
    return one.unionByName(rest)


def best_k_per_slice(spark: SparkSession, tables_dir: str, ks: Sequence[int] = SWEEP_KS) -> DataFrame:
    """Fits every k of ``ks`` to each (day, hour) slice with more points and at least as many distinct places, and scores it.

    One row per slice and k: ``day, hour, k, points, silhouette_coefficient, sse`` and ``best``, which marks the k of highest
    silhouette, the smallest on ties.
    """
    points = KM.prepare_points(model_points(spark, tables_dir), "lon", "lat", "pid", slice_of(F.col("pid")))
    small, large = SL.split_by_size(points)
    scores = SL.score_groups(small, ks, RESTARTS, SLICE_MAX_ITER, SLICE_SEED)
    sizes = large.groupBy("gid").agg(F.count("*").alias("points"), F.count_distinct("x", "y").alias("places"))
    fitting = {r.gid: [k for k in ks if k < r.points and k <= r.places] for r in sizes.collect()}
    if any(fitting.values()):
        rest = large.where(F.col("gid").isin([g for g, own in fitting.items() if own]))
        curve = silhouette_sweep(rest, fitting, max_iter=SLICE_MAX_ITER, seed=SLICE_SEED).curve.join(sizes, "gid")
        scores = scores.union(curve.select(*scores.columns))
    path = scratch_path(spark, "slice_scores")
    scores.write.parquet(path)
    scores = spark.read.parquet(path)
    best = pick_best_k(scores, ["gid"]).select("gid", F.col("k").alias("best_k"))
    start = F.timestamp_micros(F.col("gid") * MICROS_PER_HOUR)
    return scores.join(best, "gid", "left").select(
        utc_date(start).alias("day"),
        utc_hour(start).alias("hour"),
        "k",
        "points",
        "silhouette_coefficient",
        "sse",
        F.col("k").eqNullSafe(F.col("best_k")).alias("best"),
    )


def pick_best_k(curve: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Row with the highest ``silhouette_coefficient`` (smallest k on ties; NaN never wins), per ``by``."""
    ok = curve.where(F.col("silhouette_coefficient").isNotNull() & ~F.isnan("silhouette_coefficient"))
    order = F.struct((-F.col("silhouette_coefficient")).alias("s"), F.col("k").alias("k"))
    if not by:
        return ok.orderBy(F.desc("silhouette_coefficient"), F.asc("k")).limit(1)
    return ok.groupBy(*by).agg(F.min_by(F.struct("k", "silhouette_coefficient"), order).alias("b")).select(
        *by, "b.k", "b.silhouette_coefficient"
    )


# --- scoring a given labelling ---------------------------------------------------------------


def _dense_labels(labelled: DataFrame, label: str) -> tuple[DataFrame, list, dict]:
    """Labels renumbered 0..C-1 (ascending); the distinct labels are few, so they are collected."""
    sizes_rows = labelled.groupBy(label).count().orderBy(label).collect()
    values = [r[label] for r in sizes_rows]
    mapping = F.create_map(*[x for i, v in enumerate(values) for x in (F.lit(v), F.lit(i))]) if values else None
    dense = labelled.withColumn("_dense", mapping[F.col(label)] if mapping is not None else F.lit(0))
    return dense, values, {i: r["count"] for i, r in enumerate(sizes_rows)}


def labelled_silhouette(labelled: DataFrame, label: str = "cluster", sample_size: int | None = None) -> DataFrame:
    """Exact (or, with ``sample_size``, sampled) Euclidean silhouette of a labelling of ``pid, lon, lat``.

    Returns ``silhouette, scored, points, clusters``; fewer than two clusters is an error.
    """
    dense, values, sizes = _dense_labels(labelled.where(F.col(label).isNotNull()), label)
    if len(values) < 2:
        from flashframe.operators.silhouette import DegenerateLabellingError

        raise DegenerateLabellingError("a silhouette needs at least two clusters")
    parts = task_count(labelled.sparkSession)
    prepared = cut_lineage(
        dense.select(
            F.lit(0).cast("long").alias("gid"),
            F.col("pid").cast("long").alias("pid"),
            F.col("lon").cast("double").alias("x"),
            F.col("lat").cast("double").alias("y"),
            F.array(F.col("_dense").cast("int")).alias("labels"),
        ).repartition(parts, "pid")
    )
    size_arr = np.array([sizes[i] for i in range(len(values))])
    scores = euclidean_silhouette(prepared, {0: [len(values)]}, {(0, 0): size_arr}, sample_size=sample_size)
    return scores.select("silhouette", "scored", "points", "clusters")


def labelled_squared_silhouette(labelled: DataFrame, label: str = "cluster") -> DataFrame:
    """Mean silhouette with squared distances of a labelling of ``lon, lat``: ``silhouette, points, clusters``."""
    from flashframe.operators.silhouette import squared_silhouette

    lab = labelled.where(F.col(label).isNotNull()).select(F.lit(0).alias("gid"), F.col(label).alias("cluster"), "lon", "lat")
    out = squared_silhouette(lab, "gid", "cluster", "lon", "lat")
    # Fails inside the plan, so the scores are computed in one pass.
    checked = F.when(F.col("clusters") < 2, F.raise_error(F.lit("a silhouette needs at least two clusters")))
    return out.select(
        F.coalesce(checked.cast("double"), F.col("silhouette")).alias("silhouette"),
        F.col("points").cast("long").alias("points"),
        "clusters",
    )


# --- the clustering job -----------------------------------------------------------------------


CLUSTER_TABLE = "cluster_analysis"


@dataclass
class ClusterRun:
    """What one run of the clustering job found; the next run in the same workspace can take up ``best_k``."""

    labels: DataFrame  # ts_date, lon, lat, cluster
    k: int
    scores: dict[int, float]  # silhouette by k
    best_k: int | None  # None if no k has a score


def stored_best_k(spark: SparkSession, workspace: str) -> int | None:
    """The best k of the last scored run in ``workspace``; None if there is none."""
    path = f"{workspace}/best_k"
    best = spark.read.schema("k int").parquet(path).first() if path_exists(spark, path) else None
    return best["k"] if best else None


def clustering_run(spark: SparkSession, tables_dir: str, workspace: str, k: int | None = PIPELINE_K,
                   ks: Sequence[int] = SWEEP_KS, table: str = CLUSTER_TABLE) -> ClusterRun:
    """Cleans the stored coordinates, fits ``k`` clusters and scores every k of ``ks`` by silhouette.

    Without ``k`` the run fits the best k that an earlier run left in ``workspace``, or 12 clusters if none did.
    The labelled points are appended to ``table``, which can be queried by name and keeps its files in ``workspace``. There,
    ``silhouette_curve`` and ``best_k`` are replaced, unless ``ks`` is empty. :func:`elbow_curve` gives the SSE curve on demand.
    """
    k = k or stored_best_k(spark, workspace) or PIPELINE_K
    res = fit_points(model_points(spark, tables_dir), k)
    labelled = _time_cols(res.labels()).select("ts_date", F.col("x").alias("lon"), F.col("y").alias("lat"), "cluster")
    name_table(spark, table, f"{workspace}/{CLUSTER_TABLE}", "lon double, lat double, cluster int")
    append_by_name(labelled.select("lon", "lat", "cluster"), table)
    if not ks:
        return ClusterRun(labelled, k, {}, None)
    sweep = silhouette_sweep(res.points, ks)
    sweep.curve.select("k", "silhouette_coefficient").write.mode("overwrite").parquet(f"{workspace}/silhouette_curve")
    curve = spark.read.parquet(f"{workspace}/silhouette_curve")
    pick_best_k(curve).write.mode("overwrite").parquet(f"{workspace}/best_k")
    scores = {r["k"]: r["silhouette_coefficient"] for r in curve.collect()}
    return ClusterRun(labelled, k, scores, stored_best_k(spark, workspace))


def cluster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled points ``lon, lat, cluster`` of one :func:`clustering_run` with 12 clusters."""
    return clustering_run(spark, tables_dir, scratch_path(spark, "clustering")).labels.select("lon", "lat", "cluster")


def recluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Two clustering runs in a row, the second with the k that scored best in the first: ``run, ts_date, lon, lat, k, cluster``."""
    workspace = scratch_path(spark, "reclustering")
    runs = [clustering_run(spark, tables_dir, workspace), clustering_run(spark, tables_dir, workspace, k=None, ks=())]
    first, second = [
        run.labels.select(F.lit(number).alias("run"), "ts_date", "lon", "lat", F.lit(run.k).alias("k"), "cluster")
        for number, run in enumerate(runs, 1)
    ]
    return first.union(second)
