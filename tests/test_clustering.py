"""K-means engine and silhouette scores against brute force on small data."""

import numpy as np
import pytest
from flashframe.plans import clustering as C

from single_machine_kmeans import best_of, silhouette


def planted(rng, centres, n_each, spread=0.5):
    pts = [c + rng.normal(scale=spread, size=(n_each, 2)) for c in centres]
    return np.vstack(pts)


def frame(spark, X, gid=None):
    rows = [(int(i), float(x), float(y), 0 if gid is None else int(gid[i])) for i, (x, y) in enumerate(X)]
    return spark.createDataFrame(rows, "pid long, lon double, lat double, g long")


def check_laws(X, centres, labels):
    d2 = ((X[:, None, :] - centres[None, :, :]) ** 2).sum(2)
    assert np.all(d2[np.arange(len(X)), labels] <= d2.min(1) + 1e-9)
    for j in range(len(centres)):
        if (labels == j).any():
            assert np.allclose(X[labels == j].mean(0), centres[j], atol=1e-9)


def test_sampled_silhouette_is_exact_when_sample_covers_all(spark):
    rng = np.random.default_rng(9)
    X = rng.uniform(0, 10, size=(120, 2))
    lab = (X[:, 1] > 5).astype(int)
    df = spark.createDataFrame([(int(i), float(x), float(y), int(c)) for i, ((x, y), c) in enumerate(zip(X, lab))], "pid long, lon double, lat double, cluster int")
    r = C.labelled_silhouette(df, sample_size=1000).first()
    assert r.scored == 120 and abs(r.silhouette - silhouette(X, lab)) < 1e-9
    r2 = C.labelled_silhouette(df, sample_size=60).first()
    assert 30 <= r2.scored <= 90 and abs(r2.silhouette - silhouette(X, lab)) < 0.1


def test_best_k_ties_and_nan(spark):
    curve = spark.createDataFrame(
        [(2, 0.5), (3, float("nan")), (4, 0.7), (5, 0.7)], "k int, silhouette_coefficient double"
    )
    r = C.pick_best_k(curve).first()
    assert (r.k, r.silhouette_coefficient) == (4, 0.7)


def test_one_cluster_has_no_squared_silhouette(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0), (1.0, 1.0, 0)], "lon double, lat double, cluster int")
    with pytest.raises(Exception, match="two clusters"):
        C.labelled_squared_silhouette(df).collect()


def test_fits_on_stored_tables_obey_the_laws(spark):
    from helpers import data_dir, duck_rows

    from flashframe.plans.cleaning import MODEL_POINTS_SQL

    d = data_dir("sf0.001")
    _, rows = duck_rows(d, f"SELECT lon, lat FROM ({MODEL_POINTS_SQL}) m")
    X = np.array(rows)
    centres = C.kmeans_centres(spark, d).orderBy("cluster").toPandas()
    c = centres[["lon", "lat"]].to_numpy()
    d2 = ((X[:, None, :] - c[None, :, :]) ** 2).sum(2)
    lab = d2.argmin(1)
    check_laws(X, c, lab)
    assert list(centres["points"]) == list(np.bincount(lab, minlength=len(c)))
    assert centres["sse"].sum() <= 1.02 * best_of(X, 12, 10, seed=60)

    sliced = C.kmeans_by_day_hour(spark, d).toPandas()
    for _, grp in sliced.groupby(["day", "hour"]):
        P = grp[["lon", "lat"]].to_numpy()
        lab = grp["cluster"].to_numpy()
        means = np.array([P[lab == j].mean(0) for j in range(lab.max() + 1)])
        assert list(means[:, 0]) == sorted(means[:, 0])
        check_laws(P, means, lab)


def test_clustering_runs_hand_on_the_best_k(spark, scratch_dir):
    from helpers import data_dir

    workspace, tables = f"{scratch_dir}/clustering", data_dir("sf0.001")
    first = C.clustering_run(spark, tables, workspace, k=2, ks=(2, 3))
    second = C.clustering_run(spark, tables, workspace, k=None, ks=())
    assert set(first.scores) == {2, 3} and first.scores[first.best_k] == max(first.scores.values())
    assert second.k == first.best_k == second.labels.select("cluster").distinct().count()
    assert spark.table(C.CLUSTER_TABLE).count() == first.labels.count() + second.labels.count()
    assert C.clustering_run(spark, tables, f"{scratch_dir}/other", k=None, ks=()).k == C.PIPELINE_K
