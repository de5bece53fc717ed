import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import heart as ht
from quarry.plans import survey as sv
from tests.oracle import assert_same_rows, duck

EXACT = [
    (ht.heart_age_buckets, ht.HEART_AGE_BUCKETS_SQL),
    (ht.heart_sex_index, ht.HEART_SEX_INDEX_SQL),
    (sv.survey_prepared, sv.SURVEY_PREPARED_SQL),
    (sv.survey_keyed_split, sv.SURVEY_KEYED_SPLIT_SQL),
]


@pytest.mark.parametrize("job,sql", EXACT, ids=[j.__name__ for j, _ in EXACT])
def test_matches_checking_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql, digits=12)


def rank_sum_auc(scores, labels):
    order = np.argsort(scores, kind="mergesort")
    s = np.asarray(scores)[order]
    y = np.asarray(labels)[order]
    ranks = np.empty(len(s))
    i = 0
    while i < len(s):
        j = i
        while j + 1 < len(s) and s[j + 1] == s[i]:
            j += 1
        ranks[i : j + 1] = (i + j) / 2 + 1
        i = j + 1
    pos = y == 1
    p, n = pos.sum(), (~pos).sum()
    return (ranks[pos].sum() - p * (p + 1) / 2) / (p * n)


def test_heart_auc_and_predictions(spark, sf001):
    preds = ht.heart_test_predictions(spark, sf001).toPandas()
    assert ((preds.probability > 0.5).astype(int) == preds.prediction).all()
    auc = ht.heart_test_auc(spark, sf001).first()["auc"]
    assert auc == pytest.approx(rank_sum_auc(preds.probability.values, preds.pred.values), abs=1e-9)
    assert auc >= 0.78
    assert ht.heart_training_auc(spark, sf001).first()["auc"] >= 0.78
    n_test = duck(sf001, "SELECT count(*) FROM heart_records WHERE cohort = 'test' AND age IS NOT NULL AND sex IS NOT NULL AND chol IS NOT NULL").iloc[0, 0]
    assert len(preds) == n_test


def test_auc_fixture(spark):
    from quarry.operators.ml import roc_auc

    df = spark.createDataFrame([(0.1, 0.0), (0.4, 0.0), (0.4, 1.0), (0.8, 1.0)], "s double, y double")
    assert roc_auc(df, "y", "s") == pytest.approx(0.875)


def elastic_net_minimiser(x, y, reg=0.3, l1=0.8, rounds=20000):
    """Coordinate descent on (1/2n)|y - b - Xw|^2 + reg * sum(l1 s_j |w_j| + (1-l1) s_j^2 w_j^2 / (2 s_y))."""
    n, k = x.shape
    s = x.std(axis=0)
    sy = y.std()
    xc = x - x.mean(axis=0)
    yc = y - y.mean()
    w = np.zeros(k)
    for _ in range(rounds):
        old = w.copy()
        for j in range(k):
            r = yc - xc @ w + xc[:, j] * w[j]
            rho = xc[:, j] @ r / n
            z = xc[:, j] @ xc[:, j] / n + reg * (1 - l1) * s[j] ** 2 / sy
            w[j] = np.sign(rho) * max(abs(rho) - reg * l1 * s[j], 0) / z
        if np.max(np.abs(w - old)) < 1e-13:
            break
    return w, y.mean() - x.mean(axis=0) @ w


def test_regression_fit_is_the_minimiser(spark, sf001):
    got = {r["term"]: r["value"] for r in sv.survey_regression_fit(spark, sf001).collect()}
    train = duck(
        sf001,
        f"SELECT p.* FROM ({sv.SURVEY_PREPARED_SQL}) p JOIN ({sv.SURVEY_KEYED_SPLIT_SQL}) s USING (response_id) WHERE split = 'train'",
    ).dropna(subset=sv.FEATURES)
    w, b = elastic_net_minimiser(train[sv.FEATURES].to_numpy(float), train["nar_sum"].to_numpy(float))
    for name, value in zip(sv.FEATURES + ["intercept"], list(w) + [b]):
        assert abs(got[name] - value) <= max(1e-3, 0.01 * abs(value)), name


def test_test_rmse_bound(spark, sf001):
    rmse = sv.survey_test_rmse(spark, sf001).first()["rmse"]
    test = sv.test_rows(spark, sf001).agg(F.stddev_pop("nar_sum")).first()[0]
    assert rmse <= 1.02 * test


def test_random_split_laws(spark, sf001):
    split = sv.survey_random_split(spark, sf001)
    prepared = sv.survey_prepared(spark, sf001)
    assert split.count() == prepared.count() == split.select("response_id").distinct().count()
    counts = {r["split"]: r["count"] for r in split.groupBy("split").count().collect()}
    assert set(counts) == {"train", "test"}
