"""File intake, join audit, cohort drift and model selection.  Names and texts are made up for the tests."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quarry.operators import ml, relational
from quarry.plans import baseball, heart
from quarry.sources import read_quoted_records, scratch_path
from tests.oracle import assert_same_rows


@pytest.mark.parametrize("job,sql", [
    (baseball.player_master_intake, baseball.PLAYER_MASTER_INTAKE_SQL), (baseball.allstar_join_losses, baseball.ALLSTAR_JOIN_LOSSES_SQL),
    (heart.heart_cohort_drift, heart.HEART_COHORT_DRIFT_SQL)])
def test_matches_checking_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)


ODD = ['a "b", c', "two\nlines", "\r\n", '"', '""\n"', "\\", " outer ", "", None, "ends in cr\r", "a\n\n\nb", ",,,", "Ünï\tçode"]


def test_fields_with_quotes_commas_and_breaks_survive(spark):
    names = [*baseball.PLAYER_TYPES, "other"]
    rows = []
    for i in range(400):
        odd = ODD[i % len(ODD)]
        number = ["72", "-5", "+5", "7.0", "9223372036854775808", " 7", "", None][i % 8]
        date = ["1999-02-28", "1999-02-29", "1999-2-8", "n/a", None][i % 5]
        rows.append((f"p{i}", number, odd, "CO", odd, "Last", number, number, "R", odd, date, date, odd))
    folder = scratch_path(spark, "odd-players")
    df = spark.createDataFrame(rows, ", ".join(f"{n} string" for n in names))
    df.repartition(3).write.options(**baseball.RAW_CSV).csv(folder)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", "1500")  # records run over the parts of a file
        found = {r["player_id"]: r for r in baseball.typed_players(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert len(found) == 400
    for row in rows:
        r = found[row[0]]
        assert (r["birth_country"], r["name_first"], r["throws"]) == (row[2] or None,) * 3
        assert r["height"] == {"72": 72, "-5": -5}.get(row[7]) and str(r["debut"]) == ("1999-02-28" if row[10] == "1999-02-28" else "None")


def test_records_of_plain_files(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'h,i\r\n1,"x\r\ny"\r\n2,z')
    assert sorted(r[0] for r in read_quoted_records(spark, str(tmp_path)).collect()) == ['1,"x\r\ny"', "2,z", "h,i"]


def test_every_row_is_joined_or_lost(spark):
    games = spark.createDataFrame([("p", "t"), ("p", "t"), ("p ", "t"), ("p", "T"), ("q", "u"), ("q", "u"), (None, "t")], "player_id string, team_id string")
    players, teams = spark.createDataFrame([("p",), ("p",), (None,)], "player_id string"), spark.createDataFrame([("t",)], "team_id string")
    lost = relational.join_losses(games, {"player": (players, "player_id"), "team": (teams, "team_id")})
    assert sorted(map(str, (tuple(r) for r in lost.collect()))) == sorted(map(str, [
        ("p ", "t", "player"), ("p", "T", "team"), ("q", "u", "both"), ("q", "u", "both"), (None, "t", "player")]))
    assert relational.join_losses(games.limit(0), {"team": (teams, "team_id")}).count() == 0


def test_shift_without_spread_or_rows(spark):
    df = spark.createDataFrame([(True, 5.0, None), (True, 5.0, None), (False, 7.0, 1.0)], "base boolean, a double, b double")
    a, b = ml.mean_shifts(df, F.col("base"), ["a", "b"]).collect()
    assert tuple(a) == ("a", 2, 0, 5.0, 1, 0, 7.0, None) and tuple(b) == ("b", 0, 2, None, 1, 0, 1.0, None)
    assert [r["shift"] for r in ml.mean_shifts(df.limit(0), F.col("base"), ["a"]).collect()] == [None]


def newton_auc(x, y, fold):
    """Mean AUC over folds of L2-regularised logistic regression on standardised features, by Newton's method."""
    aucs = []
    for f in np.unique(fold):
        a, b = fold != f, fold == f
        centre, spread = x[a].mean(0), x[a].std(0, ddof=1)
        z = np.hstack([(x - centre) / spread, np.ones((len(x), 1))])
        w, ridge = np.zeros(z.shape[1]), np.r_[np.full(x.shape[1], 0.01), 0]
        for _ in range(30):
            p = 1 / (1 + np.exp(-z[a] @ w))
            w -= np.linalg.solve((z[a].T * (p * (1 - p))) @ z[a] / a.sum() + np.diag(ridge), z[a].T @ (p - y[a]) / a.sum() + ridge * w)
        s = z[b] @ w
        ones, others = s[y[b] == 1], s[y[b] == 0]
        aucs.append(((ones[:, None] > others).mean() + (ones[:, None] == others).mean() / 2))
    return np.mean(aucs)


def test_selected_model_is_the_best_and_kept(spark, sf001):
    path = scratch_path(spark, "selected-model")
    found = {r["added"]: r for r in heart.heart_model_selection(spark, sf001, path).collect()}
    rows = heart._model_rows(spark, sf001, "train").dropna(subset=["resting_bp", "max_hr"]).withColumn("fold", ml.fold_of("record_id", 5)).toPandas()
    base = np.column_stack([rows["sex"] == "F", rows["age"], rows["chol"]]).astype(float)
    want = {name: newton_auc(np.column_stack([base, rows[added]]), rows["label"].to_numpy(), rows["fold"].to_numpy()) for name, added in heart.ADDED.items()}
    assert {name: r["mean_auc"] for name, r in found.items()} == pytest.approx(want, abs=1e-3)
    best = max(found.values(), key=lambda r: r["mean_auc"])
    assert [name for name, r in found.items() if r["chosen"]] == [best["added"]]
    kept = PipelineModel.load(path)
    assert kept.stages[-2].getInputCols() == ["sex_index", *heart.NUMERIC, *heart.ADDED[best["added"]]]


def test_folds_with_one_class_are_left_out(spark):
    rows = [(f, float(i % 2) if f else 0.0, float(i)) for f in range(3) for i in range(20)]
    df = spark.createDataFrame(rows, "fold int, label double, x double")
    assert 0 <= ml.cross_validated_auc(df, "label", "fold", {"m": {"numeric": ["x"]}})["m"] <= 1
    assert ml.cross_validated_auc(df.where("fold = 0"), "label", "fold", {"m": {"numeric": ["x"]}}) == {"m": None}
    assert ml.cross_validated_auc(df.limit(0), "label", "fold", {"m": {"numeric": ["x"]}}) == {"m": None}
