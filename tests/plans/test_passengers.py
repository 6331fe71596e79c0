import re
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from tabflow.plans.deliveries.loading import ingest_passenger_csv
from tabflow.plans.passengers import stored, survival
from tabflow.plans.passengers.tables import KEY
from tests.support import read_frame, rows

TITLES = {"Mr": 1, "Miss": 2, "Mlle": 2, "Ms": 2, "Mrs": 3, "Mme": 3, "Master": 4}
TITLES |= dict.fromkeys(
    "Lady Countess Capt Col Don Dr Major Rev Sir Jonkheer Dona".split(), 5
)


def read_train_and_test(input_dir: str) -> pd.DataFrame:
    splits = [
        read_frame(input_dir, f"passenger_{name}").assign(source_set=name)
        for name in ("train", "test")
    ]
    return pd.concat(splits).set_index(KEY).sort_index()


def to_indexed_pandas(df) -> pd.DataFrame:
    return df.toPandas().set_index(KEY).sort_index()


def test_stacking_job_writes_outputs_and_reports_counts_for_edge_case_tables(
    spark, odd, tmp_path
):
    base_learners = {
        "forest": replace(survival.BASE_LEARNERS["random_forest"], n_trees=5)
    }
    meta_learner = replace(survival.META_LEARNER, rounds=5)
    report = survival.run_stacking(
        spark, odd, str(tmp_path), True, base_learners, meta_learner
    )
    (csv_path,) = tmp_path.glob("predictions/*.csv")
    predictions = pd.read_csv(csv_path)
    shapes = report["second_level_shapes"]
    assert list(predictions) == ["PassengerId", "Survived"]
    assert shapes["test"] == {"n_rows": len(predictions), "n_columns": 1}
    n_accepted = shapes["train"]["n_rows"] + len(predictions)
    assert n_accepted + report["rejected"]["n_passengers"] == len(
        read_train_and_test(odd)
    )
    assert set(read_frame(tmp_path, "survival_rates").feature) == {"pclass", "sex"}


@pytest.mark.slow
def test_saved_ensemble_scores_every_valid_ingested_record(spark, medium):
    records = (
        ingest_passenger_csv(spark, medium).toPandas().query("feed == 'passenger_test'")
    )
    records = records.dropna(subset=["pclass", "name", "sibsp", "parch"]).fillna(
        {"embarked": "S"}
    )
    records = records[
        records.sex.isin(["female", "male"]) & records.embarked.isin(list("SCQ"))
    ]
    predictions = stored.passenger_stored_stack_scoring(spark, medium).toPandas()
    scored = predictions.merge(records.drop(columns="survived"), validate="1:1")
    assert len(scored) == len(predictions) == len(records)
    assert set(scored[list(survival.BASE_LEARNERS)].stack()) <= {
        0,
        0.2,
        0.4,
        0.6,
        0.8,
        1,
    }
    assert scored.query("pclass == 1 and sex == 'female'").survived.mean() > 0.85
    assert scored.query("pclass == 3 and sex == 'male'").survived.mean() < 0.25


def test_saved_ensemble_matches_fresh_fit_without_training_table(
    spark, small, tmp_path
):
    base_learners = {
        "forest": replace(survival.BASE_LEARNERS["random_forest"], n_trees=5)
    }
    base_learners["svm"] = survival.BASE_LEARNERS["linear_svm"]
    meta_learner = replace(survival.META_LEARNER, rounds=5)
    survival.run_stacking(
        spark, small, f"{tmp_path}/fresh", True, base_learners, meta_learner
    )
    assert (
        stored.run_stack_training(
            spark, small, f"{tmp_path}/stack", base_learners, meta_learner
        )["n_models"]
        == 11
    )

    test_records = read_frame(small, "passenger_test").replace(
        {"embarked": {"": "?"}, "sex": {"": "?"}}
    )
    (tmp_path / "new").mkdir()
    test_records.to_csv(tmp_path / "new/passenger_test_1.csv", index=False)
    # These synthetic records are deliberately invalid.
    (tmp_path / "new/passenger_test_2.csv").write_text(
        "PassengerId,Sex\n-1,male\nnone,male\n"
    )
    report = stored.run_stack_scoring(
        spark.newSession(), f"{tmp_path}/new", f"{tmp_path}/out", f"{tmp_path}/stack"
    )
    expected, actual = (
        pd.concat(map(pd.read_csv, tmp_path.glob(f"{run}/predictions/*.csv")))
        for run in ("fresh", "out")
    )
    assert sorted(actual.itertuples(index=False)) == sorted(
        expected.itertuples(index=False)
    )
    assert (
        report["unscored"].items()
        >= {"no pclass": 1, "bad value in passengerid": 1}.items()
    )
    assert (
        report["n_scored"] + len(read_frame(tmp_path / "out", "unscored"))
        == len(test_records) + 2
    )
