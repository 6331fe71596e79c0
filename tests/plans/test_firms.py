import json
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from tabflow.plans.firms import baseline, profile, tables
from tests.support import pairwise_auc, read_frame, rows


def test_baseline_supports_single_file_output(spark, odd, tmp_path):
    report = baseline.run_baseline(spark, odd, str(tmp_path), single_file=True)
    (csv_path,) = tmp_path.glob("scores/*.csv")
    header, *lines = csv_path.read_text().splitlines()
    assert header == "EID,FORTARGET,PROB"
    assert len(lines) == report["written"]["n_distinct_ids"]


@pytest.mark.parametrize("source", ["medium", "odd"])
def test_holdout_samples_exact_fraction_per_label(spark, request, source):
    input_dir = request.getfixturevalue(source)
    split = tables.firm_stratified_holdout(spark, input_dir).toPandas()
    label_counts = read_frame(input_dir, "firm_train").target.value_counts()
    assert len(split) == label_counts.sum()
    holdout_counts = split.groupby("target").held_out.sum().to_dict()
    assert holdout_counts == {
        0: round(label_counts[0] / 10),
        1: round(3 * label_counts[1] / 10),
    }


@pytest.mark.parametrize("source", ["medium", "odd"])
def test_approx_quartiles_are_within_rank_error_bound(spark, request, source):
    input_dir = request.getfixturevalue(source)
    firms = read_frame(input_dir, "firm_base")
    estimates = rows(profile.approx_attribute_quartiles(spark, input_dir))
    assert len(estimates) == 30
    for attribute, pct, n_values, estimate in estimates:
        non_null_values = firms[attribute].dropna()
        assert n_values == len(non_null_values)
        assert (non_null_values == estimate).any()
        assert (non_null_values < estimate).sum() <= (pct / 100 + 0.001) * n_values + 1
        assert (non_null_values <= estimate).sum() >= (pct / 100 - 0.001) * n_values - 1


@pytest.mark.parametrize("source", ["medium", "odd"])
def test_approx_attribute_auc_is_within_tolerance(spark, request, source):
    input_dir = request.getfixturevalue(source)
    labelled_firms = (
        read_frame(input_dir, "firm_train")
        .dropna()
        .merge(read_frame(input_dir, "firm_base"), on="eid")
    )
    auc_rows = rows(profile.approx_attribute_auc(spark, input_dir))
    assert len(auc_rows) == 10
    for attribute, n_pos, n_neg, auc in auc_rows:
        non_null_rows = labelled_firms.dropna(subset=attribute)
        assert (n_neg, n_pos) == tuple(np.bincount(non_null_rows.target.astype(int)))
        assert auc == pytest.approx(
            pairwise_auc(non_null_rows[attribute], non_null_rows.target), abs=0.005
        )
