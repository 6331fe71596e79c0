import math

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from tabflow.operators import cleaning, vectors
from tabflow.operators.unions import union_tagged
from tests.support import NAN, rows, values


def test_fill_constant_widens_types_and_rejects_incompatible_named_column(table):
    df = table("i int, x double, s string", [(None, NAN, None)])
    assert rows(cleaning.fill_constant(df, 2.5)) == [(2.5, 2.5, "2.5")]
    assert cleaning.fill_constant(df, -7).dtypes == df.dtypes
    assert values(cleaning.fill_constant(df, "S"), "i") == [None]
    with pytest.raises(TypeError, match="column i"):
        cleaning.fill_constant(df, "S", "i")


def test_median_imputation_uses_only_training_data(table):
    train = table("x int, empty double", [(x, None) for x in (1, 2, 3, 4, None)])
    test = table("x int, empty double", [(100, 1.0), (None, NAN)])
    assert rows(cleaning.impute_median(train, test, ["x", "empty"])) == [
        (2.5, None),
        (100, 1.0),
    ]


def test_random_imputation_is_uniform_and_deterministic(table):
    df = table(
        "id int, age double", list(enumerate([20.0, 30.0, 40.0] + [None] * 4000))
    )
    imputed = cleaning.impute_random(df, "age", "id")
    counts = dict(rows(imputed.filter("age_imputed").groupBy("age").count()))
    assert sorted(counts) == list(range(20, 40))
    assert 140 < min(counts.values()) <= max(counts.values()) < 260
    assert rows(imputed) == rows(cleaning.impute_random(df.repartition(3), "age", "id"))


@pytest.mark.parametrize(
    ("ages", "fill"), [([16.5], 16), ([30.2, 30.4], 30), ([], None)]
)
def test_random_imputation_falls_back_to_mean_for_empty_range(table, ages, fill):
    df = table("id int, age double", list(enumerate([NAN, *ages])))
    assert values(cleaning.impute_random(df, "age", "id"), "age")[0] == fill


def test_null_and_nan_count_as_missing_but_zero_does_not(table):
    df = table("a double, b double, c int", [(NAN, 0.0, None)])
    counts_df = cleaning.add_missing_counts(df, [["a", "b"], ["a", "c"], []])
    assert rows(counts_df.drop("a", "b", "c")) == [(1, 2, 0)]
    assert values(cleaning.missing_pattern(df, df.columns), "missing_pattern") == [
        "101"
    ]


def test_assemble_features_preserves_names_and_rejects_missing_values(table):
    df = vectors.assemble_features(
        table("a int, b double", [(1, 2.0), (2, NAN)]), ["b", "a"]
    )
    assert vectors.feature_names(df) == ["b", "a"]
    assert values(df.filter("a = 1"), "features") == [[2.0, 1.0]]
    with pytest.raises(PySparkException, match="feature b has a gap"):
        df.collect()


def test_polynomial_terms_are_ordered_by_degree(table):
    expanded = vectors.polynomial_features(
        table("a int, b int, c int", [(2, 3, 5)]), ["a", "b", "c"]
    )
    assert values(expanded, "features") == [[1, 2, 3, 5, 4, 6, 10, 9, 15, 25]]


@pytest.mark.parametrize("degree", [1, 3, 5])
@pytest.mark.parametrize("interaction_only", [False, True])
def test_polynomial_terms_match_feature_names(table, degree, interaction_only):
    primes = {"a": 2, "b": 3, "c": 5, "d": 7}
    df = table("a int, b int, c int, d int", [tuple(primes.values())])
    expanded = vectors.polynomial_features(
        df, primes, degree, interaction_only, include_bias=False
    )
    expected = [
        math.prod(map(primes.get, name.split("*")))
        for name in vectors.feature_names(expanded)
    ]
    assert values(expanded, "features") == [expected]


def test_feature_vector_is_excluded_from_optimizer_constraints(spark):
    wide_df = spark.range(3).select(
        "id", *[(col("id") / i).alias(f"x{i}") for i in range(1, 31)]
    )
    union_df = union_tagged({"a": wide_df, "b": wide_df})
    assembled = vectors.assemble_features(union_df, wide_df.columns[1:])
    assert (
        "features"
        not in assembled._jdf.queryExecution().analyzed().constraints().toString()
    )


@pytest.fixture(scope="module")
def folded(table):
    train = [
        ("a", 1, 0),
        ("a", 0, 1),
        ("a", 1, 1),
        (None, 1, 0),
        (None, 0, 1),
        ("b", 0, 1),
    ]
    records = [*train, ("a", None, None)]
    return table(
        "id int, code string, y int, fold int",
        [(i, *record) for i, record in enumerate(records)],
    )
