import pytest
from pyspark.sql.functions import col

from tabflow.operators import columns, unions
from tests.support import NAN, rows, values


def test_select_and_drop_handle_column_order_and_dotted_names(table):
    df = table("a int, `b.c` int, d int", [(1, 2, 3)])
    assert rows(columns.select_columns(df, ["b.c", "a"])) == [(2, 1)]
    assert columns.drop_columns(df, ["b.c", "a"]).columns == ["d"]


def test_dropping_unknown_column_raises(table):
    with pytest.raises(KeyError, match="lable"):
        columns.drop_columns(table("label int", [1]), "lable")


def test_filter_optionally_keeps_rows_with_null_predicate(table):
    df = table("x int", [1, 2, None])
    assert values(columns.filter_rows(df, col("x") != 1), "x") == [2]
    assert values(columns.filter_rows(df, col("x") != 1, keep_unknown=True), "x") == [
        2,
        None,
    ]


def test_missing_value_gives_null_sum_and_zero_flag(table):
    summed = columns.derive_sum(
        table("a int, b double", [(0, 0.0), (1, 2.0), (1, NAN)]), ["a", "b"], 1, "n"
    )
    flagged = columns.flag_when(summed, col("n") == 1, "alone")
    assert (values(flagged, "n"), values(flagged, "alone")) == ([1, 4, None], [1, 0, 0])


def test_casts_truncate_toward_zero(table):
    cast_df = columns.cast_columns(
        table("x double", [16.5, -1.9, NAN, None]), {"x": "int"}
    )
    assert values(cast_df, "x") == [16, -1, None, None]


def test_threshold_applies_to_the_rounded_score(table):
    flagged = columns.threshold_scores(
        table("p double", [0.26, 0.260000004, 0.26000001, NAN]), "p"
    )
    assert values(flagged, "flag") == [0, 0, 1, 0]
    rounded_ties = columns.threshold_scores(
        table("p double", [0.125, 0.375]), "p", digits=2
    )
    assert values(rounded_ties, "p") == [0.12, 0.38]


def test_extract_token_returns_first_match_or_empty_string(table):
    names = table("name string", ["Doe, Mlle. Ann B. Roe", "Doe Sam", None])
    assert values(columns.extract_token(names, "name", r" (\w+)\.", "t"), "t") == [
        "Mlle",
        "",
        None,
    ]


def test_unions_match_by_name_and_keep_duplicates(table):
    train = table("a int, b int, y int", [(1, 2, 1)] * 2)
    test = table("b int, a int", [(4, 3)])
    assert rows(unions.union_all([train, test])) == [(1, 2, 1), (1, 2, 1), (3, 4, None)]
    assert rows(unions.union_unlabeled(train, test, "y"))[0] == ("test", 3, 4, -1)
