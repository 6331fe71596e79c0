"""Tests for CSV reading and writing. All file contents, including the corrupt ones, are synthetic."""

import csv
import random

import pytest
from pyspark.errors import PySparkException

from tabflow.sources.csv import (
    csv_scan,
    csv_scan_encoded,
    csv_sink,
    ingest_romanized,
    read_export,
)
from tests.odd_tables import NAMES
from tests.support import NAN, rows

READINGS = {"年": "nian", "龄": "ling", "史": "shi", "时": "shi"}


@pytest.fixture
def file(tmp_path):
    def write_file(text: str, encoding: str = "utf-8", name: str = "input.csv") -> str:
        (tmp_path / name).write_bytes(text.encode(encoding))
        return str(tmp_path / name)

    return write_file


def test_schema_inference_ignores_null_tokens(spark, file):
    df = csv_scan(
        spark,
        file('id,x.y,name,none\n1, 2.5 ,"Doe, ""Al""\nB\\",\n\n2,NA,"null",n/a\n3\n'),
    )
    assert df.dtypes == [
        ("id", "bigint"),
        ("x.y", "double"),
        ("name", "string"),
        ("none", "string"),
    ]
    assert rows(df) == [
        (1, 2.5, 'Doe, "Al"\nB\\', None),
        (2, None, None, None),
        (3, None, None, None),
    ]


@pytest.mark.parametrize("multiline", [True, False])
def test_headers_map_to_schema_by_name(spark, file, multiline):
    path = file('"Target",Note,EID\r\n1.0,x,9007199254740993\r\n,y,2', "utf-8-sig")
    df = csv_scan(
        spark,
        path,
        "eid bigint, target int, age double",
        multiline=multiline,
        row_number="n",
    )
    assert rows(df) == [(1, 9007199254740993, 1, None), (2, 2, None, None)]


def test_row_order_is_preserved_across_file_splits(spark, file, settings):
    settings({"spark.sql.files.maxPartitionBytes": "1000"})
    path = file("id\n" + "".join(f"{-i}\n" for i in range(1, 2001)))
    df = csv_scan(spark, path, "id int", multiline=False, row_number="n")
    assert rows(df) == [(i, -i) for i in range(1, 2001)]


@pytest.mark.parametrize(
    ("record", "complaint"), [("1,2,3", "too many fields"), ("1.5,2", "is no int")]
)
def test_malformed_records_fail_the_job(spark, file, record, complaint):
    with pytest.raises(PySparkException, match=complaint):
        csv_scan(spark, file(f"a,b\n0,0\n{record}\n"), "a int").collect()


def test_gbk_files_are_unioned_by_romanized_column_name(spark, file):
    paths = [
        file("ID,年龄\n1,30\n", "gbk", "a.csv"),
        file("年龄,备注,ID\n31.5,复查,2\n", "gbk", "b.csv"),
    ]
    assert csv_scan_encoded(spark, paths[0], "gbk").columns == ["ID", "年龄"]
    combined_df = ingest_romanized(
        spark, paths, "gbk", READINGS, overrides={"备注": "note"}
    )
    assert combined_df.columns == ["id", "nianling", "note"]
    assert rows(combined_df) == [(1, 30.0, None), (2, 31.5, "复查")]


def test_single_gbk_file_is_split_into_multiple_partitions(spark, file, settings):
    settings({"spark.sql.files.maxPartitionBytes": "2000"})
    path = file("年龄,史\n" + "".join(f"{i},复查{i}\n" for i in range(1000)), "gbk")
    df = ingest_romanized(spark, [path], "gbk", READINGS)
    assert len(set(rows(df.selectExpr("spark_partition_id()")))) > 4
    assert rows(df) == [(i, f"复查{i}") for i in range(1000)]


@pytest.mark.parametrize("multiline", [True, False])
@pytest.mark.parametrize("encoding", ["utf-8", "gbk"])
def test_undecodable_bytes_raise_error_with_file_name(spark, file, encoding, multiline):
    path = file("id,note\n1,fine\n2,x\xff\xfey\n", "latin-1", "broken.csv")
    with pytest.raises(PySparkException, match=f"not {encoding} in .*broken.csv"):
        csv_scan(spark, path, "id int", encoding, multiline=multiline).collect()


def test_columns_resolve_by_name_when_order_differs_across_files(spark, file, tmp_path):
    contents = {
        "a.csv": "id,x\n1,a\n",
        "b [1].csv": "X,extra,ID\nb,0.5,2\n",
        "c.csv": "id,x\n3,c\n",
        "d.csv": "",
    }
    for name, text in contents.items():
        file(text, name=name)
    df = csv_scan(
        spark,
        str(tmp_path),
        "id int, x string",
        multiline=False,
        row_number="n",
        all_columns=True,
    )
    assert rows(df) == [(1, 1, "a", None), (2, 2, "b", 0.5), (3, 3, "c", None)]


def test_romanized_column_name_collisions_are_rejected(spark, file):
    with pytest.raises(ValueError, match="shi"):
        ingest_romanized(spark, [file("史,时\n1,2\n", "gbk")], "gbk", READINGS)


def test_special_characters_round_trip_through_spark_and_python_csv_readers(
    spark, table, tmp_path
):
    rng = random.Random(0)
    random_strings = [
        "".join(rng.choices('a ,"\\\n\r#é\t', k=rng.randint(1, 6))) for _ in range(3000)
    ]
    records = [
        (text, i, text) for i, text in enumerate(filter(None, NAMES + random_strings))
    ]
    df = table("first string, id int, last string", records)
    csv_sink(df, f"{tmp_path}/out", single_file=True)
    assert rows(read_export(spark, f"{tmp_path}/out", df.schema)) == sorted(records)
    (csv_path,) = tmp_path.glob("out/*.csv")
    with csv_path.open(newline="", encoding="utf-8") as csv_file:
        header, *parsed_rows = csv.reader(csv_file)
    assert header == df.columns
    assert sorted((first, int(i), last) for first, i, last in parsed_rows) == sorted(
        records
    )


def test_rerun_overwrites_export_and_preserves_null_rows(spark, table, tmp_path):
    csv_sink(spark.range(100).toDF("x"), f"{tmp_path}/out")
    csv_sink(table("x double", [1e-7, NAN, None]), f"{tmp_path}/out")
    assert rows(read_export(spark, f"{tmp_path}/out", "x double")) == [
        (None,),
        (None,),
        (1e-7,),
    ]
