"""Read job input tables from Parquet or CSV files."""

import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tabflow.operators.columns import select_columns
from tabflow.runtime.storage import exists, materialize
from tabflow.sources.csv import csv_scan
from tabflow.sources.tables import read_table, table_path


@dataclass(frozen=True)
class Feed:
    """An input feed's schema (ID column first) and CSV read options.

    ``ordered`` feeds preserve file order in ``row_no``. Only ``multiline`` feeds may contain line breaks
    inside fields. ``romanized`` feeds have Chinese headers, which are transliterated to pinyin.
    """

    name: str
    columns: dict[str, str]
    encoding: str = "utf-8"
    ordered: bool = False
    multiline: bool = False
    romanized: bool = False

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.columns.items()
        )

    def read(
        self, spark: SparkSession, folder: str, all_columns: bool = False
    ) -> DataFrame:
        """Read ``<name>.parquet`` from the folder, falling back to the file or folder ``<name>.csv``.

        If ``all_columns`` is set, undeclared columns are included after the declared ones.
        """
        if exists(spark, table_path(folder, self.name)):
            df = read_table(spark, folder, self.name)
            declared_cols = [*["row_no"] * self.ordered, *self.columns]
            return select_columns(
                df,
                declared_cols
                + (df.drop(*declared_cols).columns if all_columns else []),
            )
        path = f"{folder.rstrip('/')}/{self.name}.csv"
        if not exists(spark, path):
            raise FileNotFoundError(
                f"{folder} has neither {self.name}.parquet nor {self.name}.csv"
            )
        parsed = csv_scan(
            spark,
            path,
            self.schema,
            self.encoding,
            readings=pinyin_readings(spark, folder) if self.romanized else None,
            multiline=self.multiline,
            row_number="row_no" if self.ordered else None,
            all_columns=all_columns,
        )
        return materialize(parsed)


def pinyin_readings(spark: SparkSession, folder: str) -> dict[str, str]:
    """Collect the Chinese character-to-pinyin mapping. Its size is bounded by the number of Unicode code points."""
    df = Feed("pinyin_readings", {"hanzi": "string", "syllable": "string"}).read(
        spark, folder
    )
    entries = df.limit(sys.maxunicode + 1).collect()
    if len(entries) > sys.maxunicode:
        raise ValueError("pinyin_readings has more rows than there are characters")
    return dict(entries)
