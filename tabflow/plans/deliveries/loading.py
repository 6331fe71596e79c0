"""Ingest each subject's CSV deliveries from a ``csv_files`` table or a folder of files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tabflow.operators.ordering import with_row_index
from tabflow.operators.unions import union_all
from tabflow.plans.firms import tables as firms
from tabflow.plans.inputs import Feed, pinyin_readings
from tabflow.plans.passengers import tables as passengers
from tabflow.plans.reports import write_report
from tabflow.plans.screenings import tables as screenings
from tabflow.runtime.session import repartition_if_needed
from tabflow.runtime.storage import exists
from tabflow.sources.deliveries import (
    Ingested,
    audit,
    infer_schemas,
    ingest,
    read_delivery_folder,
)
from tabflow.sources.tables import read_table, table_path, write_table

FEEDS_BY_SUBJECT = {
    "firms": [firms.TRAIN, firms.EVAL, firms.REGISTER],
    "passengers": [passengers.TRAIN, passengers.TEST],
    "screenings": [screenings.TRAIN, screenings.TEST],
}
LINEAGE_COLUMNS = ["file_id", "record_no"]


def read_deliveries(
    spark: SparkSession, folder: str, feeds: list[Feed] | None = None
) -> DataFrame:
    """Read the folder's ``csv_files`` table, falling back to files matching ``<feed>*.csv``."""
    if exists(spark, table_path(folder, "csv_files")):
        files = read_table(spark, folder, "csv_files")
    else:
        encodings = {
            feed.name: feed.encoding
            for subject_feeds in FEEDS_BY_SUBJECT.values()
            for feed in subject_feeds
        }
        files = read_delivery_folder(spark, folder, encodings)
    return repartition_if_needed(
        files
        if feeds is None
        else files.filter(col("feed").isin([f.name for f in feeds]))
    )


def ingest_subject(spark: SparkSession, folder: str, subject: str) -> Ingested:
    """Parse a subject's files using the merged schema of all its feeds."""
    feeds = FEEDS_BY_SUBJECT[subject]
    merged_feed = Feed(
        subject,
        {name: data_type for feed in feeds for name, data_type in feed.columns.items()},
    )
    readings = (
        pinyin_readings(spark, folder)
        if any(feed.romanized for feed in feeds)
        else None
    )
    id_column = next(iter(merged_feed.columns))
    return ingest(
        read_deliveries(spark, folder, feeds), merged_feed.schema, id_column, readings
    )


def run_ingest(spark: SparkSession, folder: str, output: str, subject: str) -> dict:
    """Load a subject's deliveries into one typed table per feed, and quarantine rejected data.

    The subject's downstream jobs can use ``output`` as their input. For screenings, a table combining both
    feeds is also written. ``<subject>_quarantine.parquet`` stores the reason for every rejected record and
    file, and the report includes counts by reason.
    """
    ingested = ingest_subject(spark, folder, subject).stored()
    for feed in FEEDS_BY_SUBJECT[subject]:
        records = ingested.accepted.filter(col("feed") == feed.name)
        records = records.select("file_name", *LINEAGE_COLUMNS, *feed.columns)
        if feed.ordered:
            records = with_row_index(records, ["file_name", *LINEAGE_COLUMNS], "row_no")
        write_table(records, output, feed.name)
    if subject == "screenings":
        write_table(_with_unified_label(ingested.accepted), output, subject)
    write_table(ingested.rejected, output, f"{subject}_quarantine")
    counts = dict(ingested.outcomes.groupBy("reason").count().collect())
    return write_report(
        spark, output, {"accepted": counts.pop(None, 0), "rejected": counts}
    )


def audit_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Report each delivered file's readability, shape and ragged records."""
    return audit(read_deliveries(spark, folder))


def infer_csv_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Report the ASCII name, inferred type and missing values of each column in each delivered file."""
    return infer_schemas(read_deliveries(spark, folder), pinyin_readings(spark, folder))


def ingest_firm_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted records from all firm training, evaluation and register files."""
    return _select_lineage_first(ingest_subject(spark, folder, "firms").accepted)


def ingest_passenger_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted records from all passenger files. Passenger names may span multiple lines."""
    return _select_lineage_first(ingest_subject(spark, folder, "passengers").accepted)


def ingest_screening_gbk(spark: SparkSession, folder: str) -> DataFrame:
    """Return the accepted screening records with ASCII column names. Test records get label -1."""
    return _with_unified_label(ingest_subject(spark, folder, "screenings").accepted)


def csv_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Return the rejected records and files for all subjects, with their rejection reasons."""
    rejected = union_all(
        ingest_subject(spark, folder, subject).rejected for subject in FEEDS_BY_SUBJECT
    )
    return rejected.select(*LINEAGE_COLUMNS, "feed", "reason", "record")


def _select_lineage_first(records: DataFrame) -> DataFrame:
    return records.select(
        *LINEAGE_COLUMNS, *records.drop("file_name", *LINEAGE_COLUMNS).columns
    )


def _with_unified_label(records: DataFrame) -> DataFrame:
    label = when(col("feed") == screenings.TEST.name, screenings.UNLABELED).otherwise(
        col("label")
    )
    return records.withColumn("label", label).drop("feed", "file_name")
