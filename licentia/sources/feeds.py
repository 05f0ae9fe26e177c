"""Readers for the raw license feeds and the delivery manifest.

Feed columns are bound by header name and kept as delivered text; only
Washington's ``BirthYear`` is an integer and ``delivery_id`` a bigint. Nothing
is trimmed, re-cased or parsed on the way in, so leading zeros, '' and NULL
stay distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from licentia.sources import csv_files

FEEDS = ("california", "massachusetts", "washington", "misc")
MANIFEST = "feed_deliveries"

# Columns that keep a non-text type; every other feed column is read as text.
TYPED_COLUMNS = {"BirthYear": "int", "delivery_id": "bigint"}

# The columns each feed delivers, in delivered order.
FEED_COLUMNS = {
    "california": (
        "license_number", "license_number_part_b", "indiv_or_org", "license_type", "license_type_name",
        "license_type_code", "license_status", "status_effective_date", "original_issue_date",
        "original_isuue_date", "expiration_date", "first_name", "middle_name", "org_or_last_name",
        "suffix", "degree", "school", "year_graduated", "city", "state", "zip_code", "zip", "county",
        "country", "address_line_1", "address_line_2", "address_line1", "address_line2", "agency_name",
        "speciality_code", "relationship_name", "relationship_name_part_b", "delivery_id"),
    "massachusetts": (
        "license_number", "license_type", "status", "issue_date", "expiration_date", "licensee_name",
        "address", "drug_schedules", "revoked_date", "associated_records", "void_date", "certification",
        "retirement_date", "aprn_supervision", "surrendered_date", "compliance_actions", "fines",
        "delivery_id"),
    "washington": (
        "BirthYear", "LastName", "LastIssueDate", "ActionTaken", "FirstIssueDate", "ExpirationDate",
        "Status", "CredentialNumber", "CredentialType", "CEDueDate", "MiddleName", "FirstName",
        "delivery_id"),
    "misc": (
        "license_expiration_date", "compact_status", "license_state", "type", "license_status",
        "advanced_practice_license_recognition_information", "license_original_issue_date", "active",
        "license", "name_on_license", "delivery_id"),
}

MANIFEST_SCHEMA = T.StructType([
    T.StructField("delivery_id", T.LongType()), T.StructField("feed", T.StringType()),
    T.StructField("file_name", T.StringType()), T.StructField("extract_date", T.DateType()),
    T.StructField("received_at", T.TimestampNTZType()), T.StructField("declared_rows", T.LongType()),
])


_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "bigint": T.LongType()}


def feed_schema(feed: str) -> T.StructType:
    """The schema a feed is read with: text, except the typed columns."""
    return T.StructType([T.StructField(c, _TYPES[TYPED_COLUMNS.get(c, "string")]) for c in FEED_COLUMNS[feed]])


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, source_dir: str, feed: str) -> DataFrame:
    """One raw feed from a folder of Parquet tables.

    Parquet binds the declared columns by name, so the delivered column order
    does not matter, and declaring the schema spares reading file footers
    on the driver.
    """
    return spark.read.schema(feed_schema(feed)).parquet(table_path(source_dir, feed))


def read_feeds(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {feed: read_feed(spark, source_dir, feed) for feed in FEEDS}


def read_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The delivery manifest: one row per delivered file."""
    return spark.read.schema(MANIFEST_SCHEMA).parquet(table_path(source_dir, MANIFEST))


def read_feed_csv(spark: SparkSession, path: str, typed: dict[str, str] | None = None, multi_line: bool = True) -> DataFrame:
    """A delivered CSV file (or folder of them) with a header row.

    Quoted commas, doubled quotes inside quotes, multi-line values, leading
    zeros and outer spaces are read as the sender wrote them; an unquoted
    empty field is NULL and a quoted one is ''. Every column stays text
    except those named in ``typed``; columns are bound by each file's own header.
    """
    df = csv_files.read_csv_files(spark, path, multi_line=multi_line).drop(csv_files.FILE_COLUMN)
    types = dict(TYPED_COLUMNS if typed is None else typed)
    return df.select(*[F.col(f"`{c}`").cast(types.get(c, "string")).alias(c) for c in df.columns])


def write_feed_csv(df: DataFrame, path: str) -> None:
    """Write a feed as CSV files that ``read_feed_csv`` reads back unchanged."""
    df.write.options(**csv_files.OPTIONS).mode("errorifexists").csv(path)


# -- feeds as delivered CSV files -------------------------------------------------
# Names the delivery in a file's path.
DELIVERY_IN_PATH = r"delivery_id=(\d+)"


def _delivery(path: str, pattern: str) -> F.Column:
    return F.regexp_extract(path, pattern, 1).try_cast("bigint")


def read_delivered_feed(spark: SparkSession, folder: str, feed: str, delivery_in_path: str = DELIVERY_IN_PATH) -> DataFrame:
    """One feed from the CSV files of its deliveries, in the columns and types of ``read_feed``.

    Files name their delivery in the path and may order columns differently,
    lack some (NULL) or add others (left out; see ``delivered_columns``). Empty fields are NULL, quoted or not.
    """
    columns = [c for c in FEED_COLUMNS[feed] if c != "delivery_id"]
    records = csv_files.read_csv_files(spark, f"{folder.rstrip('/')}/{feed}", columns)
    values = [F.when(F.col(c) != "", F.col(c)).try_cast(TYPED_COLUMNS.get(c, "string")).alias(c) for c in columns]
    return records.select(*values, _delivery(csv_files.FILE_COLUMN, delivery_in_path).alias("delivery_id"))


def delivered_columns(spark: SparkSession, folder: str, delivery_in_path: str = DELIVERY_IN_PATH) -> DataFrame:
    """(feed, delivery_id, path, added, missing): how each delivered file's columns differ from its feed's."""
    reports = []
    for feed in FEEDS:
        known = F.array(*[F.lit(c) for c in FEED_COLUMNS[feed] if c != "delivery_id"])
        reports.append(csv_files.file_headers(spark, f"{folder.rstrip('/')}/{feed}").select(
            F.lit(feed).alias("feed"), _delivery("path", delivery_in_path).alias("delivery_id"), "path",
            F.array_except("header", known).alias("added"), F.array_except(known, "header").alias("missing")))
    return reduce(DataFrame.unionByName, reports)
