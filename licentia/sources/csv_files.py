"""CSV files whose headers differ: columns are bound by name, whatever their order in each file.

Spark applies one column order to all files of a read. Here every file's header
is read first, by the executors, and files with equal headers are then read together.
"""

from __future__ import annotations

import csv
import io
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Both empty forms are read as NULL by default and spaces are trimmed on write. To tell an unquoted
# empty field from a quoted one, NULL is set to a character that never occurs in delivered text.
NULL_MARKER = "\u0000"
OPTIONS = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

FILE_COLUMN = "source_file"


def open_file(path: str, compression: str | None = None) -> io.BufferedReader:
    """Open a file that Spark listed, on local or remote storage, inside a task; "detect" expands it by its ending."""
    files, name = fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))
    return io.BufferedReader(files.open_input_stream(name, compression=compression), 1 << 16)


def file_headers(spark: SparkSession, path: str) -> DataFrame:
    """(path, header): the column names of every file under a folder, or of one file. Empty files have none.

    Files may be compressed, as their ending (.gz, .bz2) tells.
    """
    def first_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            headers = []
            for name in batch.column(0).to_pylist():
                with io.TextIOWrapper(open_file(name, "detect"), "utf-8-sig", newline="") as text:
                    headers.append(next(csv.reader(text), []))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(headers, pa.list_(pa.string()))], ["path", "header"])

    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select("path")
    return files.mapInArrow(first_records, "path string, header array<string>")


def read_csv_files(spark: SparkSession, path: str, columns: list[str] | None = None, multi_line: bool = True) -> DataFrame:
    """All records of the CSV files under ``path`` as text, plus the file each came from.

    ``columns`` names what to return, by default every name that occurs; a column that a
    file lacks is NULL for its records, and one that repeats within a file counts once. An
    unquoted empty field is NULL and a quoted one is ''. Fields may hold line breaks; without them,
    ``multi_line=False`` lets Spark split large files among tasks. Only file names and headers pass through the driver.
    """
    layouts = file_headers(spark, path).where(F.size("header") > 0).groupBy("header").agg(
        F.sort_array(F.collect_list("path")).alias("paths")).orderBy("header").collect()
    parts = []
    for header, paths in layouts:
        schema = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(len(header))])
        places = {}
        for i, name in enumerate(header):
            places.setdefault(name if columns else name.lower(), (i, name))
        records = (spark.read.options(**OPTIONS, nullValue=NULL_MARKER, encoding="UTF-8", multiLine=multi_line)
                   .schema(schema).csv(paths))
        if columns:
            picked = [(F.col(f"c{places[c][0]}") if c in places else F.lit(None).cast("string")).alias(c) for c in columns]
        else:
            picked = [F.col(f"c{i}").alias(name) for i, name in places.values()]
        parts.append(records.select(*picked, F.col("_metadata.file_path").alias(FILE_COLUMN)))
    if not parts:
        return spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in [*(columns or []), FILE_COLUMN]]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
