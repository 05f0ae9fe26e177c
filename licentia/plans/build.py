"""The registry build, from raw feeds to published marts and their data tests.

Steps run in order and each is recorded in the warehouse's step log once its
outputs are published. A build restarted with the same ``run_id`` skips the
steps already recorded and reads their outputs back, so an interrupted build
finishes with the same tables as an uninterrupted one. Each table is
published atomically (see ``licentia.sources.warehouse``), so a build stopped
during a write leaves the previous version in place and redoes that step.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from licentia.plans import quality
from licentia.plans.registry import (
    all_licenses,
    all_practitioners,
    licenses_mart,
    practitioner_rollup,
    practitioners_mart,
    stage_all,
)
from licentia.sources.feeds import FEEDS, MANIFEST, read_delivered_feed, read_feeds, read_manifest
from licentia.sources.warehouse import Warehouse, publish_view

BUILD_STEPS = ("load_raw", "all_licenses", "practitioner_rollup", "licenses", "practitioners",
               "data_tests")

RAW_NAMESPACE = "raw"
PUBLISHED = {
    "all_licenses": "work.all_licenses",
    "all_practitioners": "work.practitioner_rollup",
    "licenses": "marts.licenses",
    "practitioners": "marts.practitioners",
}


def read_raw_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The feeds and the manifest from a folder of Parquet tables."""
    return read_feeds(spark, source_dir) | {MANIFEST: read_manifest(spark, source_dir)}


def read_delivered_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    """The feeds from a folder that holds one folder of delivered CSV files for each."""
    return {feed: read_delivered_feed(spark, source_dir, feed) for feed in FEEDS}


def land_raw_tables(spark: SparkSession, source_dir: str, warehouse: Warehouse, run_id: str | None = None,
                    read: Callable[[SparkSession, str], dict[str, DataFrame]] = read_raw_tables) -> dict[str, str]:
    """Land each table that ``read`` finds as a raw table, as delivered; return their paths.

    The writes are independent, so they run as concurrent Spark jobs;
    a small table then does not leave the cluster idle while it is written.
    """
    tables = {f"{RAW_NAMESPACE}.{name}": df for name, df in read(spark, source_dir).items()}
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {name: pool.submit(warehouse.write_version, df, name, run_id=run_id)
                   for name, df in tables.items()}
        return {name: f.result() for name, f in futures.items()}


def load_raw(spark: SparkSession, source_dir: str, warehouse: Warehouse,
             run_id: str | None = None) -> dict[str, DataFrame]:
    """Land the raw tables and return them read back from the warehouse, by table name."""
    paths = land_raw_tables(spark, source_dir, warehouse, run_id)
    return {name.split(".", 1)[1]: spark.read.parquet(path) for name, path in paths.items()}


def build_registry(spark: SparkSession, source_dir: str, warehouse: Warehouse,
                   run_id: str | None = None, steps=BUILD_STEPS, read=read_raw_tables) -> DataFrame:
    """Run (or resume) the build and report each published relation's row count.

    ``read`` says how the feeds are delivered: as Parquet tables or, with ``read_delivered_tables``, as CSV files.
    ``steps`` limits the run to a prefix of the build, which is how a stopped
    build is represented; running again with the same ``run_id`` finishes it.
    The commit log is read once, at the start.
    """
    run_id = run_id or uuid.uuid4().hex
    done, paths = warehouse.run_entries(run_id)
    wanted = set(steps)

    def table(name):
        return spark.read.parquet(paths[name])

    def publish(df, name, count=False):
        paths[name] = warehouse.write_version(df, name, run_id=run_id, count=count)

    def step(name, make):
        if name in done:
            return
        if name not in wanted:
            raise _Stopped(name)
        warehouse.begin_step()
        try:
            make()
        except BaseException:
            warehouse.abandon_step()
            raise
        warehouse.record_step(run_id, name)

    def land():
        paths.update(land_raw_tables(spark, source_dir, warehouse, run_id, read))

    try:
        step("load_raw", land)
        staged = stage_all({f: table(f"{RAW_NAMESPACE}.{f}") for f in FEEDS})
        for feed, df in staged.items():
            publish_view(df, f"stg_{feed}")

        step("all_licenses", lambda: publish(all_licenses(staged), PUBLISHED["all_licenses"], True))
        records = publish_view(table(PUBLISHED["all_licenses"]), "all_licenses")

        step("practitioner_rollup", lambda: publish(practitioner_rollup(records),
                                                    PUBLISHED["all_practitioners"], True))
        rollup = table(PUBLISHED["all_practitioners"])
        people = publish_view(all_practitioners(rollup), "all_practitioners")

        step("licenses", lambda: publish(licenses_mart(records), PUBLISHED["licenses"], True))
        step("practitioners", lambda: publish(practitioners_mart(rollup), PUBLISHED["practitioners"], True))
        licenses = publish_view(table(PUBLISHED["licenses"]), "licenses")
        practitioners = publish_view(table(PUBLISHED["practitioners"]), "practitioners")

        step("data_tests", lambda: publish(
            quality.data_quality_report(quality.run_data_tests(licenses, practitioners, records, people)),
            "quality.data_quality_report"))
    except _Stopped:
        pass
    return build_report(spark, warehouse, run_id)


class _Stopped(Exception):
    """Raised internally when a partial build reaches a step it was not asked to run."""


def unfinished_run(warehouse: Warehouse) -> str | None:
    """The build to resume: the last to land its raw tables, unless it is complete.

    None if another run has published marts since then: finishing the build
    would put older data in their place.
    """
    log = warehouse.log()
    landed = (log.where((F.col("kind") == "step") & (F.col("name") == BUILD_STEPS[0]))
              .orderBy(F.col("version").desc()).limit(1).collect())
    if not landed:
        return None
    own = F.col("run_id").eqNullSafe(landed[0].run_id)
    complete = own & (F.col("kind") == "step") & (F.col("name") == BUILD_STEPS[-1])
    marts = F.col("name").isin(PUBLISHED["licenses"], PUBLISHED["practitioners"])
    overtaken = ~own & (F.col("kind") == "table") & marts
    later = log.where((F.col("version") > landed[0].version) & (complete | overtaken))
    return landed[0].run_id if later.isEmpty() else None


def build_report(spark: SparkSession, warehouse: Warehouse, run_id: str) -> DataFrame:
    """Row counts of the relations a run has published so far."""
    log = warehouse.log().where((F.col("kind") == "table") & (F.col("run_id") == run_id))
    names = spark.createDataFrame(list(PUBLISHED.items()), "table_name string, name string")
    latest = log.groupBy("name").agg(F.max_by("row_count", "version").alias("row_count"))
    return names.join(latest, "name").select("table_name", F.col("row_count").cast("bigint"))


def export_by_state(licenses: DataFrame, warehouse: Warehouse, name: str = "exports.licenses_by_state"
                    ) -> DataFrame:
    """Write the license mart as one folder per license state and report rows per folder.

    The export is published as a new version and becomes visible whole.
    Folders are named ``state=<code>``; the files keep ``license_state``
    itself, so that reading them back cannot change it. NULL states go to the
    default folder, and empty ones to ``state=(blank)``. Rows are first hash-partitioned
    by state and a deterministic bucket of the id, so each state is written
    by at most ``buckets`` tasks (bounded file counts) while a state holding
    a large share of the licenses still spreads over many tasks.
    """
    buckets = int(licenses.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    spread = F.pmod(F.xxhash64("id"), F.lit(buckets))
    folder = F.when(F.col("license_state") == "", "(blank)").otherwise(F.col("license_state"))
    laid_out = licenses.repartition(buckets, "license_state", spread).withColumn("state", folder)
    exported = warehouse.publish(laid_out, name, partition_by=["state"])
    return exported.groupBy("license_state").agg(F.count(F.lit(1)).alias("row_count"))
