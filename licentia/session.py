"""Session settings suited to the registry jobs."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

# Settings the jobs rely on or benefit from. Adaptive execution coalesces
# small shuffle partitions and splits skewed ones (a pending-application
# license number can hold a large share of one feed).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.legacy.timeParserPolicy": "CORRECTED",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Skip capturing the Python call site of every Column call; building a
    # job's plan makes thousands of them.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "licentia",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``.

    With a local master, Python workers find this package wherever the
    program was started; a cluster gets it by ``--py-files`` or an installation.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
        if master.startswith("local"):
            builder = builder.config("spark.executorEnv.PYTHONPATH", str(Path(__file__).resolve().parents[1]))
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()
