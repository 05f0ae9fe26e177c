"""Small raw feed tables for tests."""

from pyspark.sql import types as T

from licentia.plans.profiles import RAW_COLUMNS


def feed_schema(feed: str) -> T.StructType:
    types = {"BirthYear": T.IntegerType(), "delivery_id": T.LongType()}
    return T.StructType([T.StructField(c, types.get(c, T.StringType())) for c, _ in RAW_COLUMNS[feed]])


def make_feed(spark, feed: str, rows: list[dict]):
    """A raw feed table from partial rows; unnamed columns are NULL, delivery_id defaults to 1."""
    schema = feed_schema(feed)
    full = [tuple({"delivery_id": 1, **r}.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(full, schema)


def empty_feeds(spark):
    return {f: make_feed(spark, f, []) for f in RAW_COLUMNS}
