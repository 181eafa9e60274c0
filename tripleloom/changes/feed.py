"""The change feed: triples added and removed after a release, delivered at least once."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, percentile_approx, unix_micros, when

from tripleloom.functions.ntriples import TRIPLE_FIELDS
from tripleloom.operators.triples import with_triple_fields
from tripleloom.session import run_concurrently
from tripleloom.sources.files import Files
from tripleloom.sources.scratch import stage
from tripleloom.vocabulary import DUMPS

FEED_SCHEMA = (
    "change_id BIGINT, changed_at TIMESTAMP, published_at TIMESTAMP, "
    "dump STRING, op STRING, value STRING"
)
ADD = "add"
REMOVE = "remove"
VALID = "valid"
TRIPLE_KEY = ("dump", *TRIPLE_FIELDS)
CHANGE_COLUMNS = ("change_id", "changed_at", "published_at", "late", "op", *TRIPLE_KEY)
HOUR_MICROS = 3600 * 1_000_000


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_dir}/change_feed.parquet")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed microseconds. Unlike calendar arithmetic, this ignores the session time zone."""
    return unix_micros(end) - unix_micros(start)


def with_status(feed: DataFrame) -> DataFrame:
    """Parse each record, add its validation `status` and flag it if published over an hour `late`."""

    def is_invalid(column: str, *allowed: str) -> Column:
        return col(column).isNull() | ~col(column).isin(*allowed)

    status = (
        when(col("changed_at").isNull(), "no_time")
        .when(is_invalid("dump", *DUMPS), "bad_dump")
        .when(is_invalid("op", ADD, REMOVE), "bad_op")
        .when(col("subject").isNull(), "bad_line")
        .otherwise(VALID)
    )
    is_late = micros_between("changed_at", "published_at") > HOUR_MICROS
    return with_triple_fields(feed).withColumns({"status": status, "late": is_late})


def filter_valid_deliveries(feed: DataFrame) -> DataFrame:
    """Select `CHANGE_COLUMNS` from valid batch or streaming records, without deduplicating."""
    return with_status(feed).filter(col("status") == VALID).select(*CHANGE_COLUMNS)


def valid_changes(feed: DataFrame) -> DataFrame:
    """Return deduplicated valid changes. Redeliveries of a change are identical in all columns."""
    return filter_valid_deliveries(feed.distinct())


def validate_feed(feed: DataFrame, output_dir: str) -> DataFrame:
    """Write `changes` and `quarantine` under `output_dir`, and return each change's status."""
    changes_path = f"{output_dir}/changes"
    quarantine_path = f"{output_dir}/quarantine"
    Files(feed.sparkSession).require_absent([changes_path, quarantine_path])
    checked = stage(
        with_status(feed.groupBy(feed.columns).agg(count("*").alias("deliveries")))
    )
    is_valid = col("status") == VALID
    rejected = checked.filter(~is_valid).select(*feed.columns, "status", "deliveries")
    run_concurrently(
        feed.sparkSession,
        partial(
            checked.filter(is_valid).select(*CHANGE_COLUMNS).write.parquet, changes_path
        ),
        partial(rejected.write.parquet, quarantine_path),
    )
    return checked.select("change_id", "status", "deliveries", "late")


def assign_batch_number(feed: DataFrame, num_batches: int) -> Column:
    """Assign each row to one of `num_batches` consecutive `published_at` ranges of similar size."""
    published_micros = unix_micros("published_at")
    if num_batches < 2:
        return lit(0)
    quantiles = [i / num_batches for i in range(1, num_batches)]
    bounds = (
        feed.agg(percentile_approx(published_micros, quantiles, 100)).first()[0] or []
    )
    return sum(((published_micros > bound).cast("int") for bound in bounds), lit(0))
