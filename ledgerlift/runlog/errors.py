"""Error frequency and affected installations by message pattern."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, regexp_replace

from ledgerlift.functions.log_markers import ERROR, parse_log_timestamp
from ledgerlift.sources.log_files import read_log

_TENANT_TAG_PATTERN = r"\A\[[^\[\]]+\] "


def error_digest(log: DataFrame) -> DataFrame:
    """Group errors by normalized message, stripping the tenant tag and replacing numbers with '#'."""
    untagged_message = regexp_replace(ERROR.field("text"), _TENANT_TAG_PATTERN, "")
    errors = log.where(ERROR.found()).select(
        regexp_replace(untagged_message, "[0-9]+", "#").alias("pattern"),
        "install_id",
        parse_log_timestamp().alias("time"),
    )
    return errors.groupBy("pattern").agg(
        count("*").alias("error_count"),
        count_distinct("install_id").alias("installations"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )


def log_error_digest(
    spark: SparkSession, source_dir: str | None, *, log_dir: str | None = None
) -> DataFrame:
    """Summarize errors across all installations by message pattern."""
    return error_digest(read_log(spark, source_dir, log_dir))
