"""Read run logs as a table of install_id, rotation, line_no and log_line.

A log directory has one subdirectory per installation, named after its numeric ID. Each contains the
active file ``sync.log`` (rotation 0) and the rotated files ``sync.log.1``, ``sync.log.2`` and so on.
A directory without such subdirectories is treated as a single installation with ID 0.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    when,
)

from ledgerlift.filesystem import FileSystem
from ledgerlift.operators.ordered import OrderedGroups
from ledgerlift.schemas import SCHEMAS
from ledgerlift.session import empty_table
from ledgerlift.sources.tables import Source

LOG_FILE = "sync.log"
DEFAULT_INSTALL_ID = 0


def read_log(
    spark: SparkSession, source_dir: str | None, log_dir: str | None = None
) -> DataFrame:
    """Read the log files in ``log_dir`` if given, otherwise the source's run_log table."""
    if log_dir is not None:
        return read_log_files(spark, str(log_dir))
    return Source(spark, source_dir).table("run_log")


def list_installations(spark: SparkSession, log_dir: str) -> list[int]:
    """Return the installation IDs in a log directory, including those with no log entries."""
    return [int(name) for name in _list_installation_dirs(spark, log_dir)] or [
        DEFAULT_INSTALL_ID
    ]


def read_log_files(
    spark: SparkSession, log_dir: str, file_name: str = LOG_FILE
) -> DataFrame:
    """Read rotated UTF-8 log files, numbering each file's lines from 1.

    Files are read in splits like any text input, so no file has to fit in a single task. Lines are
    read in order within a split, and splits are ordered by byte offset. A missing directory yields
    an empty DataFrame.
    """
    if not FileSystem(spark, log_dir).exists(log_dir):
        return empty_table(spark, SCHEMAS["run_log"])
    install_id = lit(DEFAULT_INSTALL_ID)
    if has_install_dirs := bool(_list_installation_dirs(spark, log_dir)):
        install_id = regexp_extract("_metadata.file_path", r"/([0-9]+)/[^/]+\z", 1)
    file_name_col = col("_metadata.file_name")
    rotation_suffix = regexp_extract(
        file_name_col, rf"\A{re.escape(file_name)}\.([1-9][0-9]*)\z", 1
    )

    raw_df = spark.read.text(
        log_dir, pathGlobFilter=f"{file_name}*", recursiveFileLookup=has_install_dirs
    )
    lines_df = raw_df.select(
        install_id.try_cast("bigint").alias("install_id"),
        when(file_name_col == file_name, 0)
        .otherwise(rotation_suffix.try_cast("int"))
        .alias("rotation"),
        col("_metadata.file_block_start").alias("split_start"),
        monotonically_increasing_id().alias("arrival"),
        col("value").alias("log_line"),
    ).dropna(subset=["install_id", "rotation"])
    lines_by_file = OrderedGroups.by_position(
        lines_df,
        ["install_id", "rotation"],
        ["split_start", "arrival"],
        col("split_start"),
    )
    numbered_df = lines_by_file.running_totals({"line_no": lit(1)})
    return numbered_df.select("install_id", "rotation", "line_no", "log_line")


def _list_installation_dirs(spark: SparkSession, log_dir: str) -> list[str]:
    names = FileSystem(spark, log_dir).names(log_dir)
    return [name for name in names if re.fullmatch("[0-9]{1,18}", name)]
