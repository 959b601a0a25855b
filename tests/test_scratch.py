import subprocess
import sys
import time
from pathlib import Path

import pytest

from ledgerlift.scratch import ScratchSpace

KILL_DURING_STAGING_SCRIPT = """
import os, signal, sys
from pyspark.sql import SparkSession
from ledgerlift.sinks.warehouse import Warehouse

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
with Warehouse(spark, sys.argv[1]).staging() as staging:
    open(staging.new_path(), "w").close()
    os.kill(os.getpid(), signal.SIGKILL)
"""


def input_files_exist(df):
    return all(Path(file.removeprefix("file://")).exists() for file in df.inputFiles())


def test_scratch_tables_are_deleted_on_overwrite_and_on_job_failure(spark):
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark) as scratch:
        first_df = scratch.store("state", spark.range(3))
        second_df = scratch.store("state", first_df.where("id > 0"))
        assert (input_files_exist(first_df), second_df.count()) == (False, 2)
        raise ZeroDivisionError
    assert not input_files_exist(second_df)


def test_staging_is_cleaned_up_after_process_is_killed(tmp_path):
    command = [sys.executable, "-c", KILL_DURING_STAGING_SCRIPT, str(tmp_path)]
    result = subprocess.run(
        command, cwd=Path(__file__).parents[1], capture_output=True, timeout=300
    )
    deadline = time.monotonic() + 30
    while any(tmp_path.iterdir()) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert result.returncode < 0 and not any(tmp_path.iterdir())
