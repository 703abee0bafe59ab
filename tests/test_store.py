from pathlib import Path
from unittest import mock

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from skysweep import workspace
from skysweep.filesystem import FileSystem
from skysweep.sinks.tables import write_table
from tests.support.compare import assert_same_rows


def test_overwriting_table_backs_up_previous_version(spark, out_dir):
    write_table(spark.range(2), out_dir, "numbers/batch=0")
    assert_same_rows(write_table(spark.range(5, 6), out_dir, "numbers/batch=0"), [(5,)])
    [backup_path] = Path(out_dir, "_replaced").iterdir()
    assert_same_rows(spark.read.parquet(str(backup_path)), [(0,), (1,)])


def test_materialize_writes_to_checkpoint_dir(spark):
    [file_path] = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_cluster_requires_checkpoint_dir():
    mock_spark = mock.Mock(**{"conf.get.return_value": None})
    mock_spark.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(mock_spark)
