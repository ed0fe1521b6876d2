"""Tests for the checkpoint and work folders that store intermediate results."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from offerscope.workspace import (
    CHECKPOINT_SETTING,
    materialize,
    new_work_folder,
    get_shared_folder,
)


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING)
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 3

    first_dir, second_dir = (new_work_folder(spark, "job") for _ in range(2))
    assert first_dir != second_dir
    assert Path(first_dir).parent == Path(checkpoint_dir)


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark = Mock()
    spark.conf.get.return_value = None
    spark.sparkContext.getCheckpointDir.return_value = None
    spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(spark)
