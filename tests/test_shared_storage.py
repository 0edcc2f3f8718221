"""Where intermediate data goes when no shared folder is configured."""

from unittest.mock import MagicMock

import pytest

from subscriber_analytics.sources.shared import shared_work_dir


def session(master: str, checkpoint_dir: str | None = None) -> MagicMock:
    settings = {"spark.checkpoint.dir": checkpoint_dir, "spark.sql.warehouse.dir": "/warehouse/"}
    spark = MagicMock()
    spark.conf.get.side_effect = lambda name, default=None: settings[name] or default
    spark.sparkContext.master = master
    spark.sparkContext._jsc.sc().getCheckpointDir().isDefined.return_value = False
    return spark


def test_a_cluster_needs_a_shared_folder():
    assert shared_work_dir(session("spark://host:7077", "/shared/")) == "/shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_work_dir(session("spark://host:7077"))


def test_a_local_session_uses_the_warehouse():
    assert shared_work_dir(session("local[4]")) == "/warehouse/_checkpoints"
