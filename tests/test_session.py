"""The shared work folder comes from the session's checkpoint setting."""

import pytest

from ledgerlint import session


def test_work_dirs_are_fresh_and_under_the_checkpoint_folder(spark):
    base = session.checkpoint_dir(spark)
    a = session.new_work_dir(spark, "job")
    b = session.new_work_dir(spark, "job")
    assert a != b and a.startswith(base) and b.startswith(base)


class _FakeContext:
    master = "yarn"

    def getCheckpointDir(self):
        return None

    def getConf(self):
        return {}


class _FakeSession:
    sparkContext = _FakeContext()


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.checkpoint_dir(_FakeSession())
