import pytest

from gridspark.session import output_dir, shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, d):
        self.d = d

    def getCheckpointDir(self):
        return self.d


class _Session:
    """A stand-in exposing only the settings the folder lookup reads."""

    def __init__(self, conf, ctx_dir=None):
        self.conf = _Conf(conf)
        self.sparkContext = _Context(ctx_dir)


def test_shared_dir_prefers_checkpoint_setting():
    assert shared_dir(_Session({"spark.checkpoint.dir": "/shared/ckpt"}, "/other")) == "/shared/ckpt"
    assert shared_dir(_Session({}, "/ctx/ckpt")) == "/ctx/ckpt"


def test_shared_dir_falls_back_to_warehouse():
    got = shared_dir(_Session({"spark.sql.warehouse.dir": "/shared/warehouse/"}))
    assert got == "/shared/warehouse/_gridspark_checkpoints"


def test_shared_dir_requires_a_location():
    with pytest.raises(RuntimeError):
        shared_dir(_Session({}))


def test_output_dir_is_under_shared_dir():
    s = _Session({"spark.checkpoint.dir": "/shared"})
    assert output_dir(s, "curated", run_id="x") == "/shared/gridspark/curated/x"
    assert output_dir(s, "a") != output_dir(s, "a")
