"""Work-folder settings."""

from orderstar.config import new_work_dir, plain_local_path, work_root


def test_plain_local_path():
    assert plain_local_path("file:/tmp/a/b/") == "/tmp/a/b"
    assert plain_local_path("file:///tmp/a") == "/tmp/a"
    assert plain_local_path("hdfs://nn/shared/ckpt") == "hdfs://nn/shared/ckpt"


def test_work_dirs_are_new_and_under_the_root(spark):
    root = work_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
