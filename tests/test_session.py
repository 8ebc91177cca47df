"""Where jobs write, and the recommended settings."""

from pyspark.sql import SparkSession

from mobility_lake import session


def test_output_folders_per_raw_zone(spark):
    a = session.output_root(spark, "/data/zone-a")
    assert a == session.output_root(spark, "/data/zone-a/")
    assert a != session.output_root(spark, "/data/zone-b")
    assert session.lake_dir(spark, "/data/zone-a").startswith(a)
    assert session.work_dir(spark, "/data/zone-a", "tables") != session.lake_dir(spark, "/data/zone-a")
    assert session.ensure_checkpoint_dir(spark)


def test_apply_recommended_sets_every_key():
    builder = session.apply_recommended(SparkSession.builder)
    options = builder._options
    assert all(options.get(k) == v for k, v in session.RECOMMENDED_CONF.items())
