"""Where jobs write, and the settings recommended for large clusters."""

from cardflow import session


def test_run_ids_sort_in_start_order():
    ids = [session.run_id() for _ in range(20)]
    assert ids == sorted(ids)
    assert len(set(ids)) == len(ids)
    assert all(i.startswith("run=") for i in ids)


def test_job_folders_are_new_and_under_the_checkpoint_folder(spark):
    root = session.checkpoint_root(spark)
    a, b = session.job_folder(spark, "export"), session.job_folder(spark, "export")
    assert a != b
    assert a.startswith(root) and b.startswith(root)


def test_recommended_settings_leave_explicit_ones(spark):
    explicit = spark.conf.get("spark.sql.shuffle.partitions")
    session.apply_recommended_conf(spark)
    assert spark.conf.get("spark.sql.shuffle.partitions") == explicit
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
