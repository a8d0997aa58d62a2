"""Work folders come from the session's checkpoint setting."""

from landline import session


def test_run_dirs_are_fresh_and_under_the_checkpoint_root(spark):
    root = session.checkpoint_root(spark)
    a, b = session.new_run_dir(spark, "job"), session.new_run_dir(spark, "job")
    assert a != b and a.startswith(root) and b.startswith(root)
    assert spark.sparkContext.getCheckpointDir() is not None


def test_materialize_cuts_lineage(spark):
    df = spark.range(10).selectExpr("id * 2 AS x")
    m = session.materialize(df)
    assert sorted(r.x for r in m.collect()) == list(range(0, 20, 2))
