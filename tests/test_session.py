"""Jobs write under the folder the session names as its checkpoint folder."""

from scriptorium.session import materialize, path_exists, run_dir, shared_dir, spread


def test_run_dirs_live_under_the_checkpoint_folder(spark):
    folder = spark.conf.get("spark.checkpoint.dir")
    assert shared_dir(spark) == folder.rstrip("/")
    a, b = run_dir(spark, "x"), run_dir(spark, "x")
    assert a.startswith(folder.rstrip("/") + "/x-") and a != b
    assert not path_exists(spark, a)


def test_materialize_cuts_lineage_reliably(spark):
    df = materialize(spark.range(10))
    plan = df._jdf.queryExecution().optimizedPlan().toString()
    assert "Range" not in plan
    assert df.count() == 10


def test_spread_only_small_inputs(spark):
    one = spark.range(100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(100).repartition(spark.sparkContext.defaultParallelism + 2)
    assert spread(many).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism + 2
