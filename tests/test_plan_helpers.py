"""Plan-shaping helpers keep every row and change only the partitioning."""

from casatel.functions.plan import fence, spread


def test_spread_only_widens_narrow_inputs(spark):
    cores = spark.sparkContext.defaultParallelism
    narrow = spark.range(0, 1000, 1, 1)
    spread_narrow = spread(narrow, ["id"])
    assert spread_narrow.rdd.getNumPartitions() == cores
    assert sorted(r.id for r in spread_narrow.collect()) == list(range(1000))
    wide = spark.range(0, 1000, 1, cores * 2)
    assert spread(wide, ["id"]).rdd.getNumPartitions() == cores * 2


def test_fence_keeps_rows_and_columns(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "k int, v string")
    fenced = fence(df)
    assert fenced.columns == ["k", "v"]
    assert sorted(fenced.collect(), key=lambda r: (r.k, r.v or "")) == sorted(df.collect(), key=lambda r: (r.k, r.v or ""))
