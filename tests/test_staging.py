from pricelake.session import stage


def test_a_staged_table_has_its_own_size_not_that_of_its_source(spark):
    few = stage(spark.range(10_000_000).where("id < 3"))
    assert few._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 10_000
    assert sorted(r.id for r in few.collect()) == [0, 1, 2]
