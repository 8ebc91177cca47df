"""Small generic operators on hand-built rows."""

from mobility_lake.operators import traffic


def test_small_operators(spark):
    # Made-up trips with a repeated row and a null flag.
    df = spark.createDataFrame([(1, 2, "Yes"), (1, 2, "Yes"), (2, 1, None), (3, 3, "No")],
                               "start_station_id int, end_station_id int, flag string")
    assert [tuple(r) for r in traffic.preview(df, 2, ["start_station_id", "end_station_id"]).collect()] == \
        [(1, 2, "Yes"), (1, 2, "Yes")]
    assert sorted(r[0] or "" for r in traffic.distinct_values(df, "flag").collect()) == ["", "No", "Yes"]
    assert traffic.row_count(df).first()[0] == 4
    assert traffic.tag_source(df, "station", "KAAB0").select("station").distinct().collect()[0][0] == "KAAB0"


def test_time_dimension_is_shuffled_once_by_range(spark):
    from mobility_lake.operators.dimensions import time_dimension

    # Made-up times: each of 50 days twice.
    times = spark.range(100).selectExpr("TIMESTAMP_NTZ '2019-01-01 00:00:00' + make_dt_interval(cast(id % 50 as int)) as start_time")
    rows = time_dimension(times, "start")
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "rangepartitioning" in plan
    assert rows.count() == 50
