"""Physical-plan properties: pushdown, pruning, partial aggregation, no Python in tasks."""

import inspect

from mobility_lake.plans import feeds, lake, landing, network, star, traffic

LAZY_MODULES = [traffic, star, feeds, network]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_popular_routes_reads_two_columns_and_pushes_null_filters(spark, sf001):
    plan = _plan(traffic.popular_routes(spark, sf001))
    assert "ReadSchema: struct<start_station_id:string,end_station_id:string>" in plan
    assert "PushedFilters: [IsNotNull(start_station_id), IsNotNull(end_station_id)]" in plan
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan


def test_no_python_evaluation_in_lazy_jobs(spark, sf001):
    skip = {"station_history", "stations_merge", "weather_merge", "route_graph_components",
            "station_pagerank", "station_communities"}
    for mod in LAZY_MODULES:
        for name, fn in vars(mod).items():
            if (inspect.isfunction(fn) and fn.__module__ == mod.__name__ and not name.startswith("_")
                    and name not in skip and list(inspect.signature(fn).parameters)[:2] == ["spark", "raw_dir"]):
                plan = _plan(fn(spark, sf001))
                assert "PythonUDF" not in plan and "EvalPython" not in plan, name
                assert "CartesianProduct" not in plan, name


def test_star_joins_keep_trip_count(spark, sf001):
    n = lake.build_trips(spark, sf001).count()
    assert star.trips_with_stations(spark, sf001).count() == n
    assert star.trips_with_weather(spark, sf001).count() == n
    assert star.trips_with_calendar(spark, sf001).count() == n
    total = star.trips_by_weather(spark, sf001).agg({"trips": "sum"}).first()[0]
    assert total == n
    edges = star.route_graph_edges(spark, sf001).agg({"trips": "sum"}).first()[0]
    assert edges == n


def test_missing_rows_plus_trips_make_all_rows(spark, sf001, odd):
    for d in (sf001, odd):
        from mobility_lake.sources.raw import read_raw

        assert (traffic.trips_missing_station(spark, d).count() + lake.build_trips(spark, d).count()
                == read_raw(spark, d, "trip_rows").count())
        assert (landing.total_trip_rows(spark, d).first()[0] <= read_raw(spark, d, "trip_rows").count())


def test_dimension_joins_become_broadcasts_at_run_time(spark, sf001):
    """No broadcast hint is given; adaptive execution measures the small dimension
    sides and broadcasts them."""
    df = star.trips_with_weather(spark, sf001)
    df.write.format("noop").mode("overwrite").save()
    plan = _plan(df)
    assert "BroadcastHashJoin" in plan
    assert "broadcast" not in str(df._jdf.queryExecution().logical()).lower()
