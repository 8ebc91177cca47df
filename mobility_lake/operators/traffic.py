"""Traffic reports over trips: counts by route, hour, station, region and weather.

All reports are grouped aggregations (partial aggregation before the shuffle, so a hot
station or route costs one partial row per task rather than its raw rows) followed,
for top-k reports, by ``orderBy(...).limit(n)``, which Spark runs as a per-task top-k
and a final merge (``TakeOrderedAndProject``) without a global sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_lake.functions.readers import read_double, read_int, read_timestamp


def top_groups(df: DataFrame, keys: list[str], n: int = 20, count_col: str = "count") -> DataFrame:
    """Groups by descending count, ties by the keys ascending with nulls last; keep ``n``."""
    order = [F.col(count_col).desc()] + [F.col(k).asc_nulls_last() for k in keys]
    return df.orderBy(*order).limit(n)


def count_by(df: DataFrame, keys: list[str | Column], name: str = "count") -> DataFrame:
    """Rows per group of ``keys`` (null is a group value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def popular_routes(trips: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` directed station pairs with the most trips; round trips are routes."""
    counts = count_by(trips, ["start_station_id", "end_station_id"])
    return top_groups(counts, ["start_station_id", "end_station_id"], n)


def busiest_hours(trips: DataFrame, n: int = 20) -> DataFrame:
    """Hours of day by trips started, busiest first (counts trips, not distinct times)."""
    hours = trips.where(F.col("start_time").isNotNull()).select(
        F.hour("start_time").cast("int").alias("start_hour")
    )
    return top_groups(count_by(hours, ["start_hour"]), ["start_hour"], n)


def longest_trips(trips: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` longest trips by recorded duration, ties by the other columns ascending."""
    rest = [c for c in trips.columns if c != "duration_sec"]
    return (
        trips.where(F.col("duration_sec").isNotNull())
        .orderBy(F.col("duration_sec").desc(), *[F.col(c).asc_nulls_last() for c in rest])
        .limit(n)
    )


def missing_start_rows(trip_rows: DataFrame) -> DataFrame:
    """Raw trip rows whose start station id does not read as an int."""
    return trip_rows.where(read_int("start_station_id").isNull())


def missing_station_hotspots(trip_rows: DataFrame, n: int = 20) -> DataFrame:
    """Most frequent start coordinates of trips without a start station."""
    coords = missing_start_rows(trip_rows).select(
        read_double("start_station_latitude").alias("start_station_latitude"),
        read_double("start_station_longitude").alias("start_station_longitude"),
    )
    keys = ["start_station_latitude", "start_station_longitude"]
    return top_groups(count_by(coords, keys), keys, n)


def missing_station_count(trip_rows: DataFrame) -> DataFrame:
    """One row: raw trip rows without a start station."""
    return trip_rows.agg(F.count_if(read_int("start_station_id").isNull()).alias("count"))


def known_access_method(trips: DataFrame, column: str = "rental_access_method",
                        sentinel: str = "null") -> DataFrame:
    """Trips whose access method is known: not null and not the sentinel text."""
    return trips.where(F.col(column).isNotNull() & (F.col(column) != F.lit(sentinel)))


def trips_by_weekday_hour(trips: DataFrame) -> DataFrame:
    """Trips by day of week (Sunday 1), hour of day and user type."""
    t = trips.where(F.col("start_time").isNotNull())
    return count_by(
        t,
        [F.dayofweek("start_time").cast("int").alias("dayofweek"),
         F.hour("start_time").cast("int").alias("hour"), "user_type"],
        "trips",
    )


def popular_routes_by_month(trips: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` routes per calendar month; the per-month limit runs as a window group limit."""
    t = trips.where(F.col("start_time").isNotNull()).select(
        F.year("start_time").cast("int").alias("year"),
        F.month("start_time").cast("int").alias("month"),
        "start_station_id", "end_station_id",
    )
    counts = count_by(t, ["year", "month", "start_station_id", "end_station_id"], "trips")
    w = Window.partitionBy("year", "month").orderBy(
        F.col("trips").desc(), F.col("start_station_id").asc_nulls_last(),
        F.col("end_station_id").asc_nulls_last(),
    )
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= n)
        .select("year", "month", F.col("rank").cast("int"), "start_station_id",
                "end_station_id", "trips")
    )


def route_edges(trips: DataFrame) -> DataFrame:
    """Weighted directed edges: trips per (src, dst)."""
    return count_by(
        trips.select(F.col("start_station_id").alias("src"), F.col("end_station_id").alias("dst")),
        ["src", "dst"], "trips",
    )


def route_duration_stats(trips: DataFrame) -> DataFrame:
    """Per directed route: trips, and min, max, mean and lower median of known durations.

    The lower median is exact (``percentile_disc`` over the group); it needs each route's
    durations on one task, which is bounded by the busiest route's trip count.
    """
    return trips.groupBy("start_station_id", "end_station_id").agg(
        F.count(F.lit(1)).alias("trips"),
        F.min("duration_sec").alias("min_sec"),
        F.max("duration_sec").alias("max_sec"),
        F.avg("duration_sec").alias("mean_sec"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY duration_sec)").cast("int").alias("median_sec"),
    )


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Per start station: trips, round trips back to it, and their share."""
    is_round = F.col("end_station_id") == F.col("start_station_id")
    return (
        trips.groupBy("start_station_id")
        .agg(F.count(F.lit(1)).alias("trips"), F.count_if(is_round).alias("round_trips"))
        .withColumn("share", F.col("round_trips") / F.col("trips"))
    )


def user_mix_by_station(trips: DataFrame) -> DataFrame:
    """Per start station: trips, subscriber and customer trips, customer share."""
    return (
        trips.groupBy("start_station_id")
        .agg(
            F.count(F.lit(1)).alias("trips"),
            F.count_if(F.col("user_type") == "Subscriber").alias("subscriber_trips"),
            F.count_if(F.col("user_type") == "Customer").alias("customer_trips"),
        )
        .withColumn("customer_share", F.col("customer_trips") / F.col("trips"))
    )


def station_daily_flow(trips: DataFrame) -> DataFrame:
    """Departures, arrivals and net flow per station and day.

    Each trip contributes a departure row and an arrival row; one grouped aggregation
    then counts both sides with a single shuffle.
    """
    sides = trips.select(
        F.explode(F.array(
            F.struct(F.col("start_station_id").alias("station_id"),
                     F.to_date("start_time").alias("date"), F.lit(1).alias("dep"), F.lit(0).alias("arr")),
            F.struct(F.col("end_station_id").alias("station_id"),
                     F.to_date("end_time").alias("date"), F.lit(0).alias("dep"), F.lit(1).alias("arr")),
        )).alias("s")
    ).select("s.*").where(F.col("date").isNotNull())
    return (
        sides.groupBy("station_id", "date")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
        .withColumn("net", F.col("arrivals") - F.col("departures"))
    )


def duration_mismatch(trips: DataFrame, tolerance_sec: float = 1.0) -> DataFrame:
    """Trips whose recorded duration differs from end minus start by more than ``tolerance_sec``."""
    # Wall-clock difference of the two times; no session time zone is involved.
    elapsed = F.expr("timestampdiff(MICROSECOND, start_time, end_time)") / F.lit(1e6)
    t = trips.where(F.col("duration_sec").isNotNull() & F.col("start_time").isNotNull()
                    & F.col("end_time").isNotNull())
    return t.withColumn("elapsed_sec", elapsed.cast("double")).where(
        F.abs(F.col("elapsed_sec") - F.col("duration_sec")) > tolerance_sec
    )


def late_trip_rows(trip_rows: DataFrame) -> DataFrame:
    """Rows that landed in a later month's file than the month their trip started in.

    The file's month is the ``YYYYMM`` that begins its name (after the last ``/``); rows
    of files not named so are skipped.
    """
    head = F.substring(F.substring_index("source_file", "/", -1), 1, 6)
    file_months = F.when(head.rlike("^[0-9]{6}$"),
                         head.substr(1, 4).cast("int") * 12 + head.substr(5, 2).cast("int"))
    typed = trip_rows.select(
        "source_file",
        read_timestamp("start_time").alias("start_time"),
        read_int("start_station_id").alias("start_station_id"),
        read_int("bike_id").alias("bike_id"),
        file_months.alias("_file_months"),
    )
    late = (F.col("_file_months") - (F.year("start_time") * 12 + F.month("start_time"))).cast("int")
    return (
        typed.where(F.col("start_time").isNotNull() & F.col("_file_months").isNotNull())
        .withColumn("months_late", late)
        .where(F.col("months_late") > 0)
        .select("source_file", "start_time", "start_station_id", "bike_id", "months_late")
    )


def preview(df: DataFrame, n: int, order_by: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows; in no set order unless ``order_by`` is given."""
    return (df.orderBy(*[F.col(c).asc_nulls_last() for c in order_by]) if order_by else df).limit(n)


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, null included as a value."""
    return df.select(F.col(column).alias("value")).distinct()


def row_count(df: DataFrame) -> DataFrame:
    """One row: the number of rows of ``df``."""
    return df.agg(F.count(F.lit(1)).alias("count"))


def tag_source(df: DataFrame, column: str, value: str) -> DataFrame:
    """``df`` with a constant column naming where its rows came from."""
    return df.withColumn(column, F.lit(value))


def station_hourly_profile(trips: DataFrame) -> DataFrame:
    """Mean departures per start station, day of week (Sunday 1) and hour of day.

    The mean runs over every such weekday in the station's active span (first to last
    day with a departure), so hours without departures count as zeros. Each station gets
    all 168 weekday-hour slots. Work grows with stations x span days, never with a hot
    station's trip count: departures are counted per slot before anything else.
    """
    t = trips.where(F.col("start_time").isNotNull()).select(
        F.col("start_station_id").alias("station_id"), F.to_date("start_time").alias("day"),
        F.dayofweek("start_time").alias("dayofweek"), F.hour("start_time").alias("hour"))
    counts = t.groupBy("station_id", "dayofweek", "hour").agg(F.count(F.lit(1)).alias("departures"))
    spans = t.groupBy("station_id").agg(F.min("day").alias("a"), F.max("day").alias("b"))
    days = spans.select("station_id", F.explode(F.sequence("a", "b")).alias("d")) \
        .groupBy("station_id", F.dayofweek("d").alias("dayofweek")).agg(F.count(F.lit(1)).alias("days"))
    slots = days.select("station_id", "dayofweek", "days", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return slots.join(counts, ["station_id", "dayofweek", "hour"], "left").select(
        "station_id", F.col("dayofweek").cast("int"), F.col("hour").cast("int"), "days",
        F.coalesce("departures", F.lit(0)).alias("departures"),
        (F.coalesce("departures", F.lit(0)) / F.col("days")).alias("mean_departures"))
