"""CSV and JDBC exports read back to the same tables; CSV files with differing headers."""

import os
import tempfile
from mobility_lake.plans.lake import build_stations
from mobility_lake.sources import files
from mobility_lake.sources.lake import STATIONS


def test_read_csv_by_header_matches_columns_by_name(spark, scratch):
    folder = tempfile.mkdtemp(prefix="landed-", dir=scratch)
    # Made-up landed files: one with two columns swapped, one with an extra column and a
    # name holding a comma and doubled quotes.
    with open(os.path.join(folder, "a.csv"), "w") as f:
        f.write("duration_sec,start_time,end_time\n60,2019-01-01 00:00:00,2019-01-01 00:01:00\n")
    with open(os.path.join(folder, "b.csv"), "w") as f:
        f.write("duration_sec,end_time,start_time,name\n"
                '90,2019-02-01 00:01:30,2019-02-01 00:00:00,"Pine St, ""north"""\n')
    df = files.read_csv_by_header(spark, folder)
    rows = {r["duration_sec"]: r for r in df.collect()}
    assert rows["60"]["start_time"] == "2019-01-01 00:00:00" and rows["60"]["name"] is None
    assert rows["90"]["start_time"] == "2019-02-01 00:00:00"
    assert rows["90"]["name"] == 'Pine St, "north"'


def test_file_facts_lists_empty_files_and_long_headers(spark, scratch):
    folder = tempfile.mkdtemp(prefix="facts-", dir=scratch)
    os.makedirs(os.path.join(folder, "trip_data"))
    long_header = ",".join(f"column_{i}" for i in range(20000))
    with open(os.path.join(folder, "trip_data", "wide.csv"), "w") as f:
        f.write(long_header + "\r\n1,2\n")
    open(os.path.join(folder, "trip_data", "empty.csv"), "w").close()
    with open(os.path.join(folder, "trip_data", "head.csv"), "w") as f:
        f.write("a,b\n")
    got = {r["path"]: r for r in files.list_landed_files(spark, folder).collect()}
    assert set(got) == {"trip_data/wide.csv", "trip_data/empty.csv", "trip_data/head.csv"}
    assert got["trip_data/wide.csv"]["header"] == long_header
    assert got["trip_data/empty.csv"]["header"] is None and got["trip_data/empty.csv"]["size_bytes"] == 0
    assert got["trip_data/head.csv"]["header"] == "a,b" and got["trip_data/head.csv"]["dataset"] == "trip_data"
