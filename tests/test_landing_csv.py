"""A landing folder of CSV files read back into the raw tables, columns matched by name."""

import os
import tempfile

from pyspark.sql import functions as F

from mobility_lake.operators.dimensions import trips as typed_trips
from mobility_lake.sources import files
from mobility_lake.sources.raw import RAW_TABLES, read_raw
from tests.conftest import assert_same_rows


def _land(spark, raw_dir, folder, work):
    """Write each landed trip file of the raw rows as its own CSV file, every other one
    with its first three columns reordered; Spark's output folders go under ``work``."""
    rows = read_raw(spark, raw_dir, "trip_rows")
    names = sorted(r[0] for r in rows.select("source_file").distinct().collect())
    cols = [c for c in RAW_TABLES["trip_rows"] if c != "source_file"]
    for i, name in enumerate(names):
        order = cols if i % 2 == 0 else [cols[2], cols[1], cols[0]] + cols[3:]
        part = rows.where(F.col("source_file") == name).select(*order)
        tmp = tempfile.mkdtemp(prefix="part-", dir=work)
        part.coalesce(1).write.mode("overwrite").options(**files.CSV_OPTIONS).csv(tmp)
        produced = [f for f in os.listdir(tmp) if f.endswith(".csv")][0]
        target = os.path.join(folder, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        os.replace(os.path.join(tmp, produced), target)
    return names


def test_landed_csv_round_trip(spark, sf001, scratch):
    root = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    zone, work = os.path.join(root, "zone"), os.path.join(root, "work")
    os.makedirs(zone)
    os.makedirs(work)
    names = _land(spark, sf001, zone, work)
    manifest = files.list_landed_files(spark, zone).where(F.col("dataset") == "trip_data")
    assert sorted(r[0] for r in manifest.select("path").collect()) == names
    back = files.read_landed_csv(spark, zone, manifest, "trip_data")
    want = read_raw(spark, sf001, "trip_rows").where(F.col("source_file").isin(names))
    assert_same_rows(typed_trips(back), typed_trips(want).collect())


def test_lake_from_landing_matches_lake_from_tables(spark, sf001, scratch):
    from mobility_lake.plans import lake
    from mobility_lake.sources import lake as tables
    from mobility_lake.sources.raw import RAW_TABLES

    root = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    zone, work = os.path.join(root, "zone"), os.path.join(root, "work")
    os.makedirs(zone)
    os.makedirs(work)
    # Land every raw dataset as CSV files named as in the manifest, columns in header order.
    manifest = {r["path"]: r["header"] for r in read_raw(spark, sf001, "landed_files").collect()}
    for table in ("trip_rows", "station_rows", "weather_rows", "region_rows"):
        rows = read_raw(spark, sf001, table)
        for name in sorted(r[0] for r in rows.select("source_file").distinct().collect()):
            header = manifest.get(name)
            cols = header.split(",") if header else [c for c in RAW_TABLES[table] if c != "source_file"]
            part = rows.where(F.col("source_file") == name).select(
                *[F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in cols])
            tmp = tempfile.mkdtemp(prefix="part-", dir=work)
            part.coalesce(1).write.mode("overwrite").options(**files.CSV_OPTIONS).csv(tmp)
            produced = [f for f in os.listdir(tmp) if f.endswith(".csv")][0]
            target = os.path.join(zone, name)
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.replace(os.path.join(tmp, produced), target)
    from_csv = tempfile.mkdtemp(prefix="lake-csv-", dir=scratch)
    from_tables = tempfile.mkdtemp(prefix="lake-tab-", dir=scratch)
    lake.build_lake_from_landing(spark, zone, from_csv, raise_on_failure=False)
    lake.build_lake(spark, sf001, from_tables)
    # The station files were written in the order they originally landed, so the same
    # file wins per station.
    for layout in tables.LAKE_TABLES:
        got = tables.read_table(spark, f"{from_csv}/{layout.name}", layout)
        want = tables.read_table(spark, f"{from_tables}/{layout.name}", layout)
        assert_same_rows(got, want.collect())


def test_file_shapes_from_a_listed_landing(spark, scratch):
    from mobility_lake.operators import landing

    zone = tempfile.mkdtemp(prefix="zone-", dir=scratch)
    os.makedirs(os.path.join(zone, "region_data"))
    # Made-up region files: two rows, header only, and zero bytes.
    with open(os.path.join(zone, "region_data", "a.csv"), "w") as f:
        f.write('region_id,name\n3,Harborview\n5,"East, bank"\n')
    with open(os.path.join(zone, "region_data", "b.csv"), "w") as f:
        f.write("region_id,name\n")
    open(os.path.join(zone, "region_data", "c.csv"), "w").close()
    manifest = files.list_landed_files(spark, zone)
    rows = files.read_landed_csv(spark, zone, manifest, "region_data")
    shapes = {r[0]: (r[1], r[2]) for r in landing.file_shapes(manifest, {"region_data": rows}).collect()}
    assert shapes == {"region_data/a.csv": (2, 2), "region_data/b.csv": (0, 2), "region_data/c.csv": (0, 0)}
    assert sorted(r["name"] for r in rows.collect()) == ["East, bank", "Harborview"]


def test_every_text_of_a_landed_file_comes_back_exactly(spark, scratch):
    from mobility_lake.plans.landing import load_raw_tables

    root = tempfile.mkdtemp(prefix="landing-", dir=scratch)
    # Made-up region and station files, with their columns in different orders and awkward names.
    texts = [" lead", "trail ", "NULL", "null", 'a "b" c', '"', "two\nlines", "x\r\ny", ",", "Łódź 駅", "\\", "#1", "'", "\ttab\t", "a" * 5000]
    quoted = lambda text: '"' + text.replace('"', '""') + '"'
    os.makedirs(f"{root}/files/region_data")
    os.makedirs(f"{root}/files/station_data")
    with open(f"{root}/files/region_data/a+b [1] %20.csv", "w", encoding="utf-8", newline="") as file:
        file.write("name,extra,region_id\n" + "".join(f"{quoted(t)},x,{i}\n" for i, t in enumerate(texts)) + ",,\n,,\n")
    with open(f"{root}/files/region_data/plain.csv", "w", encoding="utf-8", newline="") as file:
        file.write('region_id,name\n 7 , west \n"",""\n')
    with open(f"{root}/files/station_data/s.csv", "w", encoding="utf-8", newline="") as file:
        file.write("lat,station_id\n1.5,58.0\n")
    open(f"{root}/files/region_data/empty.csv", "w").close()
    got = [tuple(r) for r in load_raw_tables(spark, f"{root}/files", f"{root}/raw").collect()]
    first, second = "region_data/a+b [1] %20.csv", "region_data/plain.csv"
    want = [("region_data", first, [str(i), t]) for i, t in enumerate(texts)] + 2 * [("region_data", first, [None, None])]
    want += [("region_data", second, [" 7 ", " west "]), ("region_data", second, [None, None])]
    station = ["58.0"] + [None] * 8 + ["1.5", None, None]
    assert sorted(got, key=str) == sorted(want + [("station_data", "station_data/s.csv", station)], key=str)
    assert read_raw(spark, f"{root}/raw", "trip_rows").count() == 0
    assert read_raw(spark, f"{root}/raw", "landed_files").count() == 4
