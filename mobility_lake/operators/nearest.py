"""Exact k-nearest weather stations for points, without a points x sites cross join.

Sites are bucketed into lat/lon grid cells at several resolutions (cell edge doubling per
level). A point is joined only to the sites of the 3 x 3 block of cells around it at the
current level. Its k best candidates are final when the k-th distance is below the
*safe radius*, a lower bound on the great-circle distance from the point to anything
outside the searched block, or when every site was a candidate. Points not yet final move
to the next, coarser level; the coarsest level covers the whole globe, so every point is
answered exactly. Typically one or two levels settle all points, and each level is an
equi-join on the cell key, so the work grows with points x (sites near them), not
points x sites.

Distances are haversine on a sphere of radius 6371.0088 km, rounded to 6 decimals; ties go
to the smaller site id in code-point order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mobility_lake.functions.geo import EARTH_RADIUS_KM, rounded_haversine_km
from mobility_lake.session import ensure_checkpoint_dir

# Finest cell edge, about 20 km of latitude. Every level's edge is 360 / 2**m degrees, so
# cells tile the globe exactly in both directions and the longitude wrap needs no
# partial cell.
BASE_CELL_DEG = 360.0 / 2 ** 11
# Slack below the safe radius, far above the rounding of distances to 6 decimals.
SAFE_MARGIN_KM = 1e-5


def _levels(base_deg: float) -> list[float]:
    ratio = 360.0 / base_deg
    if ratio < 2 or abs(ratio - 2 ** round(math.log2(ratio))) > 1e-9:
        raise ValueError("base_deg must be 360 / 2**m degrees")
    sizes, c = [], base_deg
    while True:
        sizes.append(c)
        if c >= 180.0:
            return sizes
        c *= 2


def _cell(lat: Column, lon: Column, c: float) -> tuple[Column, Column]:
    n_lon = math.ceil(360.0 / c)
    i = F.floor((lat + 90.0) / c).cast("int")
    j = F.pmod(F.floor((lon + 180.0) / c).cast("int"), F.lit(n_lon))
    return i, j


def _block_cells(lat: Column, lon: Column, c: float) -> Column:
    """Distinct cell keys of the 3 x 3 block around the point's cell (longitude wraps)."""
    n_lon = math.ceil(360.0 / c)
    i, j = _cell(lat, lon, c)
    keys = [F.struct((i + di).alias("ci"), F.pmod(j + dj, F.lit(n_lon)).alias("cj"))
            for di in (-1, 0, 1) for dj in (-1, 0, 1)]
    return F.array_distinct(F.array(*keys))


def _safe_radius_km(lat: Column, lon: Column, c: float) -> Column:
    """Lower bound on the distance from the point to any place outside its 3 x 3 block."""
    n_lon = math.ceil(360.0 / c)
    i, j = _cell(lat, lon, c)
    inf = F.lit(float("inf"))
    south_edge = (i - 1) * c - 90.0
    north_edge = (i + 2) * c - 90.0
    d_south = F.when(south_edge <= -90.0, inf).otherwise(lat - south_edge)
    d_north = F.when(north_edge >= 90.0, inf).otherwise(north_edge - lat)
    x = lon + 180.0 - F.floor((lon + 180.0) / c) * c  # offset inside the cell, degrees
    d_west, d_east = x + c, 2 * c - x

    def beyond_meridian(delta: Column) -> Column:
        # Distance from the point to the meridian ``delta`` degrees away in longitude.
        phi = F.radians(lat)
        near = F.degrees(F.asin(F.cos(phi) * F.sin(F.radians(delta))))
        return F.when(delta <= 90.0, near).otherwise(90.0 - F.abs(lat))

    lon_bound = inf if n_lon <= 3 else F.least(beyond_meridian(d_west), beyond_meridian(d_east))
    deg = F.least(d_south, d_north, lon_bound)
    return F.when(deg == inf, inf).otherwise(F.radians(deg) * EARTH_RADIUS_KM)


def nearest_sites(points: DataFrame, sites: DataFrame, k: int = 1,
                  point_id: str = "station_id", site_id: str = "weather_station_id",
                  base_deg: float = BASE_CELL_DEG) -> DataFrame:
    """Rows (point_id, rank, site_id, distance_km) for ranks 1..k of each point.

    ``points`` has (point_id, lat, lon) and ``sites`` (site_id, lat, lon); rows with a null
    coordinate are left out on both sides. Each level's candidates are checkpointed to the
    session's shared checkpoint folder, which cuts lineage and keeps results if an
    executor is lost.
    """
    spark = points.sparkSession
    ensure_checkpoint_dir(spark)
    pts = points.select(F.col(point_id).alias("_p"), F.col("lat").alias("_plat"),
                        F.col("lon").alias("_plon")) \
        .where(F.col("_plat").isNotNull() & F.col("_plon").isNotNull())
    sts = sites.select(F.col(site_id).alias("_s"), F.col("lat").alias("_slat"),
                       F.col("lon").alias("_slon")) \
        .where(F.col("_slat").isNotNull() & F.col("_slon").isNotNull())
    total_sites = sts.count()
    out_cols = [F.col("_p").alias(point_id), F.col("_rank").cast("int").alias("rank"),
                F.col("_s").alias(site_id), F.col("_d").alias("distance_km")]
    if total_sites == 0:
        return pts.where(F.lit(False)).select(
            F.col("_p").alias(point_id), F.lit(0).alias("rank"), F.lit(None).cast("string").alias(site_id),
            F.lit(None).cast("double").alias("distance_km"))

    levels = _levels(base_deg)
    pending = pts
    done = []
    for level, c in enumerate(levels):
        last = level == len(levels) - 1
        cand_pts = pending.select(
            "*", _safe_radius_km(F.col("_plat"), F.col("_plon"), c).alias("_safe"),
            F.explode(_block_cells(F.col("_plat"), F.col("_plon"), c)).alias("_cell"))
        si, sj = _cell(F.col("_slat"), F.col("_slon"), c)
        cell_sites = sts.select("*", F.struct(si.alias("ci"), sj.alias("cj")).alias("_cell"))
        cand = cand_pts.join(cell_sites, "_cell").withColumn(
            "_d", rounded_haversine_km("_plat", "_plon", "_slat", "_slon"))
        by_point = Window.partitionBy("_p")
        ranked = cand.withColumn("_rank", F.row_number().over(by_point.orderBy("_d", "_s"))) \
            .withColumn("_n", F.count(F.lit(1)).over(by_point))
        top = ranked.where(F.col("_rank") <= k)
        kth = F.max("_d").over(by_point)
        settled_flag = (F.lit(last) | (F.col("_n") >= total_sites)
                        | ((F.col("_n") >= k) & (kth < F.col("_safe") - SAFE_MARGIN_KM)))
        top = top.withColumn("_settled", settled_flag).checkpoint(eager=True)
        done.append(top.where("_settled").select(*out_cols))
        if last:
            break
        settled_ids = top.where("_settled").select("_p").distinct()
        pending = pending.join(settled_ids, "_p", "left_anti").checkpoint(eager=True)
        if pending.isEmpty():
            break
    result = done[0]
    for d in done[1:]:
        result = result.unionByName(d)
    return result


def nearest_site(points: DataFrame, sites: DataFrame, **kw) -> DataFrame:
    """(point_id, site_id, distance_km) of the single nearest site of each point."""
    point_id = kw.get("point_id", "station_id")
    site_id = kw.get("site_id", "weather_station_id")
    return nearest_sites(points, sites, 1, **kw).select(point_id, site_id, "distance_km")
