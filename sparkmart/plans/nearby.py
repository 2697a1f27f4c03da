"""The retail POIs nearest to each busy place, however far away."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.columns import col
from ..operators.components import staged
from ..sources.tables import read_source
from .conflation import EARTH_RADIUS_M, distance_m
from .market import data_services_extract, favorite_place_extract, retail_pois

NEAREST = 5
#: Points and spots of a group, which one task compares with each other, and how many spots it takes at a time.
GROUP_ROWS = 2000
CHUNK = 256
#: Groups are laid out by the places of one row in so many.
LAYOUT_SHARE = 100
AXES = ("x", "y", "z")
#: Slack for rounding, in metres.
SLACK_M = 0.001


def latest_positions(rows: DataFrame, key: str, lat: str, lng: str, at: str) -> DataFrame:
    """(key, lat, lng): where the latest of the rows with a usable position puts each key; several, if several are latest."""
    usable = col(lat).between(-90.0, 90.0) & col(lng).between(-180.0, 180.0) & (col(lat) != 0.0) & (col(lng) != 0.0)
    found = rows.where(usable).groupBy(col(key).alias(key), col(at).alias("at")).agg(F.collect_set(F.struct(col(lat).alias("lat"), col(lng).alias("lng"))).alias("places"))
    return found.groupBy(key).agg(F.max_by("places", "at").alias("places")).select(key, F.inline("places"))


def _in_space(points: DataFrame) -> DataFrame:
    lat, lng = F.radians("lat"), F.radians("lng")
    values = {"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)}
    return points.withColumns({axis: value * EARTH_RADIUS_M for axis, value in values.items()})


def _spread(bits: Column) -> Column:
    """A number of 30 bits with a 0 before each of them."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        bits = bits.bitwiseOR(F.shiftleft(bits, shift)).bitwiseAND(F.lit(mask))
    return bits


def _along_curve() -> Column:
    """Where a place lies on a curve through all places that mostly stays near by: the bits of latitude and longitude in turn."""
    north, east = (F.col("lat") + 90.0) / 180.0, (F.col("lng") + 180.0) / 360.0
    north, east = (F.floor(part * ((1 << 30) - 1)).cast("long") for part in (north, east))
    return F.shiftleft(_spread(north), 1).bitwiseOR(_spread(east))


def _groups(points: DataFrame, spots: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Adds the column ``group``: the curve is cut so that each piece holds about ``GROUP_ROWS`` points and spots."""
    both = points.select("lat", "lng").union(spots.select("lat", "lng")).where(F.pmod(F.xxhash64("lat", "lng"), F.lit(LAYOUT_SHARE)) == 0)
    places = np.sort([r[0] for r in both.select(_along_curve()).collect()])
    step = max(GROUP_ROWS // LAYOUT_SHARE, 1)
    cuts = np.unique(places[step::step]).astype(np.int64)

    def find(batches):
        for batch in batches:
            group = np.searchsorted(cuts, batch.column(batch.num_columns - 1).to_numpy(), side="right")
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(group)], [*batch.schema.names[:-1], "group"])

    def grouped(rows: DataFrame) -> DataFrame:
        fields = ", ".join(f"{name} {kind}" for name, kind in rows.dtypes)
        return rows.withColumn("curve", _along_curve()).mapInArrow(find, f"{fields}, group long")

    return grouped


def _places(table: pa.Table) -> np.ndarray:
    return np.column_stack([table[axis].to_numpy() for axis in AXES])


def _nearest_in_group(n: int, boxes: tuple[np.ndarray, ...] | None = None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For each spot of a group, the points there that can be among its ``n`` nearest: those within ``reach``, if it has one.

    With ``boxes`` (group, low and high corner, held points), ``reach`` is the distance within which there are ``n``
    points, and ``others`` are the further groups that have a place within it.
    """

    def further(group: int, at: np.ndarray, reach: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        names, low, high, held = boxes
        for k in np.flatnonzero(np.isinf(reach)):
            far = np.sqrt((np.maximum(np.abs(low - at[k]), np.abs(high - at[k])) ** 2).sum(axis=1))
            order = np.argsort(far)
            enough = np.searchsorted(np.cumsum(held[order]), n)
            reach[k] = far[order[enough]] if enough < len(order) else np.inf
        gap = np.maximum(np.maximum(low - at.max(axis=0), at.min(axis=0) - high), 0)
        close = np.flatnonzero(((gap**2).sum(axis=1) <= (reach.max() + SLACK_M) ** 2) & (names != group))
        away = sum(np.maximum(np.maximum(low[close, k] - at[:, k, None], at[:, k, None] - high[close, k]), 0) ** 2 for k in range(3))
        return reach, [names[close[row]] for row in away <= ((reach + SLACK_M) ** 2)[:, None]]

    def work(spots: pa.Table, points: pa.Table) -> pa.Table:
        at, there = _places(spots), _places(points)
        reach = spots["reach"].to_numpy().copy()
        # A point may have several places here, but counts once.
        _, kind = np.unique(points["point"].to_numpy(zero_copy_only=False), return_inverse=True)
        order = np.argsort(kind, kind="stable")
        there, firsts = there[order], np.flatnonzero(np.diff(kind[order], prepend=-1))
        counts, found, others = [], [], []
        for start in range(0, len(at), CHUNK):
            some = slice(start, start + CHUNK)
            squared = sum((at[some, k, None] - there[:, k]) ** 2 for k in range(3))
            if len(firsts) >= n:
                each = squared if len(firsts) == len(there) else np.minimum.reduceat(squared, firsts, axis=1)
                reach[some] = np.minimum(reach[some], np.sqrt(np.partition(each, n - 1, axis=1)[:, n - 1]))
            near = squared <= ((reach[some] + SLACK_M) ** 2)[:, None]
            counts.append(near.sum(axis=1))
            found.append(order[np.nonzero(near)[1]])
            if boxes:
                reach[some], more = further(spots["group"][0].as_py(), at[some], reach[some])
                others += more
        lists = lambda sizes, values: pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32()), values)
        chosen = points.select(["point", "lat", "lng"]).take(pa.array(np.concatenate([*found, np.zeros(0, int)]).astype(np.int64))).combine_chunks()
        values = pa.StructArray.from_arrays([pa.concat_arrays(c.chunks) if c.num_chunks else pa.array([], c.type) for c in chosen.columns], ["point", "to_lat", "to_lng"])
        out = {**{c: spots[c] for c in ("lat", "lng", *AXES)}, "found": lists(np.concatenate([*counts, np.zeros(0, int)]), values)}
        if boxes:
            out |= {"reach": pa.array(reach), "others": lists([len(x) for x in others], pa.array(np.concatenate([*others, np.zeros(0, np.int64)]).astype(np.int64)))}
        return pa.table(out)

    return work


def nearest_points(spots: DataFrame, points: DataFrame, n: int = NEAREST) -> DataFrame:
    """(lat, lng, point, distance_m): the ``n`` ``points`` (point, lat, lng) nearest to each of the ``spots`` (lat, lng).

    Equal distances are ordered by ``point``. Points and spots are dealt into groups that lie close together. The
    points of its own group tell a spot within what distance there are n, and only groups that have a place within
    it are searched as well, mostly none or a few. Each group is bounded in size, also in a crowd.
    """
    # Of the points in exactly one place, only the first n can be among the nearest.
    first = Window.partitionBy("lat", "lng").orderBy("point")
    points = points.distinct().withColumn("order", F.row_number().over(first)).where(F.col("order") <= n).drop("order")
    # A point with several places is counted at one of them, so that n counted points are n different ones.
    counted = F.row_number().over(Window.partitionBy("point").orderBy("lat", "lng")) == 1
    points = staged(points.withColumn("counted", counted.cast("int")), "points")
    spots = staged(spots.distinct(), "spots")
    grouped = _groups(points, spots)
    points = grouped(_in_space(points))
    corners = [side(axis).alias(f"{name}_{axis}") for name, side in (("low", F.min), ("high", F.max)) for axis in AXES]
    boxes = points.groupBy("group").agg(*corners, F.sum("counted").alias("held")).collect()
    boxes = np.array(boxes, float).reshape(-1, 8)
    boxes = boxes[:, 0].astype(np.int64), boxes[:, 1:4], boxes[:, 4:7], boxes[:, 7]
    there = points.select("group", "point", "lat", "lng", *AXES).groupBy("group")
    found = f"found array<struct<point: {dict(points.dtypes)['point']}, to_lat: double, to_lng: double>>"
    fields = f"lat double, lng double, x double, y double, z double, {found}"
    own = grouped(_in_space(spots)).withColumn("reach", F.lit(float("inf")))
    own = own.groupBy("group").cogroup(there).applyInArrow(_nearest_in_group(n, boxes), f"{fields}, reach double, others array<long>")
    own = staged(own, "own-groups")
    more = own.select("lat", "lng", *AXES, "reach", F.explode("others").alias("group"))
    more = more.groupBy("group").cogroup(there).applyInArrow(_nearest_in_group(n), fields)
    pairs = own.select("lat", "lng", F.inline("found")).union(more.select("lat", "lng", F.inline("found")))
    away = distance_m(*[F.col(c) for c in ("lat", "lng", "to_lat", "to_lng")])
    pairs = pairs.repartition("lat", "lng").groupBy("lat", "lng", "point").agg(F.min(away).alias("distance_m"))
    best = Window.partitionBy("lat", "lng").orderBy("distance_m", "point")
    return pairs.withColumn("order", F.row_number().over(best)).where(F.col("order") <= n).drop("order")


def nearest_retail_pois(favorite_place: DataFrame, data_services: DataFrame, n: int = NEAREST) -> DataFrame:
    """Each busy restaurant or shopping place with its ``n`` nearest retail POIs and their distances in metres."""
    busy = latest_positions(favorite_place_extract(favorite_place), "place_id", "location_lat", "location_lng", "scraped_at")
    busy = staged(busy, "busy-places")
    pois = latest_positions(retail_pois(data_services_extract(data_services)), "poi_id", "latitude", "longitude", "updated_at")
    found = nearest_points(busy.select("lat", "lng"), pois.withColumnRenamed("poi_id", "point"), n)
    found = found.withColumnsRenamed({"lat": "at_lat", "lng": "at_lng"})
    near = busy.join(found, (F.col("lat") == F.col("at_lat")) & (F.col("lng") == F.col("at_lng")))
    near = near.groupBy("place_id", F.col("point").alias("poi_id")).agg(F.min("distance_m").alias("distance_m"))
    rank = F.row_number().over(Window.partitionBy("place_id").orderBy("distance_m", "poi_id"))
    return near.withColumn("rank", rank).where(F.col("rank") <= n).select("place_id", "rank", "poi_id", "distance_m")


def run_nearest_retail_pois(spark: SparkSession, source_dir: str) -> DataFrame:
    return nearest_retail_pois(read_source(spark, source_dir, "favorite_place"), read_source(spark, source_dir, "data_services"))
