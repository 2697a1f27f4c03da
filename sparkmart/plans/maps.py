"""Maps of busy places and retail POIs: totals per district boundary and per map tile."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.columns import col
from ..sources.tables import read_source
from .market import data_services_extract, favorite_place_extract, retail_pois

# ---------------------------------------------------------------- heat map

ZOOMS = (8, 16)
# Latitude at which the square web map ends.
MAX_LATITUDE = 85.05


def favorite_place_heatmap(places: DataFrame) -> DataFrame:
    """Popularity of busy places per map tile at every zoom level.

    A place counts once in a tile, with its largest popular time there. Tiles are found at the
    highest zoom; each lower zoom halves their numbers, so places are reduced before they are
    repeated for the zooms.
    """
    lowest, highest = ZOOMS
    lat, lng = F.radians(col("location_lat")), col("location_lng")
    x = F.floor(F.lit(2.0**highest) * (lng + 180) / 360)
    y = F.floor(F.lit(2.0**highest) * (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / math.pi) / 2)
    on_map = (lng >= -180) & (lng < 180) & col("location_lat").between(-MAX_LATITUDE, MAX_LATITUDE)
    finest = (
        places.where(on_map)
        .groupBy("place_id", x.alias("x"), y.alias("y"))
        .agg(F.max("total_popular_time").alias("popular"))
    )
    zoomed = finest.withColumn("zoom", F.explode(F.sequence(F.lit(lowest), F.lit(highest))))
    tile = [F.col("zoom"), F.expr(f"shiftright(x, {highest} - zoom)").alias("tile_x"),
            F.expr(f"shiftright(y, {highest} - zoom)").alias("tile_y")]
    per_place = zoomed.groupBy(*tile, "place_id").agg(F.max("popular").alias("popular"))
    tiles = per_place.groupBy("zoom", "tile_x", "tile_y").agg(
        F.count(F.lit(1)).alias("places"), F.sum("popular").alias("weight")
    )
    hottest = tiles.groupBy("zoom").agg(F.max("weight").alias("hottest"))
    return tiles.join(F.broadcast(hottest), "zoom").select(
        "zoom", "tile_x", "tile_y", "places", "weight", (F.col("weight") / F.col("hottest")).alias("intensity")
    )


def run_favorite_place_heatmap(spark: SparkSession, source_dir: str) -> DataFrame:
    return favorite_place_heatmap(favorite_place_extract(read_source(spark, source_dir, "favorite_place")))


# ---------------------------------------------------------------- district boundaries

# Edge in degrees of the grid cells in which points meet boundaries.
CELL_DEGREES = 0.1
# Side tests nearer to zero than this are repeated in exact decimals.
ROUNDING = 1e-10


def boundary_polygons(district: DataFrame) -> DataFrame:
    """(district_id, rings) for each polygon of a readable boundary; a ring is an array of edges x1, y1, x2, y2.

    The first ring is the outer one, the others are holes. A boundary is unreadable if it is not a WKT
    polygon or multipolygon, holds something other than pairs of numbers, or has an open ring.
    """
    text = F.upper(F.trim(col("geometry")))
    gap = r"\s*"
    one, many = gap.join(["^POLYGON", r"\(", r"\("]), gap.join(["^MULTIPOLYGON", r"\(", r"\(", r"\("])
    ends = {one: gap.join([r"\)", r"\)$"]), many: gap.join([r"\)", r"\)", r"\)$"])}
    body = F.coalesce(*[
        F.when(text.rlike(start) & text.rlike(end), F.regexp_replace(F.regexp_replace(text, start, ""), end, ""))
        for start, end in ends.items()
    ])
    between_polygons = gap.join([r"\)", r"\)", ",", r"\(", r"\("])
    between_rings = gap.join([r"\)", ",", r"\("])

    def point(pair: Column) -> Column:
        numbers = F.split(F.trim(pair), r"\s+")
        x, y = (F.get(numbers, F.lit(i)).try_cast("double") for i in (0, 1))
        return F.when((F.size(numbers) == 2) & x.isNotNull() & y.isNotNull(), F.struct(x.alias("x"), y.alias("y")))

    def ring(points: Column) -> Column:
        return F.transform(F.split(points, ","), point)

    def sound(points: Column) -> Column:
        whole = ~F.exists(points, lambda p: p.isNull())
        return whole & (F.size(points) >= 4) & (F.get(points, F.lit(0)) == F.element_at(points, -1))

    def edges(points: Column) -> Column:
        n = F.size(points) - 1
        return F.zip_with(
            F.slice(points, F.lit(1), n), F.slice(points, F.lit(2), n),
            lambda p, q: F.struct(p.x.alias("x1"), p.y.alias("y1"), q.x.alias("x2"), q.y.alias("y2")),
        )

    polygons = F.transform(F.split(body, between_polygons), lambda p: F.transform(F.split(p, between_rings), ring))
    read = district.select("district_id", polygons.alias("polygons")).where(
        F.forall("polygons", lambda p: F.forall(p, sound))
    )
    return read.select("district_id", F.explode("polygons").alias("rings")).select(
        "district_id", F.transform("rings", edges).alias("rings")
    )


def side_of(edge: Column, x: Column, y: Column) -> Column:
    """Above 0 if the point is left of the edge, below 0 if right, 0 if in line with it."""

    def cross(number) -> Column:
        x1, y1, x2, y2 = (number(edge[c]) for c in ("x1", "y1", "x2", "y2"))
        return (x2 - x1) * (number(y) - y1) - (number(x) - x1) * (y2 - y1)

    rough = cross(lambda c: c)
    exact = cross(lambda c: c.try_cast("decimal(15,12)")).cast("double")
    return F.when(F.abs(rough) > ROUNDING, rough).otherwise(F.coalesce(exact, rough))


def holds(rings: Column, x: Column, y: Column) -> Column:
    """Whether a polygon holds the point: in its outer ring and in no hole, boundaries included."""

    def on_edge(e: Column) -> Column:
        box = x.between(F.least(e.x1, e.x2), F.greatest(e.x1, e.x2)) & y.between(F.least(e.y1, e.y2), F.greatest(e.y1, e.y2))
        return box & (side_of(e, x, y) == 0)

    def crossed(e: Column) -> Column:
        return ((e.y1 > y) != (e.y2 > y)) & ((side_of(e, x, y) > 0) == (e.y2 > e.y1))

    def on(ring: Column) -> Column:
        return F.exists(ring, on_edge)

    def within(ring: Column) -> Column:
        return F.size(F.filter(ring, crossed)) % 2 == 1

    outer = F.get(rings, F.lit(0))
    holes = F.slice(rings, F.lit(2), F.size(rings))
    return (on(outer) | within(outer)) & ~F.exists(holes, lambda hole: within(hole) & ~on(hole))


def points_in_districts(points: DataFrame, district: DataFrame) -> DataFrame:
    """Each row of ``points`` (x, y and others) with the district_id of every boundary that holds it.

    Points and boundaries meet in grid cells, so a point is tested against the few boundaries near it.
    """
    polygons = boundary_polygons(district)
    outer = F.get("rings", F.lit(0))
    boxed = polygons.select("*", *[
        pick(outer[f"{axis}1"]).alias(f"{end}_{axis}")
        for axis in ("x", "y") for end, pick in (("low", F.array_min), ("high", F.array_max))
    ])
    for axis in ("x", "y"):
        first, last = (F.floor(F.col(f"{end}_{axis}") / CELL_DEGREES) for end in ("low", "high"))
        boxed = boxed.withColumn(f"cell_{axis}", F.explode(F.sequence(first, last)))
    placed = points.where("x is not null and y is not null and not isnan(x) and not isnan(y)")
    placed = placed.select("*", *[F.floor(F.col(a) / CELL_DEGREES).alias(f"cell_{a}") for a in ("x", "y")])
    near = placed.join(boxed, ["cell_x", "cell_y"]).where("x between low_x and high_x and y between low_y and high_y")
    return near.where(holds(F.col("rings"), F.col("x"), F.col("y"))).select(*points.columns, "district_id")


def district_market_map(district: DataFrame, places: DataFrame, pois: DataFrame) -> DataFrame:
    """Per district: busy places, their popular time and retail POIs inside its boundary.

    A place or POI counts once per district, a place with its largest popular time there. Boundaries
    overlap; a point counts in each that holds it.
    """
    place = places.groupBy(
        F.lit("place").alias("kind"), col("place_id").alias("id"),
        col("location_lng").alias("x"), col("location_lat").alias("y"),
    ).agg(F.max("total_popular_time").alias("popular"))
    poi = pois.select(
        F.lit("poi").alias("kind"), col("poi_id").cast("string").alias("id"),
        col("longitude").alias("x"), col("latitude").alias("y"), F.lit(0).cast("bigint").alias("popular"),
    ).distinct()
    inside = points_in_districts(place.union(poi), district)
    once = inside.groupBy("district_id", "kind", "id").agg(F.max("popular").alias("popular"))
    totals = once.groupBy("district_id").agg(
        F.count_if(F.col("kind") == "place").alias("places"),
        F.sum("popular").alias("popular_time"),
        F.count_if(F.col("kind") == "poi").alias("retail_pois"),
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("places", "popular_time", "retail_pois")]
    return district.select("district_id", "district_name", "city", "province").join(totals, "district_id", "left").select(
        "district_id", "district_name", "city", "province", *counts
    )


def run_district_market_map(spark: SparkSession, source_dir: str) -> DataFrame:
    places = favorite_place_extract(read_source(spark, source_dir, "favorite_place"))
    pois = retail_pois(data_services_extract(read_source(spark, source_dir, "data_services")))
    return district_market_map(read_source(spark, source_dir, "district"), places, pois)


# Expected result as DuckDB SQL over the source table, used by the tests.
FAVORITE_PLACE_HEATMAP_SQL = """
WITH busy AS (
    SELECT place_id, total_popular_time, location_lng AS lng, location_lat AS lat, radians(location_lat) AS phi
    FROM favorite_place
    WHERE total_popular_time >= 1000 AND search_string IN ('restoran Surabaya', 'perbelanjaan Surabaya')
      AND location_lng >= -180 AND location_lng < 180 AND location_lat BETWEEN -85.05 AND 85.05
),
per_place AS (
    SELECT CAST(zoom AS INTEGER) AS zoom,
           CAST(floor(2.0 ** zoom * (lng + 180) / 360) AS BIGINT) AS tile_x,
           CAST(floor(2.0 ** zoom * (1 - ln(tan(phi) + 1 / cos(phi)) / pi()) / 2) AS BIGINT) AS tile_y,
           place_id, max(total_popular_time) AS popular
    FROM busy, range(8, 17) zooms(zoom)
    GROUP BY ALL
),
tiles AS (
    SELECT zoom, tile_x, tile_y, count(*) AS places, CAST(sum(popular) AS BIGINT) AS weight
    FROM per_place GROUP BY ALL
)
SELECT *, weight / max(weight) OVER (PARTITION BY zoom) AS intensity FROM tiles
"""
