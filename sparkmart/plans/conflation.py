"""One place id for the POIs that several feeds report under different ids.

Two POIs are the same place if a row of one and a row of the other have the same name
and lie at most 100 m apart; such matches chain. Names are compared in composed Unicode
form, lower-cased, with each run of white space read as one space.

Positions are cut into small cubes in which any two points are near enough to match, so
a crowded spot needs one link per POI and not one per pair. Only points of different
cubes are compared, within larger blocks that every point shares with all its neighbours.
Working in three dimensions, the poles and the date line need no special care.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.udf import map_column
from ..operators.columns import col
from ..operators.components import connected_components, staged
from ..sources.tables import read_source

EARTH_RADIUS_M = 6_371_008.8
MATCH_DISTANCE_M = 100.0
# Edge of the cubes whose points all match: their diagonal is below the match distance.
CUBE_M = 57.0
# Edge of the blocks in which points of different cubes are compared.
BLOCK_M = 400.0


def composed_name(name: str) -> str:
    """A name as it is compared: composed, lower-cased, single spaces, none outside."""
    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def located_names(data_services: DataFrame) -> DataFrame:
    """Distinct poi_id, name, lat and lng of the rows that can match; lat and lng in degrees."""
    lat, lng = col("latitude"), col("longitude")
    usable = lat.between(-90.0, 90.0) & lng.between(-180.0, 180.0) & (lat != F.lit(0.0)) & (lng != F.lit(0.0))
    rows = data_services.where(usable & col("poi_name").isNotNull())
    names = map_column(composed_name, "string")(col("poi_name"))
    named = rows.select("poi_id", names.alias("name"), lat.alias("lat"), lng.alias("lng"))
    return named.where(F.col("name") != F.lit("")).distinct()


def distance_m(lat: Column, lng: Column, other_lat: Column, other_lng: Column) -> Column:
    """Great-circle distance in metres between two points given in degrees."""
    across = F.pow(F.sin(F.radians(other_lat - lat) / 2), 2)
    along = F.pow(F.sin(F.radians(other_lng - lng) / 2), 2)
    h = across + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * along
    return F.asin(F.sqrt(F.least(h, F.lit(1.0)))) * F.lit(2 * EARTH_RADIUS_M)


def place_links(points: DataFrame) -> DataFrame:
    """Links (a, b) between poi_ids that connect all POIs with a match, for :func:`located_names`."""
    lat, lng = F.radians("lat"), F.radians("lng")
    axes = {
        "x": F.cos(lat) * F.cos(lng) * F.lit(EARTH_RADIUS_M),
        "y": F.cos(lat) * F.sin(lng) * F.lit(EARTH_RADIUS_M),
        "z": F.sin(lat) * F.lit(EARTH_RADIUS_M),
    }
    placed = points.select("*", *[c.alias(a) for a, c in axes.items()])
    placed = placed.select("*", F.array(*[F.floor(F.col(a) / CUBE_M) for a in axes]).alias("cube"))
    heads = placed.groupBy("name", "cube").agg(F.min("poi_id").alias("head"))
    inside = placed.join(heads, ["name", "cube"])
    spots = staged(
        inside.groupBy("name", "cube", "head", "lat", "lng").agg(*[F.first(a).alias(a) for a in axes]), "spots"
    )
    own = spots.select("name", *[F.floor(F.col(a) / BLOCK_M).alias(f"b{a}") for a in axes], "cube", "head", "lat", "lng")
    near = spots.select("name", *axes, *[F.col(c).alias(f"other_{c}") for c in ("cube", "head", "lat", "lng")])
    for a in axes:
        low, high = ((F.col(a) + F.lit(d)) / BLOCK_M for d in (-MATCH_DISTANCE_M, MATCH_DISTANCE_M))
        near = near.withColumn(f"b{a}", F.explode(F.sequence(F.floor(low), F.floor(high))))
    pairs = own.join(near.drop(*axes), ["name", *[f"b{a}" for a in axes]]).where(
        (F.col("cube") < F.col("other_cube"))
        & (distance_m(*[F.col(c) for c in ("lat", "lng", "other_lat", "other_lng")]) <= F.lit(MATCH_DISTANCE_M))
    )
    within = inside.select(F.col("poi_id").alias("a"), F.col("head").alias("b"))
    return within.union(pairs.select(F.col("head").alias("a"), F.col("other_head").alias("b"))).distinct()


def poi_conflation(data_services: DataFrame) -> DataFrame:
    """Per distinct poi_id: place_id, the smallest poi_id of its place, and the place's number of POIs."""
    places = connected_components(place_links(located_names(data_services)))
    ids = data_services.select("poi_id").distinct()
    matched = ids.join(places, F.col("poi_id") == F.col("node"), "left").select(
        "poi_id", F.coalesce("component", "poi_id").alias("place_id")
    )
    sizes = matched.groupBy("place_id").agg(F.count(F.lit(1)).alias("pois"))
    return matched.join(sizes, "place_id").select("poi_id", "place_id", "pois")


def run_poi_conflation(spark: SparkSession, source_dir: str) -> DataFrame:
    return poi_conflation(read_source(spark, source_dir, "data_services"))
