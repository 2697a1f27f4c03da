"""Maps, histories, feed reports and place matching against brute-force versions of their results."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import defaultdict
from fractions import Fraction

import pytest

from conftest import assert_same_multiset, duck, duck_columns, spark_rows
from sparkmart.operators.columns import MISSING_VALUE_TOKENS
from sparkmart.plans import conflation, feeds, history, maps
from sparkmart.plans.market import data_services_extract, favorite_place_extract, retail_pois
from sparkmart.sources.tables import read_source

STATED = [
    ("poi_history", history.run_poi_history, history.POI_HISTORY_SQL),
    ("feed_delivery_delay", feeds.run_feed_delivery_delay, feeds.FEED_DELIVERY_DELAY_SQL),
    ("favorite_place_heatmap", maps.run_favorite_place_heatmap, maps.FAVORITE_PLACE_HEATMAP_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,fn,sql", STATED, ids=[c[0] for c in STATED])
def test_matches_sql(spark, data_dir, scale, name, fn, sql):
    folder = str(data_dir / scale)
    df = fn(spark, folder)
    assert df.columns == duck_columns(folder, sql)
    assert_same_multiset(spark_rows(df), duck(folder, sql))


def test_history_does_not_depend_on_the_loads(spark, small_dir):
    feed = read_source(spark, small_dir, "data_services")
    late, early = feed.where("poi_id % 3 = 0"), feed.where("poi_id % 3 <> 0 or poi_id % 2 = 0")
    kept = history.merge_poi_history(early, history.merge_poi_history(late))
    again = history.merge_poi_history(late, kept)
    assert_same_multiset(spark_rows(again), spark_rows(history.merge_poi_history(feed)))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_source_profile(spark, data_dir, scale):
    folder = str(data_dir / scale)
    tokens = {"", *MISSING_VALUE_TOKENS}
    expected = []
    for table in ("data_services", "australian_population"):
        df = read_source(spark, folder, table)
        rows = df.collect()
        for i, name in enumerate(df.columns):
            values = [r[i] for r in rows]
            present = [v for v in values if v is not None]
            texts = sum(isinstance(v, str) and v in tokens for v in present)
            expected.append((table, name, i + 1, len(rows), len(rows) - len(present), texts, len(set(present))))
    actual = feeds.source_profile(spark, folder, ["data_services", "australian_population"])
    assert_same_multiset(spark_rows(actual), expected)


def test_profile_of_an_empty_table(spark):
    empty = spark.createDataFrame([], "a string, b double")
    assert spark_rows(feeds.column_profile(empty, "t")) == [("t", "a", 1, 0, 0, 0, 0), ("t", "b", 2, 0, 0, 0, 0)]


PRICES = [
    ("$1.2m", 1_200_000), ("$ 650 000", 650_000), ("$650k", 650_000), ("From $500,000 - $550,000", 500_000),
    ("$1,234.99", 1_234), ("$500,0000", 500), ("$1.2345678M", 1_234_567), ("$5 m", 5), ("Auction", None),
    ("650000", None), ("", None), (None, None), ("$$7", 7), ("$1,200,000", 1_200_000), ("$0.5k", 500),
]


def test_asking_price(spark):
    df = spark.createDataFrame(PRICES, "price string, expected bigint")
    for price, expected, actual in df.select("*", history.asking_price(df.price)).collect():
        assert actual == expected, price


def test_listing_price_history(spark, sf_dir):
    table = read_source(spark, sf_dir, "australian_property")
    days = defaultdict(dict)
    for listing, day, price in table.select("listing_id", "RunDate", history.asking_price(table.price)).collect():
        if price is not None and day is not None and re.fullmatch(r"\d{4}-\d\d-\d\d", day):
            days[listing][day] = min(price, days[listing].get(day, price))
    expected = []
    for listing, prices in days.items():
        order = sorted(prices)
        changes = sum(prices[a] != prices[b] for a, b in zip(order, order[1:]))
        first, last = order[0], order[-1]
        expected.append(
            (listing, dt.date.fromisoformat(first), prices[first], dt.date.fromisoformat(last), prices[last], changes)
        )
    assert_same_multiset(spark_rows(history.run_listing_price_history(spark, sf_dir)), expected)


# ---------------------------------------------------------------- places

def metres(a, b):
    (lat, lng), (lat2, lng2) = ([math.radians(v) for v in p] for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lng2 - lng) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(h))


def places_by_hand(rows):
    """poi_id, place_id and size by comparing all rows of a name."""
    parent = {r.poi_id: r.poi_id for r in rows}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    named = defaultdict(set)
    for r in rows:
        usable = all(v is not None and v == v and v != 0 and abs(v) <= m for v, m in ((r.latitude, 90), (r.longitude, 180)))
        if usable and r.poi_name and r.poi_name.strip():
            named[conflation.composed_name(r.poi_name)].add((r.poi_id, r.latitude, r.longitude))
    for points in named.values():
        for a in points:
            for b in points:
                if a < b and metres(a[1:], b[1:]) <= 100:
                    low, high = sorted((root(a[0]), root(b[0])))
                    parent[high] = low
    groups = defaultdict(int)
    for i in parent:
        groups[root(i)] += 1
    return [(i, root(i), groups[root(i)]) for i in parent]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_poi_conflation(spark, data_dir, scale):
    feed = read_source(spark, str(data_dir / scale), "data_services")
    assert_same_multiset(spark_rows(conflation.poi_conflation(feed)), places_by_hand(feed.collect()))


def test_chained_places_and_the_date_line(spark):
    step = 0.0008
    rows = [(i, "Kopi  Kita" if i % 2 else "kopi\tkita ", 10 + i * step, 110.0) for i in range(1, 41)]
    rows += [(50, "Pulau", 5.0, 179.9999), (51, "pulau", 5.0, -179.9999), (52, "lain", 5.0, 180.0), (53, None, 5.0, 180.0)]
    rows += [(54, "Café", 1.0, 1.0), (55, "CAFÉ", 1.0, 1.0), (56, "nol", 0.0, 1.0), (57, "nol", 0.0, 1.0)]
    feed = spark.createDataFrame(rows, "poi_id bigint, poi_name string, latitude double, longitude double")
    assert_same_multiset(spark_rows(conflation.poi_conflation(feed)), places_by_hand(feed.collect()))


# ---------------------------------------------------------------- boundaries

def rings_of(wkt):
    polygons = re.findall(r"\(\([^()]*\)(?:\s*,\s*\([^()]*\))*\)", wkt or "")
    return [
        [[tuple(Fraction(v) for v in p.split()) for p in ring.split(",")] for ring in re.findall(r"\(([^()]+)\)", polygon)]
        for polygon in polygons
    ]


def place_in_ring(ring, x, y):
    """1 inside, 0 on the boundary, -1 outside."""
    inside = False
    for (x1, y1), (x2, y2) in zip(ring, ring[1:]):
        side = (x2 - x1) * (y - y1) - (x - x1) * (y2 - y1)
        if side == 0 and min(x1, x2) <= x <= max(x1, x2) and min(y1, y2) <= y <= max(y1, y2):
            return 0
        if (y1 > y) != (y2 > y) and x < x1 + (y - y1) * (x2 - x1) / (y2 - y1):
            inside = not inside
    return 1 if inside else -1


def held(polygons, x, y):
    return any(place_in_ring(p[0], x, y) >= 0 and all(place_in_ring(h, x, y) <= 0 for h in p[1:]) for p in polygons)


def test_points_in_boundaries_with_holes_and_edges(spark):
    shapes = [
        (1, "POLYGON ((0 0, 3 1, 4 4, 1 3, 0 0), (1 1, 2 1, 2 2, 1 2, 1 1))"),
        (2, "MULTIPOLYGON (((0 0, 1 0, 1 1, 0 1, 0 0)), ((2 2, 3.3 2, 3.3 3.1, 2 3.1, 2 2)))"),
        (3, "POLYGON EMPTY"), (4, None), (5, "POLYGON ((0 0, 4 x, 4 4, 0 0))"), (6, ""),
    ]
    points = [(i / 10, j / 10) for i in range(-2, 44) for j in range(-2, 44)]
    found = maps.points_in_districts(
        spark.createDataFrame([*points, (float("nan"), 1.0), (None, 1.0)], "x double, y double"),
        spark.createDataFrame(shapes, "district_id bigint, geometry string"),
    )
    expected = [
        (x, y, i) for i, wkt in shapes[:2] for x, y in points
        if held(rings_of(wkt), Fraction(str(x)), Fraction(str(y)))
    ]
    assert_same_multiset(spark_rows(found), expected)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_district_market_map(spark, data_dir, scale):
    folder = str(data_dir / scale)
    places = favorite_place_extract(read_source(spark, folder, "favorite_place")).collect()
    pois = retail_pois(data_services_extract(read_source(spark, folder, "data_services"))).collect()
    expected = []
    for d in read_source(spark, folder, "district").collect():
        polygons = rings_of(d.geometry)
        corners = [p for polygon in polygons for p in polygon[0]]
        popular, inside = {}, set()
        for row, x, y in [(r, r.location_lng, r.location_lat) for r in places] + [(r, r.longitude, r.latitude) for r in pois]:
            if not corners or x is None or y is None or not min(corners)[0] <= x <= max(corners)[0]:
                continue
            if held(polygons, Fraction(str(x)), Fraction(str(y))):
                if "place_id" in row:
                    popular[row.place_id] = max(row.total_popular_time, popular.get(row.place_id, 0))
                else:
                    inside.add(row.poi_id)
        expected.append(
            (d.district_id, d.district_name, d.city, d.province, len(popular), sum(popular.values()), len(inside))
        )
    assert_same_multiset(spark_rows(maps.run_district_market_map(spark, folder)), expected)
