"""Name matches, nearest POIs, column inclusions and live reports against comparisons of everything."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_multiset, duck, spark_rows
from sparkmart.plans import inclusions, incidents, name_match, nearby, runlog_sql
from sparkmart.plans.market import data_services_extract, favorite_place_extract, retail_pois
from sparkmart.sources.tables import read_source
from sparkmart.streaming import live


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_district_names(spark, data_dir, scale):
    folder = str(data_dir / scale)
    tidy = lambda name: re.sub(r"\s+", " ", (name or "").upper()).strip()
    written = Counter(tidy(r.district) for r in read_source(spark, folder, "survey_forms").collect())
    official = {tidy(r.district_name) for r in read_source(spark, folder, "district").collect()} - {""}
    expected = []
    for name, forms in written.items():
        if name:
            away = {o: edits(name, o) for o in official if abs(len(o) - len(name)) <= 2}
            least = min(away.values(), default=9)
            near = [(name, o, n, forms) for o, n in away.items() if n == least <= 2]
            expected += near or [(name, None, None, forms)]
    assert_same_multiset(spark_rows(name_match.run_district_name_match(spark, folder)), expected)


def test_short_and_long_names(spark):
    written = spark.createDataFrame([("A",), ("AB",), ("XYZ",), ("ÄB",), ("B" * 5000,), ("🎉B",)], "written_name string")
    official = spark.createDataFrame([("AB",), ("ABC",), ("C",)], "official_name string")
    found = {(r[0], r[1]): r[2] for r in spark_rows(name_match.match_names(written, official))}
    assert found == {("A", "AB"): 1, ("A", "C"): 1, ("AB", "AB"): 0, ("ÄB", "AB"): 1, ("🎉B", "AB"): 1}


def metres(a, b):
    lat, lng, to_lat, to_lng = map(math.radians, (*a, *b))
    h = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lng - lng) / 2) ** 2
    return 2 * 6_371_008.8 * math.asin(math.sqrt(min(h, 1.0)))


def latest(rows, key, lat, lng, at):
    spots = defaultdict(set)
    usable = [r for r in rows if r[lat] and r[lng] and abs(r[lat]) <= 90 and abs(r[lng]) <= 180]
    last = {}
    for r in usable:
        last[r[key]] = max(last.get(r[key], r[at]), r[at])
    for r in usable:
        if r[at] == last[r[key]]:
            spots[r[key]].add((r[lat], r[lng]))
    return spots


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nearest_pois(spark, data_dir, scale):
    folder = str(data_dir / scale)
    places, feed = (read_source(spark, folder, t) for t in ("favorite_place", "data_services"))
    busy = latest(favorite_place_extract(places).collect(), "place_id", "location_lat", "location_lng", "scraped_at")
    pois = latest(retail_pois(data_services_extract(feed)).collect(), "poi_id", "latitude", "longitude", "updated_at")
    expected = []
    for place, spots in busy.items():
        away = sorted((min(metres(a, b) for a in spots for b in there), poi) for poi, there in pois.items())
        expected += [(place, k, poi, round(d, 3)) for k, (d, poi) in enumerate(away[:5], 1)]
    found = nearby.run_nearest_retail_pois(spark, folder).withColumn("distance_m", F.round("distance_m", 3))
    assert expected and sorted(spark_rows(found)) == sorted(expected)


def test_nearest_points_beside_a_crowd_and_across_the_date_line(spark):
    rng = random.Random(4)
    crowd = [(i, -7.0 + rng.random() / 500, 112.0 + rng.random() / 500) for i in range(300)]
    same = [(1000 + i, 10.0, 179.9999) for i in range(40)]
    far = [(2000, -89.9, 5.0), (2001, 10.0, -179.9998), (2002, 10.0, 179.0), (2002, -7.0, 112.0)]
    points = [*crowd, *same, *far]
    spots = [(-7.001, 112.001), (-7.05, 112.0), (10.0, -179.9999), (90.0, 0.0), (0.5, -70.0)]
    expected = []
    for spot in spots:
        away = defaultdict(lambda: math.inf)
        for point, lat, lng in points:
            away[point] = min(away[point], metres(spot, (lat, lng)))
        expected += [(*spot, p, round(d, 3)) for p, d in sorted(away.items(), key=lambda x: (round(x[1], 6), x[0]))[:5]]
    frames = spark.createDataFrame(spots, "lat double, lng double"), spark.createDataFrame(points, "point long, lat double, lng double")
    found = nearby.nearest_points(*frames).withColumn("distance_m", F.round("distance_m", 3))
    assert sorted(spark_rows(found)) == sorted(expected)


def test_spots_search_few_groups_of_points(spark, monkeypatch):
    monkeypatch.setattr(nearby, "LAYOUT_SHARE", 1)
    monkeypatch.setattr(nearby, "GROUP_ROWS", 60)
    searched = []

    def staged_and_counted(df, name):
        out = staged(df, name)
        searched.extend(out.select(F.size("others")).collect() if name == "own-groups" else [])
        return out

    staged = nearby.staged
    monkeypatch.setattr(nearby, "staged", staged_and_counted)
    rng = random.Random(8)
    place = lambda: rng.choice([(rng.uniform(-8, -6), rng.uniform(110, 114)), (rng.gauss(-7, 0.01), rng.gauss(112, 0.01))])
    points = [(rng.randrange(500), *place()) for _ in range(600)]
    spots = [place() for _ in range(300)] + [(60.0, -70.0)]
    expected = []
    for spot in spots:
        away = defaultdict(lambda: math.inf)
        for point, lat, lng in points:
            away[point] = min(away[point], metres(spot, (lat, lng)))
        expected += [(*spot, p, round(d, 3)) for p, d in sorted(away.items(), key=lambda x: (x[1], x[0]))[:5]]
    frames = spark.createDataFrame(spots, "lat double, lng double"), spark.createDataFrame(points, "point long, lat double, lng double")
    found = nearby.nearest_points(*frames).withColumn("distance_m", F.round("distance_m", 3))
    assert sorted(spark_rows(found)) == sorted(expected)
    assert len(searched) == len(spots) and 0 < sum(r[0] for r in searched) < 5 * len(spots)


def test_column_inclusions(spark, scratch_dir):
    tables = {
        "users": ([(1, "a", None), (2, "b", None), (3, "", None)], "id long, code string, none string"),
        "orders": ([(1, "a", "x" * 99), (1, None, "y" * 99), (3, "b", None)], "user long, code string, note string"),
        "notes": ([("x" * 99, 3), ("y" * 99, 3), ("b", None), ("a", None), ("", None)], "text string, size long"),
    }
    columns = {}
    for table, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/{table}.parquet")
        for k, field in enumerate(schema.split(", ")):
            name, kind = field.split()
            columns[table, name] = kind, [r[k] for r in rows if r[k] is not None]
    expected = [
        (*a, *b, len(set(mine)), len(set(theirs)) == len(theirs))
        for a, (kind, mine) in columns.items()
        for b, (other, theirs) in columns.items()
        if a[0] != b[0] and kind == other and mine and set(mine) <= set(theirs)
    ]
    assert len(expected) > 5
    found = inclusions.column_inclusions(spark, scratch_dir, ["notes", "users", "orders", "users"])
    assert_same_multiset(spark_rows(found), expected)


LIVE = [
    ("dag_runs", live.stream_upstream_readiness, live.READINESS_SCHEMA, runlog_sql.UPSTREAM_READINESS_SQL),
    ("task_instances", live.stream_failure_incidents, live.INCIDENT_SCHEMA, incidents.FAILURE_INCIDENTS_SQL),
]


@pytest.mark.parametrize("table,start,schema,sql", LIVE, ids=[c[0] for c in LIVE])
def test_live_reports_are_corrected_by_late_rows(spark, small_dir, scratch_dir, table, start, schema, sql):
    source, folder = f"{scratch_dir}/source", f"{scratch_dir}/live"
    rows = read_source(spark, small_dir, table)
    late = F.pmod(F.xxhash64(rows.columns[0]), F.lit(3))
    for k in (2, 0, 1):
        rows.where(late == k).coalesce(1).write.mode("append").parquet(f"{source}/{table}.parquet")
        start(spark, source, folder).awaitTermination()
    start(spark, source, folder).awaitTermination()
    assert_same_multiset(spark_rows(live.current_report(spark, folder, schema)), duck(small_dir, sql))
