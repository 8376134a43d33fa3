"""Weather from other cities, forecasts at departure, repaired records and the best cuts, on rows made up for the tests."""

import datetime as dt
import itertools
import math
import random

from shiprisk import schemas
from shiprisk.operators import forecasts, nearest_weather, validation
from shiprisk.operators.repairs import repair_shipments
from shiprisk.plans import inputs
from shiprisk.sources import tables

DAY = dt.date(2025, 6, 10)


def at(hour, day=DAY):
    return dt.datetime.combine(day, dt.time(hour))


def test_the_nearest_city_with_weather_is_found_everywhere(spark):
    pick = random.Random(1)
    places = [(f"c{i:03d}", pick.uniform(-90, 90), pick.uniform(-180, 180)) for i in range(60)]
    places += [("pole", 90.0, 0.0), ("date line east", 10.0, 179.999), ("date line west", 10.0, -179.999),
               ("twin b", 50.0, 7.0), ("twin a", 50.0, 7.0), ("twin c", 50.001, 7.0), ("far out", 95.0, 0.0), ("nowhere", math.nan, 0.0)]
    dates = [DAY + dt.timedelta(days=i) for i in range(4)]
    severity = [(c, d, 1 + i % 5) for i, (c, _, _) in enumerate(places) for d in dates[:3] if pick.random() < 0.3 or c == "far out"]
    missing = [(c, d) for c, _, _ in places for d in dates if (c, d) not in {s[:2] for s in severity}] + [("unknown", DAY)]

    def km(a, b):
        (lat1, lon1), (lat2, lon2) = ([math.radians(v) for v in p] for p in (a, b))
        h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return 2 * 6371 * math.asin(math.sqrt(h))

    where = {c: (lat, lon) for c, lat, lon in places if -90 <= lat <= 90}
    expected = {}
    for city, date in missing:
        found = sorted((km(where[city], where[c]), c) for c, d, _ in severity if d == date and c != city and c in where) \
            if city in where else []
        if found:
            expected[city, date] = min(c for distance, c in found if distance <= found[0][0] + 0.001)
    rows = nearest_weather.nearest_with_weather(
        spark.createDataFrame(missing, "city string, date date"),
        spark.createDataFrame(severity, "city string, date date, weather_severity_score int"),
        spark.createDataFrame(places, schemas.LOCATIONS)).collect()
    assert len(rows) == len(expected) and {(r.city, r.date): r.weather_city for r in rows} == expected


def test_a_departure_is_scored_with_what_was_known(spark):
    # (id, arrival, wind): two arrive together, and one after the departure
    calls = [(1, at(6), 0.0, 0), (2, at(9), 70.0, 0), (3, at(9), 50.0, 0), (3, at(9), 0.0, 1), (4, at(15), 0.0, 0)]
    daily = spark.createDataFrame([(i, "Ulm", t, n, DAY, 0.0, wind, 20.0) for i, t, wind, n in calls],
                                  "fetch_id long, city string, fetched_at timestamp_ntz, day_index int, date date, "
                                  "precipitation_mm double, max_wind_kmh double, max_temp_c double")
    departures = [(5, "Ulm"), (6, "Ulm"), (9, "Ulm"), (14, "Ulm"), (15, "Ulm"), (14, "ulm"), (14, None)]
    shipments = spark.createDataFrame([(h, o, at(h), DAY) for h, o in departures],
                                      "hour int, origin string, event_timestamp timestamp_ntz, event_date date")
    rows = forecasts.forecast_at_departure(shipments, forecasts.forecast_periods(daily)).collect()
    assert sorted((r.hour, r.forecast_id, r.weather_severity_score, r.lead_hours) for r in rows) == [
        (6, 1, 1, 0.0), (9, 3, 4, 0.0), (14, 3, 4, 5.0), (15, 4, 1, 0.0)]
    evening = forecasts.evening_forecasts(daily)
    assert evening.count() == 0  # all arrived on the day itself


def test_repaired_records_need_no_repair(spark, small_dir):
    cities, routes = tables.locations(spark, small_dir), tables.routes(spark, small_dir)
    landed = inputs.shipments_ingested(spark, small_dir)
    once = repair_shipments(landed, cities, routes)
    assert {name for r in once.select("repairs").distinct().collect() for name in r.repairs} == {
        "city", "difficulty", "direction", "truck"}
    again = repair_shipments(once.drop("repairs"), cities, routes)
    assert again.where("size(repairs) > 0").count() == 0 and again.count() == landed.count()


def test_only_repairs_without_doubt(spark):
    cities = spark.createDataFrame([("Ulm", 0.0, 0.0), ("Graz", 0.0, 0.0), ("Bern", 0.0, 0.0), ("BERN", 0.0, 0.0)], schemas.LOCATIONS)
    routes = spark.createDataFrame([("Ulm", "Graz", 4), ("Graz", "Bern", 2)], schemas.ROUTES)
    given = [(" ulm", "GRAZ ", "trk7", None), ("Graz", "Ulm", "TRK-7", 9), ("bern", "Graz", "truck 7", 0), (None, "Graz", None, 3)]
    rows = [(f"{i}", at(1), DAY, t, o, d, level, 5, at(2)) for i, (o, d, t, level) in enumerate(given)]
    out = repair_shipments(spark.createDataFrame(rows, schemas.SHIPMENTS), cities, routes).orderBy("shipment_id").collect()
    assert [(r.origin, r.destination, r.truck_id, r.route_difficulty_index, r.repairs) for r in out] == [
        ("Ulm", "Graz", "TRK-7", 4, ["city", "difficulty", "truck"]), ("Ulm", "Graz", "TRK-7", 4, ["difficulty", "direction"]),
        ("bern", "Graz", "truck 7", 0, []), (None, "Graz", None, 3, [])]


def test_the_best_cuts_equal_those_of_all_pairs():
    pick = random.Random(3)
    for _ in range(60):
        points = [(pick.randint(5, 5 + pick.choice([2, 9])) / 5, pick.randint(0, 4) * 25) for _ in range(pick.randint(1, 40))]
        scores = sorted({x for x, _ in points})
        groups = [[y for x, y in points if x == s] for s in scores]

        def share(a, b):
            parts = [[y for x, y in points if low <= x < high] for low, high in ((-1, a), (a, b), (b, 99))]
            off = lambda ys: sum((y - sum(ys) / len(ys)) ** 2 for y in ys)
            return 1 - sum(off(p) for p in parts if p) / off([y for _, y in points])

        found = validation.best_cuts(scores, [len(g) for g in groups], [sum(g) for g in groups],
                                     [sum(y * y for y in g) for g in groups], (1.3, 1.7))
        if len(scores) < 3 or len({y for _, y in points}) == 1:
            assert found == (None,) * 4
            continue
        pairs = {(a, b): share(a, b) for a, b in itertools.combinations(scores[1:], 2)}
        best = min(p for p, s in pairs.items() if s >= max(pairs.values()) - 1e-9)
        assert found[:2] == best and math.isclose(found[2], pairs[best], abs_tol=1e-9)
        assert math.isclose(found[3], share(1.3, 1.7), abs_tol=1e-9)
