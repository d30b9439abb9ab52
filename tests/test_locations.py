"""Outlying geolocation points against a plain statement of the rule."""

import math
from statistics import median

from marketfold.operators.features import geo_outliers

COLUMNS = "geolocation_zip_code_prefix int, geolocation_lat double, geolocation_lng double"


def _km(a, b):
    (lat1, lng1), (lat2, lng2) = ([math.radians(x) for x in p] for p in (a, b))
    half = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng1 - lng2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(half))


def test_outliers_equal_the_plain_rule(spark):
    points = [(1, -23.0 - i % 7 / 1000, -46.0 + i % 5 / 10000) for i in range(40)] + [(1, 40.0, -46.0)]
    points += [(2, -10.0, -50.0), (2, -12.0, -50.5)] + [(3, -5.0, -40.0)] * 4 + [(None, -1.0, -1.0)]
    rows = [*points, (3, None, -40.0), (4, None, None)]
    got = {r.zip_prefix: r for r in geo_outliers(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got.keys() == {1, 2, 3, 4, None}
    for zip_prefix, row in got.items():
        own = [p[1:] for p in points if p[0] == zip_prefix]
        assert row.n_points == sum(r[0] == zip_prefix for r in rows)
        if not own:
            assert row[2:] == (None, None, 0, None)
            continue
        centre = tuple(median(axis) for axis in zip(*own, strict=True))
        distances = [_km(p, centre) for p in own]
        assert (row.lat_median, row.lng_median) == centre
        assert row.n_outliers == sum(d > 100 for d in distances)
        assert math.isclose(row.max_distance_km, max(distances), abs_tol=1e-6)


def test_an_empty_file_still_lists_its_columns(spark):
    from marketfold.operators.profile import approx_profile_columns

    empty = spark.createDataFrame([], "a int, b string")
    got = sorted(map(tuple, approx_profile_columns({"t": empty}).collect()))
    assert got == [("t", "a", "int", 0, None, 0), ("t", "b", "string", 0, None, 0)]
