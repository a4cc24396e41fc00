import datetime

import pytest
from comparing import assert_same_rows

from runway.plans import weather_gaps as G
from runway.sources import tables as T

DAY, NEXT = datetime.date(2023, 1, 1), datetime.date(2023, 1, 2)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_gap_fill_matches_sql(spark, request, folder):
    d = request.getfixturevalue(folder)
    assert_same_rows(G.weather_gap_fill(spark, d), d, G.WEATHER_GAP_FILL_SQL)


def test_gaps_come_from_the_nearest_measured_value(spark):
    def row(time, airport, tavg, prcp=None):
        return (time, tavg, None, None, prcp, None, None, None, None, airport)

    kinds = {"time": "date", "airport_id": "string"}
    weather = spark.createDataFrame(
        [row(DAY, "AAA", None), row(DAY, "BBB", None, 5.0), row(DAY, "CCC", 3.0), row(DAY, "CCC", 3.0), row(DAY, "LLL", None),
         row(NEXT, "BBB", 7.0), row(NEXT, "DDD", 8.0)],
        ", ".join(f"{c} {kinds.get(c, 'double')}" for c in T.WEATHER_COLUMNS))
    # BBB and DDD are equally far from AAA. CCC has a second, closer position. LLL has none.
    airports = spark.createDataFrame(
        [("AAA", 0.0, 0.0), ("BBB", 0.0, 1.0), ("DDD", 0.0, -1.0), ("CCC", 0.0, 50.0), ("CCC", 0.0, 3.0), ("LLL", 1.0, None)],
        "iata_code string, latitude double, longitude double")
    got = {(r.airport_id, r.time): (r.tavg, r.prcp, r.filled_count) for r in G.fill_weather_gaps(weather, airports).collect()}
    assert len(got) == 10
    assert got["AAA", DAY] == (3.0, 5.0, 2) and got["CCC", DAY] == (3.0, 5.0, 1)
    assert got["AAA", NEXT] == (7.0, None, 1) and got["CCC", NEXT] == (7.0, None, 1)
    assert got["LLL", DAY] == (None, None, 0) == got["LLL", NEXT]
