import datetime

import pytest
from comparing import assert_same_rows

from runway.plans import history as H
from runway.sources import tables as T


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
@pytest.mark.parametrize("name,sql", [("delay_history_features", H.DELAY_HISTORY_FEATURES_SQL),
                                      ("plane_history_build", H.PLANE_HISTORY_SQL)])
def test_history_matches_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(getattr(H, name)(spark, d), d, sql)


def _flights(spark, rows):
    """Made-up flights with the given columns; all others are null."""
    kinds = {"flight_date": "string", "airline": "string", "tail_number": "string", "dep_airport": "string",
             "arr_airport": "string", "manufacturer": "string", "model": "string"}
    schema = ", ".join(f"{c} {kinds.get(c, 'int')}" for c in T.FLIGHT_COLUMNS)
    return spark.createDataFrame([tuple(r.get(c) for c in T.FLIGHT_COLUMNS) for r in rows], schema)


def test_features_know_only_earlier_days_and_count_repeats_once(spark):
    def flight(day, delay, **more):
        return {"flight_date": day, "dep_airport": "AAA", "arr_airport": "BBB", "dep_delay": delay} | more

    rows = [flight("2023-01-01", 90), flight("2023-01-02", 10), flight("2023-01-02", 10), flight("2023-01-05", None),
            flight("2023-01-09", 500, airline="X"), flight("2023-01-09", 700, airline="X"), flight("2023-02-30", 1)]
    got = H.delay_history_from(_flights(spark, rows)).collect()
    assert len(got) == 5
    last = [r for r in got if r.flight_date == datetime.date(2023, 1, 9)]
    assert [(r.airport_flights, r.airport_avg_delay, r.route_flights) for r in last] == [(2, 10.0, 2)] * 2
    assert {(r.airline_flights, r.airline_avg_delay, r.plane_flights) for r in last} == {(0, None, 0)}


def test_attributes_that_return_form_a_new_version(spark):
    def flight(day, age):
        return {"flight_date": day, "tail_number": "N1", "manufacturer": "M", "model": "m", "aircraft_age": age}

    rows = [flight("2023-07-02", 9), flight("2023-01-01", 8), flight("2023-05-03", 8), flight("2023-05-03", 9),
            flight("2023-09-01", 8), flight("2023-10-01", None)]
    got = sorted((r.version, r.aircraft_age, str(r.valid_from), str(r.valid_to))
                 for r in H.plane_history_from(_flights(spark, rows)).collect())
    assert got == [(1, 8, "2023-01-01", "2023-07-01"), (2, 9, "2023-07-02", "2023-08-31"), (3, 8, "2023-09-01", "None")]
