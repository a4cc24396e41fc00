import pytest
from comparing import assert_same_rows

from runway.plans import airports as AP
from runway.plans import weather as WX

AIRPORT_CASES = [
    ("airport_class_counts", AP.AIRPORT_CLASS_COUNTS_SQL),
    ("state_stress_index", AP.STATE_STRESS_INDEX_SQL),
    ("state_network_profile", AP.STATE_NETWORK_PROFILE_SQL),
    ("top_states_by_stress", AP.TOP_STATES_BY_STRESS_SQL),
    ("state_density_risk", AP.STATE_DENSITY_RISK_SQL),
    ("city_hub_spread", AP.CITY_HUB_SPREAD_SQL),
    ("top_cities_by_spread", AP.TOP_CITIES_BY_SPREAD_SQL),
    ("median_longitude_deviation", AP.MEDIAN_LONGITUDE_DEVIATION_SQL),
    ("top_states_by_airports", AP.TOP_STATES_BY_AIRPORTS_SQL),
    ("top_states_by_latitude", AP.TOP_STATES_BY_LATITUDE_SQL),
    ("airport_state_counts", AP.AIRPORT_STATE_COUNTS_SQL),
    ("airports_dedup_by_code", AP.AIRPORTS_DEDUP_BY_CODE_SQL),
]

WEATHER_CASES = [
    ("airport_climate", WX.AIRPORT_CLIMATE_SQL),
    ("airport_monthly_weather", WX.AIRPORT_MONTHLY_WEATHER_SQL),
    ("monthly_weather", WX.MONTHLY_WEATHER_SQL),
    ("top_weather_airports", WX.TOP_WEATHER_AIRPORTS_SQL),
    ("weather_silver", WX.WEATHER_SILVER_SQL),
    ("delay_by_weather_band", WX.DELAY_BY_WEATHER_BAND_SQL),
]


@pytest.mark.parametrize("name,sql", AIRPORT_CASES)
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_airport_reports(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(getattr(AP, name)(spark, d), d, sql)


@pytest.mark.parametrize("name,sql", WEATHER_CASES)
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_weather_reports(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(getattr(WX, name)(spark, d), d, sql)


def test_airport_class_is_case_sensitive(spark):
    from runway.functions.flights import airport_class
    rows = spark.createDataFrame([("X international airport",), ("Y International Airport",),
                                  ("Z Municipal Airport",)], "airport string")
    got = [r[0] for r in rows.select(airport_class("airport")).collect()]
    assert got == ["Other_Major_Hub", "Major_International", "Regional_Spoke"]


def test_dedup_keep_variants(spark):
    # Keys a, a, b at positions 1, 2, 3: first keeps 1, 3; last keeps 2, 3; none keeps 3.
    df = spark.createDataFrame([("a", "1", "c", "S", "USA", 1.0, 1.0), ("a", "2", "c", "S", "USA", 1.0, 1.0),
                                ("b", "3", "c", "S", "USA", 1.0, 1.0)],
                               "iata_code string, airport string, city string, state string, country string, "
                               "latitude double, longitude double")
    pick = lambda keep: sorted(r.airport for r in AP.airports_dedup_by_code_from(df, keep).collect())
    assert pick("first") == ["1", "3"]
    assert pick("last") == ["2", "3"]
    assert pick("none") == ["3"]


def test_unknown_measure_raises(spark, small_dir):
    with pytest.raises(ValueError):
        WX.airport_monthly_weather(spark, small_dir, measure="humidity")
