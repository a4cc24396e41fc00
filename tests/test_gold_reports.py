from comparing import assert_same_rows
from runway.plans import warehouse as W
from runway.plans import warehouse_sql as WS


def test_gold_tables_match_sql(spark, small_dir):
    g = W.gold_from_sources(spark, small_dir)
    assert_same_rows(W.silver_from_sources(spark, small_dir), small_dir, WS.SILVER_FLIGHTS_SQL)
    assert_same_rows(g["dim_date"], small_dir, WS.DIM_DATE_SQL)
    assert_same_rows(g["dim_airline"], small_dir, WS.DIM_AIRLINE_SQL)
    assert_same_rows(g["dim_airport"], small_dir, WS.DIM_AIRPORT_SQL)
    assert_same_rows(g["dim_plane"], small_dir, WS.DIM_PLANE_SQL)
    assert_same_rows(g["fact_flights"], small_dir, WS.FACT_FLIGHTS_SQL)


def test_gold_on_odd_rows(spark, odd_dir):
    g = W.gold_from_sources(spark, odd_dir)
    assert_same_rows(g["fact_flights"], odd_dir, WS.FACT_FLIGHTS_SQL)
    assert_same_rows(g["dim_airline"], odd_dir, WS.DIM_AIRLINE_SQL)
    ids = g["fact_flights"].agg({"fact_id": "count"}).first()[0]
    assert ids == g["fact_flights"].select("fact_id").distinct().count()
