import pytest
from comparing import assert_same_rows

from runway.plans import flights as FL

CASES = [
    ("daily_mean_delay", FL.DAILY_MEAN_DELAY_SQL),
    ("rolling_mean_delay", FL.ROLLING_MEAN_DELAY_SQL),
    ("delay_band_counts", FL.DELAY_BAND_COUNTS_SQL),
    ("category_counts", FL.CATEGORY_COUNTS_SQL),
    ("calendar_counts", FL.CALENDAR_COUNTS_SQL),
    ("delay_crosstab", FL.DELAY_CROSSTAB_SQL),
    ("delay_cause_counts", FL.DELAY_CAUSE_COUNTS_SQL),
    ("delay_cause_means", FL.DELAY_CAUSE_MEANS_SQL),
    ("flight_date_parts", FL.FLIGHT_DATE_PARTS_SQL),
    ("airline_delay_ranking", FL.AIRLINE_DELAY_RANKING_SQL),
    ("cancellation_rate_by_carrier", FL.CANCELLATION_RATE_BY_CARRIER_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
def test_flight_report_matches_sql(spark, mid_dir, name, sql):
    assert_same_rows(getattr(FL, name)(spark, mid_dir), mid_dir, sql)


@pytest.mark.parametrize("name,sql", CASES)
def test_flight_report_on_odd_rows(spark, odd_dir, name, sql):
    assert_same_rows(getattr(FL, name)(spark, odd_dir), odd_dir, sql)


def test_bad_date_rows(spark, odd_dir):
    from runway.sources import tables as T
    assert_same_rows(FL.bad_date_rows_from(T.flight_records(spark, odd_dir)), odd_dir, FL.BAD_DATE_ROWS_SQL)


def test_rolling_window_counts_rows_not_days(spark):
    # 1..8, NULL, 10 on consecutive rows (dates with a gap): six NULLs, 4, 5, NULL, NULL.
    import datetime as dt
    days = [dt.date(2023, 1, d) for d in (1, 2, 3, 5, 6, 7, 9, 10, 11, 12)]
    values = [1.0, 2.0, 3.0, 4.0, 5.0, 6.0, 7.0, 8.0, None, 10.0]
    daily = spark.createDataFrame(list(zip(days, values)), "flight_date date, v double")
    out = FL.rolling_mean_from(daily, "flight_date", {"v": "r"}).orderBy("flight_date").collect()
    assert [r.r for r in out] == [None] * 6 + [4.0, 5.0, None, None]
