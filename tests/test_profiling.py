import pytest
from comparing import assert_same_rows, duckdb_rows

from runway.plans import profiling as PR

CASES = [
    ("profile_schema", PR.PROFILE_SCHEMA_SQL),
    ("profile_describe", PR.PROFILE_DESCRIBE_SQL),
    ("profile_cardinality", PR.PROFILE_CARDINALITY_SQL),
    ("profile_domains", PR.PROFILE_DOMAINS_SQL),
    ("delay_histogram", PR.DELAY_HISTOGRAM_SQL),
    ("delay_kernel_density", PR.DELAY_KERNEL_DENSITY_SQL),
    ("box_stats", PR.BOX_STATS_SQL),
    ("duration_violin_stats", PR.DURATION_VIOLIN_STATS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES)
@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_profile_matches_sql(spark, request, folder, name, sql):
    d = request.getfixturevalue(folder)
    assert_same_rows(getattr(PR, name)(spark, d), d, sql, digits=8)


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_approx_cardinality_within_bounds(spark, request, folder):
    d = request.getfixturevalue(folder)
    exact = dict(duckdb_rows(d, PR.PROFILE_CARDINALITY_SQL)[1])
    for row in PR.approx_cardinality_profile(spark, d).collect():
        e = exact[row.column_name]
        if e < 100:
            assert row.approx_distinct == e, row
        else:
            assert abs(row.approx_distinct - e) <= 0.05 * e, row


def test_approx_percentiles_within_rank_error(spark, mid_dir):
    import math
    import duckdb
    con = duckdb.connect()
    got = PR.approx_delay_percentiles(spark, mid_dir).collect()
    assert got
    path = f"{mid_dir}/flight_records.parquet"
    qs = dict(zip(["p01", "p05", "p25", "p50", "p75", "p95", "p99"], PR.APPROX_QUANTILES))
    for row in got[:12]:
        vals = sorted(v for (v,) in con.execute(
            f"SELECT CAST({row.measure} AS DOUBLE) FROM '{path}' WHERE airline = ? AND {row.measure} IS NOT NULL",
            [row.airline]).fetchall())
        n = len(vals)
        assert n == row.n
        for name, q in qs.items():
            target = math.ceil(q * n)
            v = row[name]
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (row.airline, name)


def test_histogram_constant_measure(spark):
    vals = spark.createDataFrame([("m", 3.0), ("m", 3.0)], "measure string, value double")
    rows = sorted(PR.histogram_from(vals).collect(), key=lambda r: r.bin)
    assert len(rows) == 50
    assert rows[0].flight_count == 2 and rows[0].density is None
    assert rows[0].lower == rows[0].upper == 3.0
    assert sum(r.flight_count for r in rows[1:]) == 0
