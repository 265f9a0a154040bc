"""Estimates checked against exact answers computed in DuckDB."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.compare import duck
from twinfix.plans import approximate as ap
from twinfix.plans.report import BAND_PAIR_METRICS_SQL, PAIRS_SQL, SLICES_SQL, band_pair_metrics

AS_OF = dt.date(2024, 8, 1)


@pytest.fixture(params=["sf_small", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_sims_within_two_percent(spark, data_dir):
    exact = duck(data_dir).execute(
        "WITH " + SLICES_SQL + " SELECT month_start, period, count(DISTINCT accessid) FROM slices GROUP BY ALL"
    ).fetchall()
    got = {(r[0], r[1]): r[2] for r in ap.approx_distinct_reporting_sims(spark, data_dir, AS_OF).collect()}
    assert len(got) == len(exact)
    for m, p, n in exact:
        assert abs(got[(m, p)] - n) <= 0.02 * n


def test_quantiles_within_rank_bound(spark, data_dir):
    con = duck(data_dir)
    values = {}
    for m, d in con.execute(
        "WITH q AS (" + BAND_PAIR_METRICS_SQL + ") SELECT month_start, distance_miles FROM q "
        "WHERE distance_miles IS NOT NULL"
    ).fetchall():
        values.setdefault(m, []).append(d)
    got = {r[0]: (r[1], r[2]) for r in ap.approx_distance_quantiles(spark, data_dir, AS_OF).collect()}
    assert set(got) == set(values)
    for m, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, est in zip((0.5, 0.95), got[m]):
            ranks = [i + 1 for i, v in enumerate(vs) if abs(v - est) <= 1e-9 * max(1.0, abs(v))]
            assert ranks, "the estimate is one of the values"
            assert min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def test_band_pair_count_within_five_percent(spark, data_dir):
    exact = duck(data_dir).execute(
        "WITH " + PAIRS_SQL + " SELECT group_id, month_start, period, count(*) FROM pairs "
        "WHERE objectid_t1 > objectid_t2 GROUP BY ALL"
    ).fetchall()
    got = {(r[0], r[1], r[2]): r[3] for r in ap.approx_band_pair_count(spark, data_dir, AS_OF).collect()}
    for g, m, p, n in exact:
        assert abs(got.get((g, m, p), 0) - n) <= max(0.05 * n, 0.5), (g, m, p, n, got.get((g, m, p)))


def test_heavy_hitters_exact_shares(spark, data_dir):
    rows = duck(data_dir).execute(
        "SELECT accessid, count(*) / (SELECT count(*) FROM position_reports) AS s "
        "FROM position_reports GROUP BY 1"
    ).fetchall()
    must = {a for a, s in rows if s >= 0.01}
    share = dict(rows)
    got = {r[0]: r[1] for r in ap.approx_heavy_hitter_sims(spark, data_dir).collect()}
    assert must <= set(got)
    for a, s in got.items():
        assert share[a] >= 0.009 and abs(s - share[a]) <= 0.001


def test_sample_is_a_subset_of_plausible_size(spark, sf_small):
    population = band_pair_metrics(spark, sf_small, AS_OF)
    n = population.count()
    sample = ap.sampled_band_pairs(spark, sf_small, AS_OF)
    k = sample.count()
    sd = (n * 0.01 * 0.99) ** 0.5
    assert abs(k - 0.01 * n) <= 4 * sd + 1
    assert sample.subtract(population).count() == 0
    again = ap.sampled_band_pairs(spark, sf_small, AS_OF)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, sample.collect()))


def test_exact_estimates_match_reference_sql(spark, data_dir):
    from tests.compare import assert_same_rows

    con = duck(data_dir)
    assert_same_rows(ap.approx_band_pair_count(spark, data_dir, AS_OF), con, ap.APPROX_BAND_PAIR_COUNT_SQL)
    assert_same_rows(ap.approx_heavy_hitter_sims(spark, data_dir), con, ap.APPROX_HEAVY_HITTER_SIMS_SQL)
