"""Check approximate results and samples against exact counts to verify their documented bounds."""

import math
from collections import Counter
from itertools import combinations

import pytest

from tests.support import query_duckdb, collect_rows, write_tables
from tests.tangled import generate_dirty_tables
from vouchline import Tables, locations
from vouchline.operators.relational import union_all
from vouchline.reports import estimates
from vouchline.reports.finance import sample_payouts_for_audit
from vouchline.statements import render_sql

COMPLETED_TRIPS_SQL = "$described_trips WHERE is_completed AND region_id IS NOT NULL AND fk_driver_id IS NOT NULL"


@pytest.fixture(scope="module", params=["realistic", "tangled", "empty"])
def folder(request, data_dir, tmp_path_factory):
    if request.param == "realistic":
        return data_dir / "sf0.1"
    return write_tables(
        tmp_path_factory.mktemp("tables"),
        **(generate_dirty_tables(2) if request.param == "tangled" else {}),
    )


def exact(folder, query: str) -> list[tuple]:
    return query_duckdb(folder, render_sql(query))[1]


def test_active_driver_estimates_are_within_five_percent_at_every_grain(spark, folder):
    expected = exact(
        folder,
        f"""SELECT region_id, date_trunc('week', dt_start_local_at)::DATE, count(*), count(DISTINCT fk_driver_id)
            FROM {COMPLETED_TRIPS_SQL} AND dt_start_local_at IS NOT NULL GROUP BY CUBE (1, 2) HAVING count(*) > 0""",
    )
    estimated = collect_rows(estimates.estimate_active_drivers(spark, folder))
    actual = {
        (region, week): [row_count, driver_count, grain]
        for grain, region, week, row_count, driver_count in estimated
    }
    assert len(actual) == len(expected)
    for region, week, row_count, driver_count in expected:
        grain = (
            "_".join(
                name for name, value in (("region", region), ("week", week)) if value
            )
            or "all"
        )
        assert actual[region, week] == [
            row_count,
            pytest.approx(driver_count, rel=0.05, abs=2),
            grain,
        ]


def test_estimates_stay_accurate_beyond_sketch_capacity_and_ignore_duplicates(
    spark, source
):
    # 300,000 drivers work in one region and 200,000 in another; 100,000 of them work in both.
    trips_df = spark.range(500_000).selectExpr(
        "if(id < 300000, id, id - 100000) AS fk_driver_id",
        "if(id < 300000, 1L, 2L) AS fk_region_id",
        "4L AS fk_end_state_id",
        "date_add(DATE '2024-04-01', int(id % 5)) AS dt_start_local_at",
    )
    base_inputs = source()
    inputs, duplicated_inputs = (
        {**base_inputs, "trips": union_all(base_inputs["trips"], *[trips_df] * copies)}
        for copies in (1, 2)
    )
    estimated = collect_rows(estimates.estimate_active_drivers(spark, inputs))
    assert [row[-1] for row in estimated[:3]] == pytest.approx(
        [400_000, 300_000, 200_000], rel=0.05
    )
    assert [
        row[-1]
        for row in collect_rows(
            estimates.estimate_active_drivers(spark, duplicated_inputs)
        )
    ] == [row[-1] for row in estimated]
    ((*_, overlap),) = collect_rows(estimates.estimate_region_overlap(spark, inputs))
    assert overlap == pytest.approx(100_000, abs=0.02 * 400_000)


def test_frequent_codes_stay_accurate_beyond_sketch_capacity(spark):
    code_expr = "CASE WHEN id % 500 = 0 THEN 'heavy' WHEN id % 1010 = 1 THEN 'rare' ELSE string(id) END"
    applications_df = spark.range(500_000).selectExpr(
        "id AS sk_applicantdetail", f"{code_expr} AS ds_driver_invitation_code"
    )
    actual = collect_rows(
        estimates.estimate_frequent_codes(spark, {"applications": applications_df})
    )
    assert actual == [("heavy", pytest.approx(1000, abs=500), 500_000)]


def test_delay_quantiles_are_observed_values_within_rank_error(spark, folder):
    expected = exact(
        folder,
        """SELECT region_id, list(floor((epoch_us(tm_loaded_utc_at) - epoch_us(tm_start_utc_at)) / 1e6))
           FROM $described_trips WHERE region_id IS NOT NULL AND tm_start_utc_at IS NOT NULL GROUP BY 1 ORDER BY 1""",
    )
    for actual, (region, delays) in zip(
        collect_rows(estimates.estimate_load_delay(spark, folder)),
        expected,
        strict=True,
    ):
        assert actual[:3] == (
            region,
            len(delays),
            sum(delay > 345_600 for delay in delays),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), actual[3:], strict=True):
            assert estimate in delays
            assert (
                sum(delay < estimate for delay in delays)
                <= (quantile + 0.002) * len(delays) + 1
            )
            assert (
                sum(delay <= estimate for delay in delays)
                >= (quantile - 0.002) * len(delays) - 1
            )


def test_frequent_codes_include_all_heavy_hitters_and_exclude_rare_codes(spark, folder):
    codes = exact(
        folder, "SELECT lower(trim(ds_driver_invitation_code, ' ')) FROM applications"
    )
    counts = Counter(code for (code,) in codes if code)
    actual = collect_rows(estimates.estimate_frequent_codes(spark, folder))
    assert {code for code in counts if counts[code] >= 0.002 * counts.total()} <= {
        code for code, _, _ in actual
    }
    for code, estimate, total in actual:
        assert total == counts.total()
        assert counts[code] >= 0.001 * total >= abs(estimate - counts[code])


def test_region_overlap_is_within_two_percent_of_the_union(spark, folder):
    driver_lists = exact(
        folder,
        f"SELECT region_id, list(fk_driver_id) FROM {COMPLETED_TRIPS_SQL} GROUP BY 1 ORDER BY 1",
    )
    drivers = {region: set(keys) for region, keys in driver_lists}
    actual = collect_rows(estimates.estimate_region_overlap(spark, folder))
    assert [row[:2] for row in actual] == list(combinations(drivers, 2))
    for a, b, count_a, count_b, overlap in actual:
        assert (count_a, count_b) == pytest.approx(
            (len(drivers[a]), len(drivers[b])), rel=0.05, abs=2
        )
        assert abs(overlap - len(drivers[a] & drivers[b])) <= max(
            2, 0.02 * len(drivers[a] | drivers[b])
        )


def test_audit_sample_is_stratified_by_region_and_independent_of_row_order(
    spark, folder
):
    region_sizes = dict(
        exact(
            folder,
            "SELECT region_id, count(*) FROM bonus_requests WHERE category = 'referral' GROUP BY 1",
        )
    )
    sample = collect_rows(sample_payouts_for_audit(spark, folder))
    sample_sizes = Counter(row[1] for row in sample)
    assert sample_sizes == {
        region: math.ceil(size / 50) for region, size in region_sizes.items()
    }
    assert all(
        row[5:] == (region_sizes[row[1]], region_sizes[row[1]] / sample_sizes[row[1]])
        for row in sample
    )
    repartitioned_df = Tables(spark, folder).bonus_requests.repartition(5)
    assert (
        collect_rows(
            sample_payouts_for_audit(
                spark, locations(folder, bonus_requests=repartitioned_df)
            )
        )
        == sample
    )


def test_audit_sample_is_uniform_across_the_ledger(spark, source):
    inputs = source(
        bonus_requests=[
            {"id": key, "region_id": "lima", "category": "referral"}
            for key in range(8000)
        ]
    )
    samples = [
        {
            row[0]
            for row in collect_rows(
                sample_payouts_for_audit(spark, inputs, one_in=10, seed=seed)
            )
        }
        for seed in (0, 1)
    ]
    assert all(
        160 <= count <= 240
        for count in Counter(key // 2000 for key in samples[0]).values()
    )
    assert len(samples[0] & samples[1]) < 160
