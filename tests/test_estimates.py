"""Tests that sketches and samples stay within their documented error bounds."""

from collections import Counter

import pytest

from ledgerloom.analytics import queries
from ledgerloom.analytics.sketches import find_heavy_hitters
from ledgerloom.dataset import Dataset
from ledgerloom.quality.quarantine import stratified_sample
from ledgerloom.quality.queries import audit_sample
from tests.compare import collect_sorted_rows, select

DATASETS = ["awkward", "medium", "empty"]


@pytest.mark.parametrize("tables", DATASETS)
def test_distinct_counts(spark, data_dirs, tables):
    expected = select(
        data_dirs[tables],
        """SELECT grain, if(grain = 'ALL', NULL, date_trunc(replace(grain, 'ALL', 'DAY'), transaction_date)::DATE),
                  count(*), count(DISTINCT nullif(account_id, '')), count(DISTINCT nullif(merchant_name, ''))
           FROM (SELECT *, unnest(['DAY', 'WEEK', 'MONTH', 'ALL']) AS grain FROM facts)
           WHERE _is_resolvable AND transaction_date IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    estimates = collect_sorted_rows(
        queries.approx_active_accounts(spark, data_dirs[tables])
    )
    for estimate, exact in zip(
        estimates, (tuple(row.values()) for row in expected), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


@pytest.mark.parametrize("tables", DATASETS)
def test_quantiles(spark, data_dirs, tables):
    expected = select(
        data_dirs[tables],
        """SELECT date_trunc('month', transaction_date)::DATE, transaction_type, list_sort(list(abs(_signed_amount)))
           FROM facts WHERE transaction_date IS NOT NULL AND _signed_amount IS NOT NULL
           GROUP BY 1, 2 ORDER BY 1, 2 NULLS FIRST""",
    )
    estimates = collect_sorted_rows(
        queries.approx_amount_quantiles(spark, data_dirs[tables])
    )
    for estimate, (month, txn_type, amounts) in zip(
        estimates, (row.values() for row in expected), strict=True
    ):
        count = len(amounts)
        assert (*estimate[:4], estimate[-1]) == (
            month,
            txn_type,
            count,
            amounts[0],
            amounts[-1],
        )
        for q, value in zip((0.5, 0.9, 0.99), estimate[4:7]):
            assert value in [
                amount
                for rank, amount in enumerate(amounts, 1)
                if abs(rank - q * count) <= 0.002 * count + 1
            ]


def assert_heavy_hitters(heavy_hitters, values):
    counts, total = Counter(values), len(values)
    assert {item for item, count in counts.items() if count >= 0.005 * total} <= {
        row.item for row in heavy_hitters
    }
    for row in heavy_hitters:
        assert row.total_rows == total and counts[row.item] >= 0.004 * total
        assert abs(row.approx_rows - counts[row.item]) <= 0.001 * total


@pytest.mark.parametrize("tables", DATASETS)
def test_heavy_hitters(spark, data_dirs, tables):
    heavy_hitters = queries.approx_heavy_hitters(spark, data_dirs[tables]).collect()
    rows = select(
        data_dirs[tables], "SELECT account_id, merchant_name FROM transactions"
    )
    for dimension in ("account_id", "merchant_name"):
        values = [row[dimension] for row in rows if row[dimension]]
        assert_heavy_hitters(
            [row for row in heavy_hitters if row.dimension == dimension], values
        )


def test_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 200 = 0 THEN 'in' WHEN id % 260 = 1 THEN 'out' ELSE string(id % 50000) END AS account_id"
    df = spark.range(0, 200_000, numPartitions=3).selectExpr(id_expr)
    assert_heavy_hitters(
        find_heavy_hitters(df, ("account_id",)).collect(),
        df.toArrow()["account_id"].to_pylist(),
    )


@pytest.mark.parametrize("tables", DATASETS)
def test_audit_sample_is_stratified_uniform_and_deterministic(spark, data_dirs, tables):
    strata = select(
        data_dirs[tables],
        """SELECT load_date, resolvable, list(_source_row_number ORDER BY _source_row_number)
           FROM (SELECT load_date, _source_row_number, bool_or(_is_resolvable) AS resolvable FROM facts GROUP BY ALL)
           GROUP BY 1, 2""",
    )
    sample = audit_sample(spark, data_dirs[tables]).collect()
    in_first_half = []
    for load_date, resolvable, row_nums in (stratum.values() for stratum in strata):
        sampled = [
            row
            for row in sample
            if (row.load_date, row.resolvable) == (load_date, resolvable)
        ]
        assert (
            len({row._source_row_number for row in sampled} & set(row_nums))
            == len(sampled)
            == min(20, len(row_nums))
        )
        assert {(row.stratum_rows, row.weight) for row in sampled} == {
            (len(row_nums), len(row_nums) / len(sampled))
        }
        if len(row_nums) >= 100:
            in_first_half += [
                row._source_row_number < row_nums[len(row_nums) // 2] for row in sampled
            ]
    assert (
        abs(sum(in_first_half) - len(in_first_half) / 2)
        <= 2 * len(in_first_half) ** 0.5
    )

    data = Dataset(spark, data_dirs[tables])
    assert set(
        stratified_sample(data.transactions.repartition(7), data.codes).collect()
    ) == set(sample)
