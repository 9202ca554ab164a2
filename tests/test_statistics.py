"""Sketch-based estimates stay within their documented error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from cinetill.jobs import quality
from tests.support import run_sql


@pytest.fixture(params=["sample_shop", "messy_shop", "empty_shop"])
def shop(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_monthly_reach_is_within_tolerance(spark, shop):
    exact = run_sql(
        shop,
        """SELECT strftime(orderdate, '%Y%m') AS month, grouping(creditcardtype) = 1,
                  coalesce(creditcardtype, 'ALL'), count(*),
                  count(DISTINCT city), count(DISTINCT customerid)
           FROM shop_orders JOIN customers USING (customerid)
           WHERE orderdate IS NOT NULL AND creditcardtype IS NOT NULL
           GROUP BY month, ROLLUP (creditcardtype)""",
    ).fetchall()
    estimated = quality.approx_monthly_reach(spark, shop).collect()
    for row, expected in zip(sorted(estimated), sorted(exact), strict=True):
        assert row[:4] == expected[:4]
        assert row[4:] == pytest.approx(expected[4:], rel=0.02)


def test_approx_percentiles_are_observed_values_within_rank_error(spark, shop):
    groups = run_sql(
        shop,
        """SELECT status IS NULL, list_sort(list(totalamount))
           FROM shop_orders WHERE totalamount IS NOT NULL GROUP BY ALL""",
    ).fetchall()
    rows = quality.approx_order_histograms(spark, shop).orderBy("pct").collect()
    assert len(rows) == 99 * len(groups)
    for is_cart, amounts in groups:
        group_rows = [row for row in rows if row.is_cart == is_cart]
        assert [row.amount for row in group_rows] == sorted(
            row.amount for row in group_rows
        )
        for row in group_rows:
            rank = row.n * row.pct / 100
            tolerance = row.n / 1000 + 1
            assert row.n == len(amounts) and row.amount in amounts
            assert (
                bisect_left(amounts, row.amount) - tolerance
                <= rank
                <= bisect_right(amounts, row.amount) + tolerance
            )


def assert_common_values(rows, exact_counts: dict[int, int]) -> None:
    total = sum(exact_counts.values())
    assert {key for key, n in exact_counts.items() if n >= 0.002 * total} <= {
        row.common_id for row in rows
    }
    for row in rows:
        assert row.n == total and exact_counts[row.common_id] >= 0.001 * total
        assert abs(row.count_estimate - exact_counts[row.common_id]) <= 0.001 * total


def test_common_values_include_frequent_ids_and_exclude_rare_ids(spark, shop):
    rows = quality.approx_common_values(spark, shop).collect()
    for qualified_name in (
        "orderdetail.prod_id",
        "shop_orders.customerid",
        "credits.personid",
    ):
        table, column = qualified_name.split(".")
        exact_counts = run_sql(
            shop,
            f"SELECT {column}, count(*) FROM {table} WHERE {column} IS NOT NULL GROUP BY 1",
        )
        assert_common_values(
            [row for row in rows if row.column_name == qualified_name],
            dict(exact_counts.fetchall()),
        )
