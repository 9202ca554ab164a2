"""Top-down forecast of next quarter's demand: a seasonal total, allocated by recent sales share.

Most products' sales are too sparse to estimate seasonality, so it is estimated for the whole shop.
The model for a product's share is selected by backtesting candidates on past quarters.
"""

from collections.abc import Mapping
from datetime import date
from itertools import product
from statistics import median
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cinetill.operators.sales import select_sold_lines
from cinetill.plans.lineage import materialize

# Quarters are indexed backwards: 0 is the last complete one, and -1 the one to forecast.
NEXT_QUARTER = -1

# Backtest on the last complete quarter and on the quarter one year before the forecast quarter.
TEST_QUARTERS = (0, 3)


class DemandModel(NamedTuple):
    """Allocates demand by a product's share of ``measure``, with exponential ``decay`` per quarter.

    ``discount`` units are subtracted from the expected demand: sales are lumpy, so the median,
    which minimizes absolute error, is below the mean.
    """

    measure: str
    decay: float
    discount: float

    def forecast(
        self, quarter: int, total_units: float, totals: Mapping[int, Row]
    ) -> Column:
        """Build the aggregate that forecasts a product's ``quarter`` from its earlier quarters."""
        lag = F.col("quarter") - quarter
        weighted_product_sales = F.sum(
            F.when(lag > 0, F.col(self.measure) * F.pow(F.lit(self.decay), lag))
        )
        past_totals = {
            q: row[self.measure] for q, row in sorted(totals.items()) if q > quarter
        }
        weighted_total_sales = sum(
            amount * self.decay ** (q - quarter) for q, amount in past_totals.items()
        )
        expected_units = (
            F.try_divide(weighted_product_sales, F.lit(weighted_total_sales))
            * total_units
        )
        # Round to three decimals to remove floating-point noise that depends on summation order.
        return (
            F.rint(F.greatest(expected_units - self.discount, F.lit(0.0)) * 1000) / 1000
        )


CANDIDATE_MODELS = [
    DemandModel(*m)
    for m in product(("lines", "units"), (0.4, 0.6, 0.8), (0, 0.75, 1.5))
]


def quarterly_sales(orders: DataFrame, lines: DataFrame, start: date) -> DataFrame:
    """Count each product's units and order lines per three months before the month of ``start``."""
    month_start = start.replace(day=1)
    months_ago = (
        (start.year - F.year("orderdate")) * 12 + start.month - F.month("orderdate")
    )
    return (
        select_sold_lines(orders.filter(F.col("orderdate") < month_start), lines)
        .groupBy("prod_id", F.floor((months_ago - 1) / 3).alias("quarter"))
        .agg(F.sum("quantity").alias("units"), F.count("*").alias("lines"))
    )


def forecast_demand(history: DataFrame, products: DataFrame) -> DataFrame:
    """Compute ``last_units`` and a ``forecast`` for every product from its ``quarterly_sales``."""
    # Partition by product so that only one task holds its aggregation state for all the candidates.
    history = materialize(
        history.join(products, "prod_id", "left_semi").repartition("prod_id")
    )
    sum_exprs = [F.sum(measure).alias(measure) for measure in ("units", "lines")]
    totals = {
        row["quarter"]: row
        for row in history.groupBy("quarter").agg(*sum_exprs).collect()
    }
    model = _select_best_model(history, totals)
    forecasts = history.groupBy("prod_id").agg(
        _sum_quarter_units(0).alias("last_units"),
        model.forecast(NEXT_QUARTER, _forecast_total_units(totals), totals).alias(
            "forecast"
        ),
    )
    return products.select("prod_id").join(forecasts, "prod_id", "left").fillna(0)


def _select_best_model(history: DataFrame, totals: Mapping[int, Row]) -> DemandModel:
    """Backtest all candidates in one pass and return the one with the lowest absolute error."""
    test_quarters = [quarter for quarter in TEST_QUARTERS if quarter in totals]
    if not test_quarters:
        return CANDIDATE_MODELS[0]

    def absolute_error(model: DemandModel) -> Column:
        return sum(
            F.abs(model.forecast(q, totals[q]["units"], totals) - _sum_quarter_units(q))
            for q in test_quarters
        )

    product_errors = history.groupBy("prod_id").agg(
        F.array(*map(absolute_error, CANDIDATE_MODELS)).alias("errors")
    )
    total_errors = product_errors.select(
        [F.sum(F.col("errors")[i]) for i in range(len(CANDIDATE_MODELS))]
    ).first()
    return min(zip((round(error, 3) for error in total_errors), CANDIDATE_MODELS))[1]


def _forecast_total_units(totals: Mapping[int, Row]) -> float:
    """Forecast total units by scaling recent quarters with seasonal ratios from earlier years.

    Medians across years and quarters make the result robust to outliers such as a bulk order.
    """
    units = {quarter: row["units"] for quarter, row in totals.items()}
    estimates = []
    for recent_quarter in units.keys() & range(3):
        seasonal_lags = range(4, max(units) + 1, 4)
        ratios = [
            units[NEXT_QUARTER + lag] / units[recent_quarter + lag]
            for lag in seasonal_lags
            if {NEXT_QUARTER + lag, recent_quarter + lag} <= units.keys()
        ]
        if ratios:
            estimates.append(units[recent_quarter] * median(ratios))
    return median(estimates) if estimates else units.get(0, 0)


def _sum_quarter_units(quarter: int) -> Column:
    return F.sum(F.when(F.col("quarter") == quarter, F.col("units")).otherwise(0))
