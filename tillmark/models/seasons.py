"""Forecasting of daily totals from a trend and monthly and day-of-week seasonality.

Spark aggregates invoice lines to daily totals, so the driver fits at most one row per calendar day.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from tillmark.operators.cleaning import dated_lines
from tillmark.schemas import BOOLEAN, DATE, DOUBLE, struct

QUARTER_DAYS = 91

# Days without sales are zero-filled, unless the gap is long enough to imply the shop was closed.
_MAX_GAP_DAYS = 28
_FIT_ITERATIONS = 4

_FORECAST_SCHEMA = struct(
    forecast_day=DATE,
    is_test=BOOLEAN,
    actual_revenue=DOUBLE,
    flat_revenue=DOUBLE,
    predicted_revenue=DOUBLE,
)


@dataclass(frozen=True)
class SeasonalModel:
    """A linear trend with multiplicative month and weekday factors."""

    intercept: float = 0.0
    slope: float = 0.0
    months: tuple[float, ...] = (1.0,) * 12
    weekdays: tuple[float, ...] = (1.0,) * 7

    @classmethod
    def fit(cls, totals: Mapping[date, float]) -> Self:
        """Fit the components to all finite `totals` by backfitting. Unseen months get factor 1.

        The trend uses medians so that it is robust to a few invoice lines with the wrong year.
        """
        observed = {
            day.toordinal(): total
            for day, total in totals.items()
            if np.isfinite(total)
        }
        if not observed or (scale := max(observed.values())) <= 0:
            return cls()
        days = _fill_date_gaps(sorted(observed))
        values = np.array([observed.get(day, 0.0) / scale for day in days.tolist()])
        periods = np.array(
            [12 * day.year + day.month - 1 for day in map(date.fromordinal, days)]
        )
        month_idx, weekday_idx = periods % 12, days % 7
        month_factors = np.ones(12)
        weekday_factors = np.ones(7)
        for _ in range(_FIT_ITERATIONS):
            factors = month_factors[month_idx] * weekday_factors[weekday_idx]
            intercept, slope = _fit_median_trend(days, periods, values, factors)
            trend = np.maximum(intercept + slope * days, 0)
            weekday_factors = _actual_to_expected_ratios(
                weekday_idx, values, trend * month_factors[month_idx], 7
            )
            weekday_factors /= weekday_factors.mean() or 1
            month_factors = _actual_to_expected_ratios(
                month_idx, values, trend * weekday_factors[weekday_idx], 12
            )
        return cls(
            scale * intercept,
            scale * slope,
            tuple(month_factors.tolist()),
            tuple(weekday_factors.tolist()),
        )

    def predict(self, day: date) -> float:
        """Predict the total for a day. The result is always finite and non-negative."""
        trend = max(self.intercept + self.slope * day.toordinal(), 0)
        factor = self.months[day.month - 1] * self.weekdays[day.toordinal() % 7]
        return float(np.nan_to_num(trend * factor))

    def coming_change(self) -> list[float]:
        """Return the log ratio of next to previous quarter seasonality per day of a leap year."""

        def get_quarter_factor(start: date) -> float:
            quarter = (start + timedelta(offset) for offset in range(QUARTER_DAYS))
            return max(np.mean([self.months[day.month - 1] for day in quarter]), 1e-6)

        start_dates = [date(2000, 1, 2) + timedelta(offset) for offset in range(366)]
        ratios = [
            get_quarter_factor(day) / get_quarter_factor(day - timedelta(QUARTER_DAYS))
            for day in start_dates
        ]
        return np.log(ratios).round(4).tolist()


def revenue_forecast(lines: DataFrame) -> DataFrame:
    """Forecast daily revenue for the last observed quarter (a backtest) and for the next quarter.

    Each quarter is forecast from all days before it. `flat_revenue`, the daily mean of the previous
    quarter, is the naive baseline.
    """
    daily_revenue = dated_lines(lines).groupBy("invoice_day").agg(F.sum("total_price"))
    totals, rows = dict(daily_revenue.collect()), []
    for is_test in (True, False) if totals else ():
        cutoff = max(totals).toordinal() - QUARTER_DAYS * is_test
        history = {
            day: total for day, total in totals.items() if day.toordinal() <= cutoff
        }
        recent_totals = [
            total
            for day, total in history.items()
            if day.toordinal() > cutoff - QUARTER_DAYS
        ]
        # Summation order affects the last digits, so round to float32 to make reruns reproducible.
        model = SeasonalModel.fit(
            {day: float(np.float32(total)) for day, total in history.items()}
        )
        for ordinal in range(cutoff + 1, cutoff + QUARTER_DAYS + 1):
            if 1 <= ordinal <= date.max.toordinal():
                day = date.fromordinal(ordinal)
                actual = totals.get(day, 0.0) if is_test else None
                baseline = sum(recent_totals) / QUARTER_DAYS
                rows.append((day, is_test, actual, baseline, model.predict(day)))
    records = [dict(zip(_FORECAST_SCHEMA.names, row)) for row in rows]
    table = pa.Table.from_pylist(records, to_arrow_schema(_FORECAST_SCHEMA))
    return lines.sparkSession.createDataFrame(table, _FORECAST_SCHEMA)


def evaluate_forecast(forecast: DataFrame) -> DataFrame:
    """Compute totals and mean absolute errors over the backtest days of a `revenue_forecast`."""
    return forecast.where("is_test").selectExpr(
        "sum(actual_revenue) AS actual_total",
        "sum(predicted_revenue) AS predicted_total",
        "avg(abs(predicted_revenue - actual_revenue)) AS mean_abs_error",
        "avg(abs(flat_revenue - actual_revenue)) AS flat_abs_error",
    )


def _fill_date_gaps(days: list[int]) -> np.ndarray:
    gaps = np.diff(days, append=days[-1] + 1)
    spans = np.where(gaps > _MAX_GAP_DAYS, 1, gaps)
    return np.concatenate([day + np.arange(span) for day, span in zip(days, spans)])


def _actual_to_expected_ratios(
    keys: np.ndarray, actual: np.ndarray, expected: np.ndarray, count: int
) -> np.ndarray:
    """Return `sum(actual) / sum(expected)` per key, or 1 where the denominator is not positive."""
    actual_sums, expected_sums = (
        np.bincount(keys, values, count) for values in (actual, expected)
    )
    return np.divide(
        actual_sums, expected_sums, out=np.ones(count), where=expected_sums > 0
    )


def _fit_median_trend(
    days: np.ndarray, periods: np.ndarray, values: np.ndarray, factors: np.ndarray
) -> tuple[float, float]:
    """Return the intercept and slope of the monthly levels, seasonally adjusted by `factors`.

    The slope uses year-over-year month pairs where available, as they share the same seasonality.
    """
    months, month_idx, day_counts = np.unique(
        periods, return_inverse=True, return_counts=True
    )
    midpoints = np.bincount(month_idx, days) / day_counts
    levels = _actual_to_expected_ratios(month_idx, values, factors, len(months))
    earlier = np.flatnonzero(np.isin(months + 12, months))
    later = np.searchsorted(months, months[earlier] + 12)
    if not len(earlier):
        earlier = np.arange(len(months) // 2)
        later = earlier + (len(months) + 1) // 2
    slopes = (levels[later] - levels[earlier]) / (midpoints[later] - midpoints[earlier])
    weights = np.minimum(day_counts[earlier], day_counts[later])
    slope = float(np.median(np.repeat(slopes, weights))) if len(slopes) else 0.0
    return float(np.median(np.repeat(levels - slope * midpoints, day_counts))), slope
