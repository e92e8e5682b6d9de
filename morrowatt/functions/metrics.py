"""Forecast error metrics as aggregate expressions.

Rows with a null forecast or actual are skipped. Percentage metrics also skip zero actuals, and divide by the signed
actual. A metric over no rows is null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from morrowatt.functions import ColumnOrName, as_column


def error(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the signed error per row, positive when the forecast is too high."""
    return as_column(forecast) - as_column(actual)


def percentage_error(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the absolute error per row as a percentage of the actual."""
    return F.try_divide(100 * F.abs(error(forecast, actual)), actual)


def mape(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the mean absolute percentage error."""
    return F.avg(percentage_error(forecast, actual))


def mae(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the mean absolute error."""
    return F.avg(F.abs(error(forecast, actual)))


def rmse(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the root mean squared error."""
    return F.sqrt(F.avg(F.pow(error(forecast, actual), 2)))


def bias_pct(forecast: ColumnOrName, actual: ColumnOrName) -> Column:
    """Return the mean signed error as a percentage of the actual."""
    return 100 * F.avg(F.try_divide(error(forecast, actual), actual))


def error_scores(
    forecast: ColumnOrName, actual: ColumnOrName, prefix: str = ""
) -> list[Column]:
    """Return the standard metrics ``mape``, ``mae_mw`` and ``bias_pct``, with ``prefix`` prepended to each name."""
    return [
        mape(forecast, actual).alias(f"{prefix}mape"),
        mae(forecast, actual).alias(f"{prefix}mae_mw"),
        bias_pct(forecast, actual).alias(f"{prefix}bias_pct"),
    ]


def approx_quantiles(value: ColumnOrName, **probabilities: float) -> list[Column]:
    """Estimate named quantiles from a single mergeable, bounded-size sketch, with a rank error of at most 0.05%."""
    quantiles = F.percentile_approx(
        as_column(value).cast("double"), list(probabilities.values()), 2000
    )
    return [quantiles[index].alias(name) for index, name in enumerate(probabilities)]
