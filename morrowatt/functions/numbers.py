"""Lenient parsing of measures whose source type drifts between numeric and string."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, NumericType

from morrowatt.functions import ColumnOrName, as_column

# A decimal number with optional sign, exponent and surrounding spaces. A plain cast would also accept "12f" or "NaN".
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def to_finite_double(column: ColumnOrName, data_type: DataType) -> Column:
    """Cast a column of the given type to double, returning null unless the value is a finite decimal number."""
    value = as_column(column)
    if isinstance(data_type, IntegralType):
        return value.cast("double")
    if isinstance(data_type, NumericType):
        number = value.cast("double")
    else:
        text = value.cast("string")
        number = F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))
    return F.when(F.abs(number) < math.inf, number)
