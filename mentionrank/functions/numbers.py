"""Exact integer arithmetic for values that exceed double precision."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))
