"""Let bindings for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once regardless of how often it is referenced.

    Inside a higher-order function, Spark re-evaluates any unbound expression for each array element,
    and copies even a plain binary column.
    """
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)
