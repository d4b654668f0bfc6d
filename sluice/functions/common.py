"""Small helpers for building Column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and hand it to ``body`` as a lambda variable.

    Reusing a Column object copies its whole expression tree at every use;
    for a large expression used several times (address formatting, field
    matching) binding it once keeps the plan small and the work single.
    """
    return F.element_at(F.transform(F.array(value), body), 1)
