"""Helpers for column expressions over arrays."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)``, where a value that the result names many times is computed once."""
    return F.element_at(F.transform(F.array(value), then), 1)
