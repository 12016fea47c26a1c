"""Subscription and product analytics as composable Spark DataFrame functions.

Operators take DataFrames (or a :class:`recurra.sources.tables.Tables` bundle) and
return lazy DataFrames; only model fitting and the writers run Spark jobs eagerly.
"""

__version__ = "0.1.0"
