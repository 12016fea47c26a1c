"""Typed, projected scans of the source tables.

Each table is read from ``<root>/<name>.parquet`` (a file or a Spark-written folder),
checked against its declared schema and cast to it. Reads are lazy: Catalyst prunes
columns and pushes filters into the Parquet scan of whatever an operator uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recurra.session import ensure_utc
from recurra.sources.schemas import SOURCE_SCHEMAS


class SchemaMismatch(ValueError):
    """A source column is missing or has a type that cannot be widened safely."""


_INTEGRAL_ORDER = [T.ByteType, T.ShortType, T.IntegerType, T.LongType]


def _compatible(found: T.DataType, declared: T.DataType) -> bool:
    if found == declared:
        return True
    if type(found) in _INTEGRAL_ORDER and type(declared) in _INTEGRAL_ORDER:
        return _INTEGRAL_ORDER.index(type(found)) <= _INTEGRAL_ORDER.index(type(declared))
    if isinstance(found, T.FloatType) and isinstance(declared, T.DoubleType):
        return True
    if isinstance(found, T.DecimalType) and isinstance(declared, T.DecimalType):
        return found.scale == declared.scale and found.precision <= declared.precision
    if isinstance(found, T.TimestampNTZType) and isinstance(declared, T.TimestampType):
        return True
    return False


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``, failing on missing or mistyped columns."""
    found = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in schema.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(found[field.name], field.dataType):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{table}: " + "; ".join(problems))
    return df.select(
        [
            F.col(f.name) if found[f.name] == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one source table with its declared schema."""
    ensure_utc(spark)
    return conform(spark.read.parquet(table_path(root, name)), SOURCE_SCHEMAS[name], name)


class Tables:
    """The seven source tables of one dataset folder, each read on first use.

    ``Tables.from_frames`` wraps DataFrames built elsewhere (tests, streams, an
    earlier job), conforming them to the declared schemas.
    """

    def __init__(self, spark: SparkSession, root: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root
        self._frames = dict(frames or {})
        ensure_utc(spark)

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        return cls(spark, None, {k: conform(v, SOURCE_SCHEMAS[k], k) for k, v in frames.items()})

    def restricted_to(self, company_ids: list) -> "Tables":
        """The same tables cut to a short list of accounts (a page), for per-account work.

        The list becomes an ``IN`` filter on ``companies.id`` and every
        ``company_id``, which Parquet scans can use to skip row groups.
        """
        ids = list(company_ids)
        frames = {}
        for name in SOURCE_SCHEMAS:
            df = self.get(name)
            if name == "companies":
                frames[name] = df.where(F.col("id").isin(ids))
            elif "company_id" in df.columns:
                frames[name] = df.where(F.col("company_id").isin(ids))
            else:
                frames[name] = df
        return Tables(self.spark, None, frames)

    def get(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.root is None:
                raise KeyError(f"table {name} was not supplied")
            self._frames[name] = read_table(self.spark, self.root, name)
        return self._frames[name]

    @cached_property
    def companies(self) -> DataFrame:
        return self.get("companies")

    @cached_property
    def users(self) -> DataFrame:
        return self.get("users")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.get("subscriptions")

    @cached_property
    def subscription_events(self) -> DataFrame:
        return self.get("subscription_events")

    @cached_property
    def product_events(self) -> DataFrame:
        return self.get("product_events")

    @cached_property
    def support_tickets(self) -> DataFrame:
        return self.get("support_tickets")

    @cached_property
    def marketing_spend(self) -> DataFrame:
        return self.get("marketing_spend")


def load_tables(spark: SparkSession, root: str) -> Tables:
    """All seven source tables under ``root``, read lazily with declared schemas."""
    return Tables(spark, root)
