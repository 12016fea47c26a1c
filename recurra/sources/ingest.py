"""Loading jobs: typed ingest with de-duplication and an ``as_of`` cut, and an all-or-nothing bulk load."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from recurra.functions.dates import AsOf
from recurra.sources.commits import new_run_id
from recurra.sources.schemas import PRIMARY_KEYS, SOURCE_SCHEMAS
from recurra.sources.tables import Tables, read_table, table_path

MANIFEST = "manifest"
MANIFEST_SCHEMA = "table_name string, row_count bigint, folder string"


def _late_rule(name: str, as_of: AsOf):
    """Rows whose own time lies after ``as_of``."""
    day = F.lit(as_of.day)
    ts = F.lit(as_of.ts)
    return {
        "companies": F.col("signup_date") > day,
        "users": F.col("created_at") > ts,
        "subscriptions": F.col("start_date") > day,
        "subscription_events": F.col("event_date") > day,
        "product_events": F.col("timestamp") > ts,
        "support_tickets": F.col("created_at") > ts,
        "marketing_spend": F.col("month") > day,
    }[name]


def deduplicate(name: str, df: DataFrame) -> DataFrame:
    """One row per first-column key, with ``_copies``, the number of rows that shared it.

    The usage log keeps the earliest received copy; other tables repeat exact copies.
    """
    key = PRIMARY_KEYS[name]
    cols = df.columns
    pick = F.min_by(F.struct(*cols), F.col("received_at")) if name == "product_events" else F.first(F.struct(*cols))
    kept = df.groupBy(key).agg(pick.alias("r"), F.count(F.lit(1)).alias("_copies"))
    return kept.select("r.*", "_copies")


# The usage log is range-partitioned on event time, written in one folder per UTC
# day and sorted by account inside each file: time-window filters then skip whole
# files through their timestamp statistics, and account filters skip row groups.
# Readers that conform to the declared schema ignore the ``event_day`` folder column.


def _spread(name: str, rows: DataFrame) -> DataFrame:
    if name != "product_events":
        return rows
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    return rows.repartitionByRange(parts, "timestamp")


def _writer(name: str, rows: DataFrame):
    if name != "product_events":
        return rows.write
    laid = rows.withColumn("event_day", F.to_date("timestamp")).sortWithinPartitions("event_day", "company_id", "user_id")
    return laid.write.partitionBy("event_day")


def ingest_source_tables(spark: SparkSession, source: str, target: str, as_of=None) -> DataFrame:
    """Read the seven tables with declared schemas, drop repeated keys and late rows, write typed tables.

    Each table is read, de-duplicated and written in one job; the counts are
    observed on the de-duplicated rows while they stream to the writer, so no
    table is scanned twice. ``target`` must not hold these tables yet: nothing is
    overwritten. Returns one row per table: rows_read, rows_duplicate, rows_late,
    rows_written.
    """
    as_of = AsOf.of(as_of)
    stats = []
    for name in SOURCE_SCHEMAS:
        raw = read_table(spark, source, name)
        kept = _spread(name, deduplicate(name, raw).withColumn("_late", _late_rule(name, as_of)))
        seen = Observation(f"ingest_{name}")
        # Observed above the range exchange, so its sampling pass is not counted.
        observed = kept.observe(
            seen,
            F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("read"),
            F.count(F.lit(1)).alias("kept"),
            F.count_if("_late").alias("late"),
        )
        _writer(name, observed.where(~F.col("_late")).drop("_late", "_copies")).parquet(table_path(target, name))
        m = seen.get
        read, kept_n, late = int(m["read"]), int(m["kept"]), int(m["late"])
        stats.append((name, read, read - kept_n, late, kept_n - late))
    return spark.createDataFrame(
        stats, "table_name string, rows_read bigint, rows_duplicate bigint, rows_late bigint, rows_written bigint"
    )


def read_manifest(spark: SparkSession, target: str) -> DataFrame | None:
    """The completion marker of a load: (table_name, row_count, folder), or None.

    Every attempt has its own marker, one file that appears whole or not at all. If two
    attempts were completed, the first by name counts for every reader.
    """
    try:
        markers = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{target.rstrip('/')}/attempt-*/{MANIFEST}")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    chosen = markers.agg(F.min("folder").alias("folder")).first()["folder"]
    return None if chosen is None else markers.where(F.col("folder") == chosen)


def load_once(spark: SparkSession, source: str, target: str, names=None) -> DataFrame:
    """Copy the source tables into ``target`` unless a complete load is already there.

    Each attempt writes every table into its own new folder under ``target`` and its
    manifest, with the row counts, last; that makes the load complete. A run that finds a
    complete attempt writes nothing. Whatever an interrupted attempt left, a half-written
    manifest included, is never read, and the next run loads into a fresh folder. Returns
    (table_name, row_count).
    """
    names = list(names or SOURCE_SCHEMAS)
    existing = read_manifest(spark, target)
    if existing is None:
        folder = f"{target.rstrip('/')}/attempt-{new_run_id()}"
        counts = []
        for name in names:
            out = table_path(folder, name)
            read_table(spark, source, name).write.parquet(out)
            counts.append((name, spark.read.parquet(out).count(), folder))
        spark.createDataFrame(counts, MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{folder}/{MANIFEST}")
        existing = read_manifest(spark, target)
    return existing.select("table_name", "row_count")


def read_loaded(spark: SparkSession, target: str) -> Tables:
    """The tables of a completed load; refuses a folder without its manifest."""
    manifest = read_manifest(spark, target)
    if manifest is None:
        raise FileNotFoundError(f"{target} holds no completed load")
    return Tables(spark, manifest.select("folder").first()["folder"])
