"""Stream the usage log into a clean event table, quarantining rows that break the source rules.

Each micro-batch is handled by ``foreachBatch`` with deterministic logic:

1. rows failing a rule go to the quarantine table with the first failing rule;
2. valid rows keep the earliest-received copy per ``event_id`` within the batch;
3. event ids already in the clean table (from earlier batches, or from an earlier
   attempt of this very batch) are dropped by an anti join that reads only the
   stored files and row groups within the batch's range of event ids, whatever
   day a repeat is dated to;
4. the rest is appended, partitioned by ``event_day``.

Because every append is checked against what is already stored, replaying a batch
after a crash or restart adds nothing twice; the stream's checkpoint records
which source files were consumed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recurra.functions.rules import DEVICE_TYPES
from recurra.sources.schemas import PRODUCT_EVENTS

EVENT_COLUMNS = PRODUCT_EVENTS.fieldNames()


#: Files that one micro-batch takes, unless a job asks otherwise.
MAX_FILES = 1000


def usage_stream(spark: SparkSession, source: str, file_glob: str | None = None, max_files: int | None = MAX_FILES) -> DataFrame:
    """The usage log as a file stream with its declared schema.

    ``source`` is a folder or a path pattern. Files in folders below it belong to the log,
    whether it is one file, a folder of part files or has a folder per day.
    """
    reader = spark.readStream.schema(PRODUCT_EVENTS).option("recursiveFileLookup", "true")
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source)


def _existing(spark: SparkSession, path: str, columns: list[str]) -> DataFrame | None:
    try:
        return spark.read.parquet(path).select(*columns)
    except AnalysisException:
        return None


def classify(batch: DataFrame, users: DataFrame, companies: DataFrame) -> DataFrame:
    """Attach ``reason``: NULL for a valid row, else the first failing rule.

    References are checked once per seat (user and company) and joined back by seat, so an
    account that holds much of the log is never gathered by its company id.
    """
    known_users = users.select(F.col("id").alias("user_id")).withColumn("_user_ok", F.lit(True))
    known_companies = companies.select(F.col("id").alias("company_id")).withColumn("_company_ok", F.lit(True))
    seats = (
        batch.select("user_id", "company_id").distinct()
        .join(known_users, "user_id", "left").join(known_companies, "company_id", "left")
        .select(F.col("user_id").alias("_user"), F.col("company_id").alias("_company"), "_user_ok", "_company_ok")
    )
    same_seat = F.col("user_id").eqNullSafe(F.col("_user")) & F.col("company_id").eqNullSafe(F.col("_company"))
    reason = (
        F.when(~F.coalesce(F.col("device_type").isin(DEVICE_TYPES), F.lit(False)), "device_type")
        .when(F.col("_user_ok").isNull(), "unknown_user")
        .when(F.col("_company_ok").isNull(), "unknown_company")
    )
    return batch.join(seats, same_seat, "left").select(*batch.columns, reason.alias("reason"))


def ingest_batch(batch: DataFrame, batch_id: int, users: DataFrame, companies: DataFrame, clean: str, quarantine: str) -> None:
    spark = batch.sparkSession
    checked = classify(batch, users, companies).persist()
    try:
        bad = checked.where(F.col("reason").isNotNull()).select(*EVENT_COLUMNS, "reason", F.lit(batch_id).alias("batch_id"))
        stored_bad = _existing(spark, quarantine, ["event_id", "received_at"])
        if stored_bad is not None:
            bad = bad.join(stored_bad, ["event_id", "received_at"], "left_anti")
        bad.write.mode("append").parquet(quarantine)

        good = checked.where(F.col("reason").isNull()).select(*EVENT_COLUMNS)
        first = good.groupBy("event_id").agg(F.min_by(F.struct(*EVENT_COLUMNS), F.col("received_at")).alias("r"))
        rows = first.select("r.*").withColumn("event_day", F.to_date("timestamp"))
        stored = _existing(spark, clean, ["event_id"])
        if stored is not None:
            ids = good.agg(F.min("event_id").alias("low"), F.max("event_id").alias("high")).first()
            if ids["low"] is not None:
                rows = rows.join(stored.where(F.col("event_id").between(ids["low"], ids["high"])), "event_id", "left_anti")
        parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
        # Contiguous time ranges per task: about one file per day and task range,
        # instead of one per day in every task, and no recent day in a single task.
        laid = rows.repartitionByRange(parts, "timestamp").sortWithinPartitions("event_day", "company_id")
        laid.write.mode("append").partitionBy("event_day").parquet(clean)
    finally:
        checked.unpersist()


def product_events_stream_ingest(
    spark: SparkSession,
    source_dir: str,
    users: DataFrame,
    companies: DataFrame,
    clean: str,
    quarantine: str,
    checkpoint: str,
    file_glob: str | None = None,
    max_files: int | None = MAX_FILES,
) -> DataFrame:
    """Drain the stream (available-now trigger) and return the clean event table."""
    stream = usage_stream(spark, source_dir, file_glob, max_files)
    query = (
        stream.writeStream.foreachBatch(lambda df, i: ingest_batch(df, i, users, companies, clean, quarantine))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return read_clean_events(spark, clean)


def read_clean_events(spark: SparkSession, clean: str) -> DataFrame:
    found = _existing(spark, clean, EVENT_COLUMNS)
    return found if found is not None else spark.createDataFrame([], PRODUCT_EVENTS)
