"""A report per minute that follows the energy stream, over a table that can be queried by name.

Two streaming queries share the work. The first appends every line of new files to the energy table. The
second reads that table as a stream, adds up each minute in its state, which is kept without a time limit as files can
land any time later, and writes the totals of the minutes that changed. Either resumes from its own checkpoint.
Totals of a repeated batch replace those of its first try.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from flashframe.functions.timecols import MICROS_PER_MINUTE
from flashframe.scratch import task_count
from flashframe.sinks.catalog import name_table
from flashframe.sinks.files import path_exists
from flashframe.streaming import energy as EN

ENERGY_TABLE = "energyTable"
ENERGY_COLUMNS = "timestamp timestamp, energy double"
REPORT = "minute_start timestamp, flashes long, total_energy double, max_energy double, batch long"
FILES_PER_BATCH = 200


def _started(writer, trigger: str, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)


def load_energy_table(
    spark: SparkSession,
    landing: str,
    state_dir: str,
    table: str = ENERGY_TABLE,
    trigger: str = EN.TABLE_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Appends ``timestamp, energy`` of each data line of new energy files in ``landing`` to ``table``, each name once."""
    path, checkpoint = f"{state_dir}/energy", f"{state_dir}/energy_checkpoint"
    EN.check_apart(checkpoint, path, landing)
    name_table(spark, table, path, ENERGY_COLUMNS)
    lines = EN.energy_stream(spark, landing, FILES_PER_BATCH).select(F.col("ts_date").alias("timestamp"), "energy")
    writer = lines.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return _started(writer, trigger, available_now).toTable(table)


def follow_minutes(
    spark: SparkSession,
    state_dir: str,
    trigger: str = EN.TABLE_TRIGGER,
    available_now: bool = False,
) -> StreamingQuery:
    """Keeps the report of :func:`minute_report` up to date with the energy table in ``state_dir``."""
    reader = spark.readStream.schema(ENERGY_COLUMNS).option("maxFilesPerTrigger", 100 * task_count(spark))
    # Files count however long ago they were written.
    lines = reader.option("maxFileAge", EN.REMEMBER_FILES).parquet(f"{state_dir}/energy")
    minute = F.floor(F.unix_micros("timestamp") / MICROS_PER_MINUTE).cast("long")
    energy = F.when(~F.isnan("energy"), F.col("energy"))
    totals = lines.where("timestamp IS NOT NULL").groupBy(minute.alias("minute")).agg(
        F.count("*").alias("flashes"), F.sum(energy).alias("total_energy"), F.max(energy).alias("max_energy")
    )
    changed = totals.select(
        F.timestamp_micros(F.col("minute") * MICROS_PER_MINUTE).alias("minute_start"), "flashes", "total_energy", "max_energy"
    )

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{state_dir}/minutes/batch={number}")

    writer = changed.writeStream.outputMode("update").foreachBatch(write)
    return _started(writer.option("checkpointLocation", f"{state_dir}/minutes_checkpoint"), trigger, available_now).start()


def minute_report(spark: SparkSession, state_dir: str) -> DataFrame:
    """Per UTC minute that holds a flash time: ``minute_start, flashes, total_energy, max_energy``, as of now.

    Missing energies are skipped; both energy columns are null if a minute has no others.
    """
    path = f"{state_dir}/minutes"
    if not path_exists(spark, path):
        return spark.createDataFrame([], REPORT).drop("batch")
    last = F.max_by(F.struct("flashes", "total_energy", "max_energy"), "batch").alias("last")
    return spark.read.schema(REPORT).parquet(path).groupBy("minute_start").agg(last).select("minute_start", "last.*")


def catch_up(spark: SparkSession, landing: str, state_dir: str, table: str = ENERGY_TABLE) -> None:
    """Loads all files that have landed and updates the report, then ends."""
    load_energy_table(spark, landing, state_dir, table, available_now=True).awaitTermination()
    follow_minutes(spark, state_dir, available_now=True).awaitTermination()
