"""Continuous loading of record files with Structured Streaming.

Record files arrive whole (all lines of one file in one micro-batch), in any
order.  A micro-batch stores its files' verdicts and records as a partition of
two tables, and looks at nothing that came before.  Which files and records count
is decided when the tables are read, by the rules of the load of all files at
once: so a file may arrive before the one that replaces it, and a later year
before an earlier one.

A partition is named after its micro-batch.  One that is repeated after a restart
replaces its own partition, so nothing is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from parcelflow.operators.joins import lookup_join
from parcelflow.operators.records import choose_files, file_verdicts, scan_records, union_batches, with_fingerprint
from parcelflow.plans.ingest import new_rows
from parcelflow.schemas import SALE_COLUMNS, TARGET_COLUMNS
from parcelflow.sources.catalog import create_database, create_table, replace_partitions


class RecordStream:
    """``foreachBatch`` handler that keeps arriving files (``<name>_files``) and their sales (``<name>_records``).

    Streams with checkpoints of their own may share the tables under different
    ``stream`` labels.
    """

    def __init__(self, spark: SparkSession, name: str, stream: str = "stream", location: str | None = None):
        self.spark = spark
        self.files = f"{name}_files"
        self.records = f"{name}_records"
        self.stream = stream
        create_database(spark, name, location)

    def reduce(self, parsed: DataFrame) -> DataFrame:
        """What is kept of a micro-batch's parsed sales, with their ``file_path``."""
        return with_fingerprint(parsed.select(*SALE_COLUMNS, "source_year", "file_path"))

    def __call__(self, batch: DataFrame, epoch_id: int) -> None:
        scanned = scan_records(batch)
        verdicts = file_verdicts(scanned)
        rejected = verdicts.where("reason is not null").select("file_path")
        delivery = F.lit(f"{self.stream}-{epoch_id:012d}").alias("delivery")
        # Files come last, as records without their file don't count.
        for table, rows in ((self.records, self.reduce(union_batches(scanned, rejected))), (self.files, verdicts)):
            rows = rows.select("*", delivery)
            create_table(batch.sparkSession, table, rows.schema, "delivery")
            replace_partitions(rows, table)

    def _chosen(self) -> DataFrame:
        """Files that count for their name.  Of one delivered again, the first good delivery counts."""
        first = self.spark.table(self.files).groupBy("file_path").agg(
            F.min_by(F.struct("*"), F.struct(F.col("reason").isNotNull(), "delivery")).alias("f"))
        return choose_files(first.select("f.*")).where("kept")

    def rejected(self) -> DataFrame:
        """Files to deliver again, with the reason."""
        return self._chosen().where("reason is not null").select(
            "file_path", "source_year", "reason", "bad_lines", "first_bad_line")

    def accepted(self) -> DataFrame:
        """What was kept of the files that a load of all files at once would take."""
        good = self._chosen().where("reason is null").select("file_path", "delivery")
        return lookup_join(self.spark.table(self.records), good, ["file_path", "delivery"], "left_semi")

    def new_sales(self, target_rows: DataFrame) -> DataFrame:
        """Sales to insert into a target that holds ``target_rows``, with their source year."""
        return new_rows(self.accepted(), target_rows).select(*TARGET_COLUMNS, "source_year")


class WeeklyVolume(RecordStream):
    """Record counts per processing week and council.

    A file is reduced to its counts when it arrives.  No week is ever closed, so a
    late record still counts in its own week.
    """

    def reduce(self, parsed: DataFrame) -> DataFrame:
        week = F.date_trunc("week", F.col("processed_datetime")).cast("date")
        return (parsed.where("processed_datetime is not null")
                .groupBy("file_path", week.alias("week_start"), "lga_code").agg(F.count(F.lit(1)).alias("records")))

    def totals(self) -> DataFrame:
        return self.accepted().groupBy("week_start", "lga_code").agg(F.sum("records").alias("records"))


def start(stream: DataFrame, handler: RecordStream, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Run ``handler`` on each micro-batch, with progress saved under ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer
    return writer.start()
