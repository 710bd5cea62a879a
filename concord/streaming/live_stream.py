"""Keep the live table (and optionally the status check) current from a stream of landed responses.

Landed fetch attempts arrive as Parquet files in a landing folder.  Two streaming
queries read them:

* **Changes.**  A streaming aggregate holds each company's latest accepted attempt,
  the greatest ``(fetched_at, fetch_id)``, in Spark's state store, and passes on only
  the companies for which this batch brought a later one.  So an old attempt that
  lands late changes nothing, nor does a copy, and a batch writes as many rows as
  companies changed, whatever the size of the live table.  The state names each
  attempt and the file it landed in; documents are read from there, so the state
  stays small.
* **Rejects.**  Attempts that can't become live rows are set aside with their reasons.

A stream starts from a stored live table, which is never rewritten.  The current
table is that start with the latest change of each company in place of its row;
``live_table`` joins the two when it is read.  The status check works alike: each
batch compares its changed companies only.

Spark checkpoints the progress of both queries.  What a batch writes goes to a folder
named by the checkpoint and the batch, so a batch replayed after a stop replaces its
own rows.  A new checkpoint has a new name: it goes on from what earlier ones wrote,
and replaces nothing of theirs.  Each reader of the table picks the latest change by
its order, so it doesn't matter that the new checkpoint's state begins empty.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from concord.operators.checks import status_rows
from concord.operators.fetches import classify, records_of, rejected_fetches
from concord.plans.refresh import stored_live
from concord.schemas import FETCH_SCHEMA, LIVE_COLUMNS
from concord.sinks.store import TableStore

log = logging.getLogger("concord.streaming")

KEY = "company_number"
STATE_TABLE = "live_state"
STATUS_TABLE = "status_check"
REJECTED_TABLE = "rejected_fetches"
APPLIED_TABLE = "applied_attempts"
# Order of the attempt a live row came from; NULL for rows of the starting table.
APPLIED = ["applied_fetched_at", "applied_fetch_id"]
# Parts of the streaming state.  Each writes files of its own in every batch, however few
# companies it holds, so a batch's time follows their number.  One row of state is a few
# names and numbers: so many parts hold tens of millions of companies.
STATE_PARTITIONS = 24
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass
class LiveStream:
    """Where a live-table stream keeps its starting table, changes, rejects and progress.

    ``state_partitions`` holds for new checkpoints; Spark keeps the number that a checkpoint began with.
    """

    store: TableStore
    checkpoint_dir: str
    state_table: str = STATE_TABLE
    status_table: str = STATUS_TABLE
    rejected_table: str = REJECTED_TABLE
    state_partitions: int = STATE_PARTITIONS

    def seed(self, live: DataFrame, register: DataFrame | None = None) -> None:
        """Start from a stored live table (and the status check from it), unless already started."""
        if self.store.exists(self.state_table):
            return
        never = [F.lit(None).cast("timestamp").alias(APPLIED[0]), F.lit(None).cast("bigint").alias(APPLIED[1])]
        start = stored_live(live).select(*LIVE_COLUMNS, *never)
        if register is not None:
            self.store.write(self.status_table, status_rows(register, start).select("*", *never), version=0)
        self.store.write(self.state_table, start, version=0)

    def changes_dir(self, table: str) -> str:
        return f"{self.store.table_dir(table)}/changes"

    def changes(self, table: str) -> DataFrame | None:
        """Every change written for ``table``, or None before the first."""
        spark, path = self.store.spark, self.changes_dir(table)
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/*/_SUCCESS")
        written = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder)
        return spark.read.parquet(path).drop("checkpoint", "batch_id") if written else None

    def current(self, table: str) -> DataFrame:
        """The starting rows of ``table``, with each company's latest change in place of its row."""
        start, changes = self.store.read(table), self.changes(table)
        if changes is not None:
            order = F.struct(*APPLIED)
            latest = changes.groupBy(KEY).agg(F.max_by(F.struct(*start.columns), order).alias("_latest")).select("_latest.*")
            newer = newer_rows(start, latest)
            start = start.join(newer.select(KEY), KEY, "left_anti").unionByName(newer)
        return start.drop(*APPLIED)

    def live_table(self) -> DataFrame:
        """The current live table."""
        return self.current(self.state_table)

    def status_check(self) -> DataFrame:
        """The status check of the current live table."""
        return self.current(self.status_table)

    def rejected(self) -> DataFrame:
        """Rejected attempts, each once for each reason."""
        found = self.changes(self.rejected_table)
        return found.distinct() if found is not None else rejected_fetches(self.store.spark.createDataFrame([], FETCH_SCHEMA))

    def checkpoint_name(self) -> str:
        """A name for this checkpoint, made when it is new and kept inside it."""
        spark, path = self.store.spark, f"{self.checkpoint_dir}/name"
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        if not marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker):
            spark.range(0, 1, 1, 1).select(F.lit(uuid.uuid4().hex[:12]).alias("name")).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path).first()["name"]


def newer_rows(start: DataFrame, latest: DataFrame) -> DataFrame:
    """The rows of ``latest`` that come from a later attempt than the company's row in ``start``."""
    applied = start.select(KEY, F.struct(*APPLIED).alias("_applied"))
    return latest.join(applied, KEY, "left").where(F.col("_applied").isNull() | (F.struct(*APPLIED) > F.col("_applied"))).drop("_applied")


def changed_companies(attempts: DataFrame) -> DataFrame:
    """Streaming rows (company, applied attempt, its file) of companies whose latest accepted attempt is new in a batch.

    Spark gives all rows of a batch one time and keeps it with the batch's
    progress, so it tells this batch's winners from those of earlier ones.
    """
    landed = attempts.where(F.col("profile_status") == 200).withColumn("file", F.col("_metadata.file_path"))
    accepted = classify(landed, also=("file",)).where("reason IS NULL").withColumn("_batch", F.current_timestamp())
    first_landed = (-F.unix_micros("_batch")).alias("_first")  # of two copies, the one that landed first
    attempt = F.struct(F.col("fetched_at").alias(APPLIED[0]), F.col("fetch_id").alias(APPLIED[1]), "file", "_batch")
    latest = accepted.groupBy(KEY).agg(F.max_by(attempt, F.struct("fetched_at", "fetch_id", first_landed)).alias("_latest"))
    return latest.where(F.col("_latest._batch") == F.current_timestamp()).select(KEY, "_latest.*").drop("_batch")


def landed_records(spark: SparkSession, applied: DataFrame) -> DataFrame:
    """The live records of applied attempts, read from the files they landed in."""
    jvm = spark._jvm
    files = [jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(r["file"])).toString() for r in applied.select("file").distinct().collect()]
    landed = spark.read.schema(FETCH_SCHEMA).parquet(*files) if files else spark.createDataFrame([], FETCH_SCHEMA)
    found = records_of(landed, applied.select(F.col(APPLIED[1]).alias("fetch_id")))
    return found.select(*LIVE_COLUMNS, F.col("fetched_at").alias(APPLIED[0]), F.col("fetch_id").alias(APPLIED[1]))


def rejected_rows(attempts: DataFrame) -> DataFrame:
    """Rejected attempts with their reasons, copies kept."""
    return classify(attempts).where("reason IS NOT NULL").select("fetch_id", KEY, "fetched_at", "reason")


def write_batch(stream: LiveStream, table: str, rows: DataFrame, name: str, batch_id: int) -> DataFrame:
    """Write a batch's rows of ``table``, replacing those of an earlier try, and read them back."""
    path = f"{stream.changes_dir(table)}/checkpoint={name}/batch_id={batch_id}"
    rows.write.mode("overwrite").parquet(path)
    return stream.store.spark.read.schema(rows.schema).parquet(path)


def write_changes(stream: LiveStream, changed: DataFrame, name: str, batch_id: int, register: DataFrame | None) -> None:
    """Write one batch's changed companies, and their status check where a register is given; safe to run again."""
    written = write_batch(stream, stream.state_table, changed, name, batch_id)
    if register is not None:
        applied = written.select(KEY, *APPLIED)
        write_batch(stream, stream.status_table, status_rows(register, written).join(applied, KEY), name, batch_id)


def start_live_stream(
    spark: SparkSession,
    landing_dir: str,
    stream: LiveStream,
    register: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> list[StreamingQuery]:
    """Start both queries over ``landing_dir``; with ``available_now`` they stop once the landed files are applied."""
    reader = spark.readStream.schema(FETCH_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    attempts = reader.parquet(landing_dir)
    name = stream.checkpoint_name()

    def apply(changed: DataFrame, batch_id: int) -> None:
        applied = write_batch(stream, APPLIED_TABLE, changed, name, batch_id)
        write_changes(stream, landed_records(stream.store.spark, applied), name, batch_id, register)

    def start(label: str, rows: DataFrame, mode: str, write: Callable[[DataFrame, int], object]) -> StreamingQuery:
        writer = rows.writeStream.outputMode(mode).foreachBatch(write).option("checkpointLocation", f"{stream.checkpoint_dir}/{label}")
        return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()

    # A query keeps the settings that hold when it starts.
    before = spark.conf.get(SHUFFLE_PARTITIONS)
    spark.conf.set(SHUFFLE_PARTITIONS, stream.state_partitions)
    try:
        changes = start("changes", changed_companies(attempts), "update", apply)
    finally:
        spark.conf.set(SHUFFLE_PARTITIONS, before)
    return [
        changes,
        start("rejects", rejected_rows(attempts), "append", lambda rows, batch_id: write_batch(stream, stream.rejected_table, rows.distinct(), name, batch_id)),
    ]


def run_live_stream(
    spark: SparkSession,
    landing_dir: str,
    stream: LiveStream,
    register: DataFrame | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply every landed file not yet applied, then return the live table."""
    for query in start_live_stream(spark, landing_dir, stream, register, max_files_per_trigger, available_now=True):
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return stream.live_table()
