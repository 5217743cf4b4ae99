"""Keeping the clean readings table current while telemetry lines stream in.

Structured Streaming delivers lines in micro-batches; ``foreachBatch`` hands each
batch to ``CleanTableKeeper.apply``, which maintains these tables under one
state folder (all Parquet, on shared storage):

``lines/batch_id=<b>``         raw lines of each batch;
``file_values/batch_id=<b>``   per file, whether the batch held a decimal value;
``decided/batch_id=<b>``       per file, whether it is valid and its values come from hex;
``candidates/bucket=<k>``      typed measurement rows before duplicate removal;
``clean/bucket=<k>``           the clean readings;
``quarantine/batch_id=<b>``    lines of files whose header failed validation;
``touched/batch_id=<b>``       the buckets each batch rewrote.

Buckets are a hash of ``(node_id, slot)``, so every copy of a reading, every
series and every slot lives in one bucket, and a batch rewrites only the
buckets it touches.  Whether a file's values come from hex is decided over all
its lines seen so far.  When a later batch brings the first decimal value of a
file, or its delivery record arrives after its lines, that file's earlier lines
are typed again.  Each step depends only on the
batch id and the tables of earlier batches, so replaying a batch after a
failure rewrites the same content: the stream checkpoint plus these tables
give exactly-once results.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from beamtable.functions.parse import parse_decimal
from beamtable.operators import ingest
from beamtable.session import materialize, path_exists
from beamtable.sources.deliveries import header_audit, is_csv_name

# Default bucket counts of the state tables.  A micro-batch rewrites every bucket it touches,
# so on a large table choose enough buckets that one holds a few gigabytes at most.
BUCKETS = 64


# Tasks that store one bucket of readings together, so that a busy slot doesn't keep a single task.
BUCKET_PARTS = 8


def slot_bucket(buckets: int = BUCKETS) -> F.Column:
    """State bucket of a row by its ``(node_id, slot)``."""
    return F.pmod(F.xxhash64("node_id", "slot"), F.lit(buckets)).cast("int")


def bucket_part() -> F.Column:
    """Which part of its bucket a reading is stored with; copies of a reading share it."""
    return F.pmod(F.xxhash64("sample_seq", "func", "tp"), F.lit(BUCKET_PARTS)).cast("int")


def replace_partitions(
    df: DataFrame, table: str, touched: DataFrame, staging: str | None = None, dealt: bool = False
) -> None:
    """Replace the ``touched`` buckets of ``table`` by ``df``.

    If ``df`` reads ``table`` itself, name a ``staging`` folder: the rows are then written there first.
    With ``dealt``, few tasks hold rows of the same bucket already, and no row is shuffled.
    A bucket that ends up empty must lose its old rows too, but an overwrite skips buckets without
    rows.  Every touched bucket therefore also gets one row that isn't ``live``; readers leave it out.
    """
    rows = df.withColumn("live", F.lit(True)).unionByName(
        touched.select("bucket", F.lit(False).alias("live")), allowMissingColumns=True
    )
    if not dealt:
        rows = rows.repartition("bucket")
    if staging:
        rows.write.mode("overwrite").partitionBy("bucket").parquet(staging)
        rows = df.sparkSession.read.schema(rows.schema).parquet(staging)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(table)


def read_live(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """Rows of a table kept by :func:`replace_partitions`.

    With ``schema``, its column definitions, a table that no batch has written yet reads as empty.
    """
    if schema and not path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(table).where("live").drop("live")


class CleanTableKeeper:
    """Per-batch maintenance of the clean readings table under ``state``."""

    def __init__(self, spark: SparkSession, state: str, deliveries: DataFrame, buckets: int = BUCKETS):
        self.spark = spark
        self.state = state
        self.deliveries = deliveries
        self.buckets = buckets

    def bucket(self) -> F.Column:
        return slot_bucket(self.buckets)

    def path(self, name: str) -> str:
        return os.path.join(self.state, name)

    def read(self, name: str) -> DataFrame | None:
        p = self.path(name)
        return self.spark.read.parquet(p) if path_exists(self.spark, p) else None

    def apply(self, batch: DataFrame | None, batch_id: int) -> DataFrame | None:
        """Fold one batch of raw lines in; return the buckets whose clean rows changed.

        Without a batch, only files are revisited whose delivery record has arrived or changed.
        """
        spark = self.spark
        if batch is not None:
            lines = batch.filter(is_csv_name(F.col("source_file")))
            lines.write.mode("overwrite").parquet(self.path(f"lines/batch_id={batch_id}"))
            contrib = lines.groupBy("source_file").agg(F.max(parse_decimal("val_float").isNotNull()).alias("has_value"))
            contrib.write.mode("overwrite").parquet(self.path(f"file_values/batch_id={batch_id}"))
        stored = self.read("lines")
        if stored is None:
            return None
        stored = stored.filter(F.col("batch_id") <= batch_id)

        # How each file is to be read, from everything known by now.
        values = self.read("file_values").filter(F.col("batch_id") <= batch_id)
        audit = header_audit(self.deliveries).select("source_file", "valid", "header_names", "format", "missing")
        files = values.groupBy("source_file").agg(F.max("has_value").alias("has_value")).join(audit, "source_file").select(
            "source_file", "valid", "format", "missing",
            (F.col("valid") & F.array_contains("header_names", "val_hex") & ~F.col("has_value")).alias("hex_recovered"),
        )
        decided = self.path(f"decided/batch_id={batch_id}")
        files.write.mode("overwrite").parquet(decided)
        files = spark.read.parquet(decided)
        before = self.read("decided").filter(F.col("batch_id") < batch_id)
        before = before.groupBy("source_file").agg(
            F.max_by(F.struct("valid", "hex_recovered"), "batch_id").alias("was")
        )
        # Files read differently from now on: their earlier lines are typed again.
        changed = (
            files.join(before, "source_file", "left")
            .where(~F.struct("valid", "hex_recovered").eqNullSafe(F.col("was")))
            .select("source_file")
        )
        changed = materialize(changed)
        earlier = stored if batch is None else stored.filter(F.col("batch_id") < batch_id)
        todo = earlier.join(changed, "source_file", "left_semi").drop("batch_id")
        if batch is not None:
            todo = todo.unionByName(spark.read.parquet(self.path(f"lines/batch_id={batch_id}")))
        refused = todo.join(files.where(~F.col("valid")), "source_file").drop("valid", "hex_recovered")
        ingest.lines_once(refused).write.mode("overwrite").parquet(self.path(f"quarantine/batch_id={batch_id}"))

        def readings(lines: DataFrame) -> DataFrame:
            known = lines.join(files.where("valid"), "source_file")
            typed = ingest.recover_hex(ingest.coerce(known, keep=["hex_recovered"]))
            rows = ingest.drop_incomplete(ingest.measurements_only(typed)).select(*ingest.READING_COLUMNS)
            return rows.withColumn("bucket", self.bucket())

        # Lines are typed again where they are needed: that costs less than holding a large batch in memory.
        fresh = readings(ingest.lines_once(todo))

        candidates = read_live(spark, self.path("candidates")) if path_exists(spark, self.path("candidates")) else None
        touched = readings(todo).select("bucket")  # copies lie in the same bucket
        if candidates is not None:
            touched = touched.unionByName(candidates.join(changed, "source_file", "left_semi").select("bucket"))
        # A replay after a stop adds to the buckets that the first attempt noted: some may have
        # lost their rows already.
        touched.distinct().write.mode("append").parquet(self.path(f"touched/batch_id={batch_id}"))
        touched = spark.read.parquet(self.path(f"touched/batch_id={batch_id}")).distinct()
        if touched.isEmpty():
            return None
        merged = fresh
        if candidates is not None:
            kept = (
                candidates.join(touched, "bucket", "left_semi")
                .join(fresh.select("source_file", "line_no"), ["source_file", "line_no"], "left_anti")
                .join(changed, "source_file", "left_anti")
            )
            merged = kept.unionByName(fresh)
        staging = None if candidates is None else self.path("staging/candidates")
        replace_partitions(merged.repartition("bucket", bucket_part()), self.path("candidates"), touched, staging, dealt=True)
        cand = read_live(spark, self.path("candidates")).join(touched, "bucket", "left_semi")
        place = ["bucket", "part"]
        clean = ingest.deduplicate(cand.withColumn("part", bucket_part()), extra=place, dealt_by=place).drop("part")
        replace_partitions(clean, self.path("clean"), touched, dealt=True)
        return touched

    def clean(self) -> DataFrame:
        """The clean readings table as it stands."""
        return read_live(self.spark, self.path("clean"), ingest.READING_SCHEMA).select(*ingest.READING_COLUMNS)

    def clean_in(self, buckets: DataFrame) -> DataFrame:
        """Clean rows of the given buckets (partition pruning through the semi join)."""
        return read_live(self.spark, self.path("clean")).join(buckets, "bucket", "left_semi")
