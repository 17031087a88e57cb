"""Continuous ingest of delivered rating files.

Delivered files land as line tables (``file_name, line_no, line``) in a
landing folder.  Each micro-batch leaves out the files whose name was taken in
before, even if they arrive again under another path or with more lines.  It
appends the valid, typed rows to the ratings table and the others to the
quarantine, and last the names of its files.  Only batches with their names
written are read, so a batch that is repeated after a failure counts once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelstat import schemas
from reelstat.schemas import RATING_COLUMNS
from reelstat.sources.lines import parse_rating_lines
from reelstat.streaming.changelog import read_if_written

_BATCH = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
FILES = T.StructType([T.StructField("file_name", T.StringType()), *_BATCH])


def start_rating_ingest(
    lines_stream: DataFrame, out_dir: str, available_now: bool = True, processing_time: str | None = None
) -> StreamingQuery:
    """Start the ingest into ``ratings`` (typed rows), ``quarantine`` (file_name,
    line_no, line) and ``files`` (names taken in) under ``out_dir``.

    All lines of a file must arrive in one micro-batch, as they do when each
    delivered file lands as one file.
    """
    out = out_dir.rstrip("/")

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        taken = read_if_written(lines.sparkSession, f"{out}/files", FILES)
        if taken:
            lines = lines.join(taken.where(F.col("batch_id") < batch_id).select("file_name").distinct(), "file_name", "left_anti")
        parsed = parse_rating_lines(lines)
        outputs = {
            "ratings": parsed.where("valid").select(*RATING_COLUMNS),
            "quarantine": parsed.where("not valid").select("file_name", "line_no", "line"),
            "files": lines.select("file_name").distinct(),
        }
        attempt = uuid.uuid4().hex
        for name, rows in outputs.items():
            rows.write.mode("errorifexists").parquet(f"{out}/{name}/batch_id={batch_id}/attempt={attempt}")

    writer = lines_stream.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{out}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def _taken_in(spark: SparkSession, out_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """The rows of one complete attempt at each micro-batch."""
    out = out_dir.rstrip("/")
    rows = read_if_written(spark, f"{out}/{name}", T.StructType([*schema.fields, *_BATCH]))
    files = read_if_written(spark, f"{out}/files", FILES)
    if not rows or not files:
        return spark.createDataFrame([], schema)
    attempts = files.groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return rows.join(attempts, ["batch_id", "attempt"]).select(*schema.names)


def ingested_ratings(spark: SparkSession, out_dir: str) -> DataFrame:
    """The typed rows taken in so far."""
    return _taken_in(spark, out_dir, "ratings", schemas.RATINGS)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    """The invalid lines taken in so far, with file name and line number."""
    return _taken_in(spark, out_dir, "quarantine", schemas.LINES)
