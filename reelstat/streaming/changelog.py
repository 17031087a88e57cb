"""Keyed results kept current while rows arrive.

``start_changelog`` reduces each micro-batch by itself to one row per key, with
counts, sums and extremes that can be merged, and appends these rows under
``<out>/changes``; ``current_rows`` merges the rows of each key.  No running
state is kept in memory, however many keys there are.

Exactly once without deleting anything: each attempt at a micro-batch writes
its own sub-folder and is listed under ``<out>/complete`` once all of it is
written.  Of several attempts after a failure, which hold the same rows, one counts.

A streaming aggregate under a watermark (``merge`` is none) keeps its state in
the checkpoint instead and emits the new values of changed keys; the row of
the latest batch then counts for each key.

With ``publish``, each micro-batch also writes the result rows it changed under
``<out>/results``; ``published_rows`` reads the newest of each.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from reelstat.operators.ranking import last_per_group


def _changes(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/changes"


def _results(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/results"


def _complete(out_dir: str) -> str:
    return f"{out_dir.rstrip('/')}/complete"


def start_changelog(
    updates: DataFrame,
    out_dir: str,
    publish: Callable[[DataFrame], DataFrame] | None = None,
    summarise: Callable[[DataFrame], DataFrame] | None = None,
    query_name: str | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start writing ``summarise`` of each micro-batch of the stream ``updates``
    to ``out_dir``; the checkpoint lives in ``out_dir`` too.

    Without ``summarise``, ``updates`` is a streaming aggregate and its
    update-mode output is written as it is.

    ``publish`` makes the result rows to write from the changed rows of a
    micro-batch, which are part of ``current_rows`` by then.

    ``available_now`` processes what has arrived and stops; otherwise the
    query runs until stopped, triggering every ``processing_time``.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        place = f"batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        rows = summarise(batch) if summarise else batch
        rows.write.mode("errorifexists").parquet(f"{_changes(out_dir)}/{place}")
        if summarise:
            batch.sparkSession.range(1).coalesce(1).write.mode("errorifexists").parquet(f"{_complete(out_dir)}/{place}")
        if publish:
            changed = batch.sparkSession.read.schema(rows.schema).parquet(f"{_changes(out_dir)}/{place}")
            publish(changed).write.mode("errorifexists").parquet(f"{_results(out_dir)}/{place}")

    w = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir.rstrip('/')}/checkpoint")
    )
    if query_name:
        w = w.queryName(query_name)
    if available_now:
        w = w.trigger(availableNow=True)
    elif processing_time:
        w = w.trigger(processingTime=processing_time)
    return w.start()


def read_if_written(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame | None:
    """The table at ``path``, or none if nothing is written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _latest(spark: SparkSession, path: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch under ``path``."""
    log = read_if_written(spark, path, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))
    if log is None:
        return spark.createDataFrame([], schema)
    payload = [n for n in schema.names if n not in keys]
    return last_per_group(log, list(keys), ["batch_id"], payload).select(*schema.names)


def current_rows(
    spark: SparkSession, out_dir: str, schema: T.StructType, keys: Sequence[str], merge: Mapping[str, Callable[[str], Column]]
) -> DataFrame:
    """The row of each key for all that has arrived (``schema`` describes the written rows).

    ``merge`` names the aggregate that merges each other column over micro-batches.
    """
    batch = [T.StructField("batch_id", T.LongType()), T.StructField("attempt", T.StringType())]
    complete = read_if_written(spark, _complete(out_dir), T.StructType(batch))
    if complete is None:
        return _latest(spark, _changes(out_dir), schema, keys)
    log = spark.read.schema(T.StructType([*schema.fields, *batch])).parquet(_changes(out_dir))
    attempts = F.broadcast(complete.groupBy("batch_id").agg(F.min("attempt").alias("attempt")))  # one row a micro-batch
    merged = log.join(attempts, ["batch_id", "attempt"]).groupBy(*keys).agg(*[f(name).alias(name) for name, f in merge.items()])
    return merged.select(*schema.names)


def published_rows(spark: SparkSession, out_dir: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the latest result row that a micro-batch has written."""
    return _latest(spark, _results(out_dir), schema, keys)
