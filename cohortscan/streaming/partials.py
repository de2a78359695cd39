"""Exactly-once running aggregates with Structured Streaming.

Each micro-batch is reduced on its own (a hash aggregation of just that
batch) and written to ``<state>/partials/batch_id=<id>`` with overwrite.  The
stream's checkpoint records which offsets form each batch id, so after a stop
or an executor or driver loss the restarted query replays an uncommitted batch
with the same id and the same rows: its partial is rewritten identically,
never added twice.  The current answer is the reduction of all partials,
which hold one row per key and batch — far smaller than the input.  A long
running stream can fold its committed partials into a snapshot
(:func:`compact`); readers then start from the newest snapshot and add only
the partials of later batches.

Sums and latest-release maxima are commutative and associative, so the order
in which files or late rows arrive does not change the answer; no watermark is
needed because a row is counted however late it arrives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cohortscan.sources import storage


def partials_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/partials"


def checkpoint_path(state_dir: str) -> str:
    return f"{state_dir.rstrip('/')}/checkpoint"


def run_partial_aggregation(stream: DataFrame, reduce_batch: Callable[[DataFrame], DataFrame],
                            state_dir: str, *, available_now: bool = True,
                            processing_time: str | None = None,
                            split: Callable[[DataFrame], Iterable[DataFrame]] | None = None):
    """Start the stream; each batch's ``reduce_batch`` result becomes one partial.

    With ``available_now`` (the default) the query processes everything that
    has arrived, in as many micro-batches as the source's rate limit makes,
    and this call returns when it is done.  Otherwise the running query is
    returned, triggered every ``processing_time``.

    ``split`` cuts a batch into portions, the same ones whenever it is given the
    same batch.  Each gets a partial and a record of its own, so a batch that is
    replayed after a stop goes on with the first portion without a record.
    """
    sink = partials_path(state_dir)

    def write(batch: DataFrame, batch_id: int) -> None:
        if split is None:
            reduce_batch(batch).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")
            return
        spark, records = batch.sparkSession, f"{sink}/_done"
        done = set(storage.list_names(spark, records))
        storage.mkdirs(spark, records)
        for number, portion in enumerate(split(batch)):
            if f"{batch_id}-{number}" not in done:
                reduce_batch(portion).write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}/portion={number}")
                storage.write_text(spark, f"{records}/{batch_id}-{number}", "")

    writer = (stream.writeStream.foreachBatch(write)
              .option("checkpointLocation", checkpoint_path(state_dir)))
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(f"streaming query failed: {query.exception()}")
        return None
    return writer.trigger(processingTime=processing_time or "1 minute").start()


def _committed_batches(spark: SparkSession, state_dir: str) -> list[int]:
    names = storage.list_names(spark, f"{checkpoint_path(state_dir)}/commits")
    return sorted(int(n) for n in names if n.isdigit())


def _latest_snapshot(spark: SparkSession, state_dir: str) -> int | None:
    names = storage.list_names(spark, f"{state_dir.rstrip('/')}/snapshots/_done")
    done = [int(n) for n in names if n.isdigit()]
    return max(done) if done else None


def read_partials(spark: SparkSession, state_dir: str, schema: T.StructType) -> DataFrame:
    """The newest snapshot plus the partials of later batches (``schema`` columns)."""
    upto = _latest_snapshot(spark, state_dir)
    parts = []
    if upto is not None:
        parts.append(spark.read.schema(schema).parquet(
            f"{state_dir.rstrip('/')}/snapshots/upto={upto}"))
    sink = partials_path(state_dir)
    if any(n.startswith("batch_id=") for n in storage.list_names(spark, sink)):
        later = spark.read.parquet(sink)
        if upto is not None:
            later = later.where(later["batch_id"] > upto)
        parts.append(later.select(*schema.fieldNames()))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compact(spark: SparkSession, state_dir: str, schema: T.StructType,
            reduce: Callable[[DataFrame], DataFrame]) -> int | None:
    """Fold the partials of all committed batches into a new snapshot.

    ``reduce`` is the same reduction the reader applies (sums, latest rows).
    Returns the last batch id covered, or None when nothing is committed yet.
    Partials stay in place; readers skip those the snapshot covers.
    """
    committed = _committed_batches(spark, state_dir)
    if not committed:
        return None
    upto = committed[-1]
    previous = _latest_snapshot(spark, state_dir)
    if previous is not None and previous >= upto:
        return previous
    sink = partials_path(state_dir)
    base = []
    if previous is not None:
        base.append(spark.read.schema(schema).parquet(f"{state_dir.rstrip('/')}/snapshots/upto={previous}"))
    if any(n.startswith("batch_id=") for n in storage.list_names(spark, sink)):
        part = spark.read.parquet(sink)
        cond = part["batch_id"] <= upto
        if previous is not None:
            cond = cond & (part["batch_id"] > previous)
        base.append(part.where(cond).select(*schema.fieldNames()))
    covered = base[0]
    for b in base[1:]:
        covered = covered.unionByName(b)
    target = f"{state_dir.rstrip('/')}/snapshots/upto={upto}"
    reduce(covered).select(*schema.fieldNames()).write.mode("overwrite").parquet(target)
    storage.mkdirs(spark, f"{state_dir.rstrip('/')}/snapshots/_done")
    storage.write_text(spark, f"{state_dir.rstrip('/')}/snapshots/_done/{upto}", "")
    return upto
