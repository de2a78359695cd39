"""Streaming and incremental counting: stops, restarts and repeated offers.

The call table is split into several files by load time, and files are made
to arrive in steps; a lost commit is simulated by deleting the stream's last
commit record, so the batch is replayed.
"""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
import pytest
from pyspark.sql import functions as F

from cohortscan.sources import storage
from cohortscan.operators.counting import cohort_allele_counts
from cohortscan.operators.releases import latest_releases
from cohortscan.streaming import calls as call_streams
from cohortscan.streaming import releases as release_streams
from tests.helpers import assert_same_rows

COHORTS = ["ever_smokers", "never_smokers"]


def _split_by_load_time(spark, table, parts, order_col):
    folder = tempfile.mkdtemp(prefix="run-")
    ranked = table.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col)))
    chunks = []
    for k in range(1, parts + 1):
        path = os.path.join(folder, f"chunk-{k}")
        ranked.where(F.col("_part") == k).drop("_part").write.parquet(path)
        chunks.append(path)
    return chunks


def _arrive(chunk, inbox):
    for name in sorted(os.listdir(chunk)):
        if name.endswith(".parquet"):
            os.link(os.path.join(chunk, name), os.path.join(inbox, f"{os.path.basename(chunk)}-{name}"))


def test_stream_counts_survive_stops_and_a_lost_commit(spark, small_tables):
    calls = spark.read.parquet(f"{small_tables}/genotype_calls.parquet")
    members = spark.read.parquet(f"{small_tables}/cohort_members.parquet")
    chunks = _split_by_load_time(spark, calls, 4, "loaded_at")
    inbox, state = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    schema = calls.schema
    for step, chunk in enumerate(chunks):
        _arrive(chunk, inbox)
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        call_streams.stream_cohort_counts(stream, members, COHORTS, state)
        if step == 1:
            commits = os.path.join(state, "checkpoint", "commits")
            last = max((n for n in os.listdir(commits) if n.isdigit()), key=int)
            for name in (last, f".{last}.crc"):
                if os.path.exists(os.path.join(commits, name)):
                    os.remove(os.path.join(commits, name))
    want = cohort_allele_counts(calls, members, COHORTS)
    assert_same_rows(call_streams.current_cohort_counts(spark, state).collect(), want.collect())


def test_compacted_stream_state_gives_the_same_counts(spark, small_tables):
    calls = spark.read.parquet(f"{small_tables}/genotype_calls.parquet")
    members = spark.read.parquet(f"{small_tables}/cohort_members.parquet")
    chunks = _split_by_load_time(spark, calls, 4, "loaded_at")
    inbox, state = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for step, chunk in enumerate(chunks):
        _arrive(chunk, inbox)
        stream = spark.readStream.schema(calls.schema).option("maxFilesPerTrigger", 1).parquet(inbox)
        call_streams.stream_cohort_counts(stream, members, COHORTS, state)
        if step in (1, 2):
            assert call_streams.compact_cohort_counts(spark, state) is not None
    want = cohort_allele_counts(calls, members, COHORTS)
    assert_same_rows(call_streams.current_cohort_counts(spark, state).collect(), want.collect())


def test_release_stream_keeps_the_latest_release(spark, small_tables):
    releases = spark.read.parquet(f"{small_tables}/summary_freqs.parquet")
    chunks = _split_by_load_time(spark, releases, 3, F.desc("released_at"))
    inbox, state = tempfile.mkdtemp(prefix="run-"), tempfile.mkdtemp(prefix="run-")
    for step, chunk in enumerate(chunks):  # newest releases arrive first
        _arrive(chunk, inbox)
        release_streams.stream_releases(release_streams.release_stream(spark, inbox), state)
        if step == 1:
            release_streams.compact_releases(spark, state)
    assert_same_rows(release_streams.current_table(spark, state).collect(),
                     latest_releases(releases).collect())


def test_a_backlog_is_taken_in_portions_of_bounded_size(spark, small_tables, tmp_path):
    folder = str(tmp_path / "calls")
    calls = spark.read.parquet(f"{small_tables}/genotype_calls.parquet").select("a_id", "sample_id", "type")
    calls.repartition(4).write.parquet(folder)
    sizes = []
    (storage.file_stream(spark, folder, max_bytes_per_trigger=1).writeStream.trigger(availableNow=True)
     .foreachBatch(lambda batch, _: sizes.append(batch.count())).option("checkpointLocation", str(tmp_path / "state"))
     .start().awaitTermination())
    assert len(sizes) == 4 and sum(sizes) == calls.count()
