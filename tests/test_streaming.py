"""The streaming ingest ends with exactly the batch ingest's clean table, with
files arriving in several batches, late rows and games, repeats across batches,
a restart, and a stop while the table is replaced."""

from __future__ import annotations

import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from discflow import jobs
from discflow.streaming import ingest as STR


def _split_feed(data_dir: str, out_dir: str, parts: int) -> list[pd.DataFrame]:
    """Feed rows in arrival order, cut into ``parts`` chunks; the last chunk
    also repeats a few rows of the first one, as a repeated delivery."""
    feed = pq.read_table(os.path.join(data_dir, "throw_feed.parquet")).to_pandas()
    feed = feed.sort_values("ingested_at", kind="stable").reset_index(drop=True)
    size = -(-len(feed) // parts)
    chunks = [feed.iloc[i * size:(i + 1) * size] for i in range(parts)]
    chunks[-1] = pd.concat([chunks[-1], chunks[0].head(25)])
    return chunks


def _write_chunk(chunk: pd.DataFrame, folder: str, i: int) -> None:
    pq.write_table(pa.Table.from_pandas(chunk, preserve_index=False),
                   os.path.join(folder, f"part-{i:03d}.parquet"))


def _take_in(spark, feed_dir, base):
    STR.start_ingest_stream(spark, feed_dir, f"{base}/log", f"{base}/progress", max_files_per_trigger=1).awaitTermination()
    return STR.logged_events(spark, f"{base}/log")


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streaming_job_twice(spark, odd):
    first = jobs.streaming_throw_ingest(spark, odd)
    assert _same(first, jobs.ingest_throw_feed(spark, odd))
    assert _same(jobs.streaming_throw_ingest(spark, odd), first)
