"""Tests that text transforms limit executor buffering and release Python worker memory."""

import mmap
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa

from kinfold.llm import near_dedup
from kinfold.llm.chosen_paths import PARITY_WORDS, SKETCH_TOKENS, SimilarityConfig
from kinfold.llm.frames import map_batches
from kinfold.llm.tables import configure_batch_sizes
from tests.llm.corpus import table


def get_rss_mb():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE / 2**20


def test_uses_small_reader_batch_size_unless_overridden(spark):
    session = spark.newSession()
    config_key = "spark.sql.parquet.columnarReaderBatchSize"
    configure_batch_sizes(session)
    assert session.conf.get(config_key) == "256"
    session.conf.set(config_key, "1000")
    configure_batch_sizes(session)
    assert session.conf.get(config_key) == "1000"


def test_sketches_are_packed_and_avoid_python_udf_row_buffering(spark, capsys):
    sketches_df = near_dedup._sketch_documents(
        table(spark, [(1, "some words"), (2, "")]), SimilarityConfig()
    )
    sketches_df.explain()
    assert "EvalPython" not in capsys.readouterr().out
    sizes = sketches_df.selectExpr(
        "doc_id", "octet_length(tokens)", "octet_length(parity)"
    ).collect()
    assert sorted(sizes) == [
        (1, 2 * SKETCH_TOKENS, 8 * PARITY_WORDS),
        (2, 0, 8 * PARITY_WORDS),
    ]


def test_map_batches_releases_memory_after_task():
    retained_blocks, peak_rss_mb = [], []

    def allocate_memory(batches):
        blocks = [bytearray(b"x") * 2**15 for _ in range(2**12)]
        # Retain a few blocks after the task ends so the allocator cannot shrink the heap on its own.
        retained_blocks.extend(blocks[::-64])
        peak_rss_mb.append(get_rss_mb())
        yield from batches

    batch = pa.record_batch({"doc_id": [1]})
    in_process_df = SimpleNamespace(
        mapInArrow=lambda func, schema: list(func(iter([batch])))
    )
    assert map_batches(in_process_df, allocate_memory, "doc_id bigint") == [batch]
    assert get_rss_mb() < peak_rss_mb[0] - 100
