"""Streams that find a backlog of many small files."""

import pytest

from patentlens.streaming import alerts


def _batches(progress) -> int:
    return sum(p.name.isdigit() for p in (progress / "commits").iterdir())


def test_backlog_of_grants_takes_one_batch(spark, odd, tmp_path):
    for table in ("patent", "citation"):
        spark.read.parquet(f"{odd}/{table}.parquet").repartition(10).write.parquet(f"{tmp_path}/{table}")
    alerts.watch_citations(spark, *[f"{tmp_path}/{d}" for d in ("patent", "citation", "out", "progress")])
    assert _batches(tmp_path / "progress") == 1
