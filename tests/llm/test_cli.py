"""Test that the CLI cleaning jobs can be chained through Parquet directories."""

import pyarrow as pa
import pyarrow.parquet as pq

from flintmill.llm.cli import main
from tests.llm.support import prose


def test_each_job_reads_previous_job_output(spark, tmp_path):
    passage = prose(1, 80)
    benchmark_item = prose(2, 12)
    texts = [f"A{passage}B", f"C{passage}D", f"E {benchmark_item}", "f\ng", "f\ng"]
    pq.write_table(
        pa.table({"doc_id": range(5), "text": texts, "source": ["web"] * 5}),
        tmp_path / "0",
    )
    pq.write_table(
        pa.table({"item_id": [1], "answer": [benchmark_item]}), tmp_path / "items"
    )
    jobs = [
        ["decontaminate", f"--benchmark={tmp_path}/items", "--fields=answer"],
        ["dedup-passages"],
        ["dedup-lines"],
        ["mix", "--weight=web=1", "--budget=2"],
        ["fingerprint"],
        ["shard", f"--map={tmp_path}/map", "--count=2", f"--shards={tmp_path}/shards"],
    ]
    for step, job in enumerate(jobs):
        main([*job, f"--docs={tmp_path}/{step}", f"--result={tmp_path}/{step + 1}"])
    assert sorted(pq.read_table(tmp_path / "shards")["text"].to_pylist()) == sorted(
        ["AB", "CD", "f\ng", ""] * 2
    )
    assert sum(pq.read_table(tmp_path / "6")["documents"].to_pylist()) == 8
