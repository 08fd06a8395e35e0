import os
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from snapledger.llm.texts import apply_text_udf
from tests.llm.corpus import documents


@pytest.mark.skipif(
    sys.platform != "linux", reason="reads a process's memory from /proc"
)
def test_worker_releases_freed_memory_to_os(spark):
    def get_rss_bytes(pid):
        return int(Path(f"/proc/{pid}/statm").read_text().split()[1]) * os.sysconf(
            "SC_PAGE_SIZE"
        )

    def allocate_memory(texts):
        arrays = [pa.repeat(1, 1 << 19) for _ in range(50)]
        metrics = {
            "worker": os.getpid(),
            "peak": get_rss_bytes("self"),
            "used": sum(array.nbytes for array in arrays),
        }
        return {name: pa.repeat(value, len(texts)) for name, value in metrics.items()}

    metrics_col = apply_text_udf(
        "worker bigint, peak bigint, used bigint", lambda: allocate_memory
    )
    (((worker_pid, peak_rss, allocated_bytes),),) = (
        documents(spark, [(1, "text")]).coalesce(1).select(metrics_col).collect()
    )
    assert get_rss_bytes(worker_pid) < peak_rss - allocated_bytes / 2
