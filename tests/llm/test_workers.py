"""What Python workers hold between tasks."""

from __future__ import annotations

import re
import sys
from pathlib import Path

import pyarrow as pa
import pytest

from shipshape.llm.packing import pack_documents
from shipshape.llm.repeated_text import remove_repeats
from shipshape.llm.tokens import BYTE_BPE, tokenizer_path
from shipshape.llm.workers import frugal


@pytest.mark.skipif(sys.platform != "linux", reason="reads /proc")
def test_a_task_returns_the_memory_it_freed():
    held = lambda: int(re.search(r"VmRSS:\s+(\d+)", Path("/proc/self/status").read_text())[1]) / 1024

    def work(batches):
        for batch in batches:
            # Small pieces, the last of which stays, so that the C library keeps the freed ones.
            words = [bytes(2_000) for _ in range(100_000)]
            kept.append(words[-1])
            yield batch

    kept: list[bytes] = []
    batch = pa.record_batch([pa.array([1])], names=["a"])
    before = held()
    assert list(frugal(work)(iter([batch]))) == [batch]
    assert held() - before < 50


def test_tasks_on_texts_return_their_memory(docs, monkeypatch):
    seen = []
    monkeypatch.setattr(type(docs), "mapInArrow", lambda self, task, schema, *a, real=type(docs).mapInArrow: (
        seen.append(task.__qualname__), real(self, task, schema, *a))[1])
    remove_repeats(docs)
    pack_documents(docs, tokenizer_path(BYTE_BPE))
    assert len(seen) == 4 and set(seen) == {frugal(iter).__qualname__}
