"""Test the cache eviction and batching that bound a Python worker's memory use."""

import weakref

import pyarrow as pa

from fieldhouse.llm.texts import blocks, kept_between_tasks, turn_to


def test_worker_cache_is_reused_until_workload_changes():
    turn_to("tokenizing")
    cache_ref = weakref.ref(kept_between_tasks(set, "definition"))
    turn_to("tokenizing")
    assert kept_between_tasks(set, "definition") is cache_ref()
    turn_to("counting")
    assert cache_ref() is None


def test_blocks_split_all_rows_by_size_limit():
    texts = pa.array(["abc", "de", "f", "longer than the limit", None])
    assert [(block.start, block.stop) for block in blocks(texts, 5)] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 5),
    ]
    assert list(blocks(texts[:0], 5)) == []
