"""Apply vectorised functions to a text column in batches of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fieldhouse.session import distribute_package

# The word-level arrays for a batch use about twenty times as much memory as its text.
MAX_BATCH_BYTES = 1 << 20
MAX_BATCH_ROWS = 10_000
# With Spark's 64 MB default, several copies of each batch and its results are held off-heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "6m"

TextBatchFunction = Callable[[pa.Array], Mapping[str, Sequence]]


def apply_text_udf(
    df: DataFrame, text_col: Column | str, batch_fn: TextBatchFunction, columns: str
) -> DataFrame:
    """Add the `columns` (a DDL schema) that `batch_fn` computes from each batch of `text_col`.

    Only the text column is sent to Python, and nulls are passed as empty strings. No shuffle is
    needed. If the session has no Arrow batch size configured, a small one is set.

    Avoid chaining Python UDFs in one task, because each needs its own worker. Spark reuses those
    workers in rotation, so every later stage would hold two copies of its caches per core.
    """
    distribute_package(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    schema = StructType.fromDDL(columns)
    arrow_schema = to_arrow_schema(schema)

    def apply_in_batches(texts: pa.Array) -> pa.Array:
        turn_to(columns)
        results = (
            batch_fn(texts[batch_slice].fill_null("")) for batch_slice in blocks(texts)
        )
        batches = (
            pa.RecordBatch.from_pydict(result, arrow_schema) for result in results
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    # Mark the UDF nondeterministic so that Spark does not re-evaluate it for filters on its result.
    text_udf = arrow_udf(apply_in_batches, schema).asNondeterministic()
    result_col = unique_column_name(df, "result")
    return (
        df.withColumn(result_col, text_udf(text_col))
        .withColumns({name: col(result_col)[name] for name in schema.names})
        .drop(result_col)
    )


@lru_cache(maxsize=1)
def kept_between_tasks[T](build: Callable[[str], T], definition: str) -> T:
    """Return `build(definition)`, cached across tasks until the Python worker changes workload."""
    return build(definition)


@lru_cache(maxsize=1)
def turn_to(work: str) -> None:
    """Clear this worker's cache if the workload key `work` has changed since the last call.

    Spark reuses Python workers, so one stage's caches would otherwise stay in memory for all
    later stages.
    """
    kept_between_tasks.cache_clear()


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any in `df`, ignoring case."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def blocks(texts: pa.Array, limit: int | None = None) -> Iterator[slice]:
    """Yield slices of at most `MAX_BATCH_ROWS` rows and `limit` bytes.

    `limit` defaults to `MAX_BATCH_BYTES`, and a text that exceeds it gets its own slice. Unused
    Arrow memory is released to the OS before and after iterating, since NumPy and Python cannot
    reuse it.
    """
    limit = limit or MAX_BATCH_BYTES
    pa.default_memory_pool().release_unused()
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    end_offsets = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(texts):
        stop_by_bytes = np.searchsorted(
            end_offsets, end_offsets[start] - sizes[start] + limit, "right"
        )
        stop = min(max(int(stop_by_bytes), start + 1), start + MAX_BATCH_ROWS)
        yield slice(start, stop)
        start = stop
    pa.default_memory_pool().release_unused()


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return each text as UTF-8 bytes."""
    return texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def as_strings(texts: pa.Array) -> list[str]:
    """Decode each text, replacing invalid UTF-8 with U+FFFD."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace and return all words in order, with their row indices."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    row_indices = pc.list_parent_indices(word_lists)
    non_empty = pc.greater(pc.binary_length(words), 0)
    return words.filter(non_empty), row_indices.filter(non_empty).to_numpy()


@dataclass(frozen=True)
class EncodedWords:
    """The words of a text batch, in order, dictionary-encoded as `codes` into `vocabulary`."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and dictionary-encode the words."""
        words, row_indices = split_words(texts)
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), row_indices)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_run_start
