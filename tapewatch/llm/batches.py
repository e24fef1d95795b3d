"""Helpers for running NumPy and Arrow code on text inside Spark tasks, in slices of bounded size."""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager
from itertools import pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapewatch.llm.arrays import lengths_to_offsets, run_offsets, value_counts
from tapewatch.session import session_options

SLICE_BYTES = 2**20

_STRIPE_CELLS = 2**10
_STRIPE_SCHEMA = "first long, stripe binary"


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that limits the Arrow batches sent to Python to about `SLICE_BYTES`.

    Each batch is allocated off-heap in the JVM and again in the Python worker, and both retain the memory afterwards.
    """
    return session_options(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(SLICE_BYTES)}
    )


def slice_by_bytes(
    values: pa.Array, sizes: np.ndarray, slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.Array]:
    """Split a batch on value boundaries into slices of at most `slice_bytes` plus one value."""
    for start, end in pairwise(
        run_offsets(lengths_to_offsets(sizes)[:-1] // slice_bytes)
    ):
        yield values[start:end]


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield size-bounded slices of `texts` as `large_string` arrays, replacing nulls with empty strings."""
    for text_slice in slice_by_bytes(
        texts, pc.binary_length(texts).fill_null(0).to_numpy(), slice_bytes
    ):
        yield text_slice.fill_null("").cast(pa.large_string())


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy byte view of a `large_string` or `large_binary` array, and the value offsets into it."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from `func`, which maps a slice of texts to an array of the same length.

    Only the text column is sent to Python. The UDF is marked nondeterministic so that Catalyst does not
    re-evaluate it for every filter on its result.
    """

    def apply_to_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, text_slices(texts, slice_bytes))

    return F.arrow_udf(apply_to_slices, return_type).asNondeterministic()


def sum_over_batches(
    df: DataFrame,
    map_batch: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Compute the element-wise sum of the fixed-shape arrays that `map_batch` yields for each batch.

    Each task computes a partial sum. These are shuffled and merged in stripes, so the driver collects only the total.
    """
    n_cells = math.prod(shape)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in batches:
            for array in map_batch(batch):
                sums += array
        stripes = {
            offset: sums.ravel()[offset : offset + _STRIPE_CELLS]
            for offset in range(0, n_cells, _STRIPE_CELLS)
        }
        yield _serialize_stripes(
            {offset: stripe for offset, stripe in stripes.items() if stripe.any()}
        )

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for offset, stripe in _deserialize_stripes(batch):
                sums[offset] = sums.get(offset, 0) + stripe
        yield _serialize_stripes(sums)

    summed_df = (
        df.mapInArrow(sum_partition, _STRIPE_SCHEMA)
        .repartition("first")
        .mapInArrow(merge_stripes, _STRIPE_SCHEMA)
    )
    total = np.zeros(n_cells)
    for offset, stripe in _deserialize_stripes(summed_df.toArrow()):
        total[offset : offset + len(stripe)] = stripe
    return total.reshape(shape)


def compute_idf(
    docs: DataFrame,
    find_terms: Callable[[pa.Array], tuple[np.ndarray, np.ndarray]],
    n_terms: int,
) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term over the `text` column of `docs`.

    `find_terms` returns the document index and term ID of every term occurrence in a slice.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for texts in text_slices(batch["text"]):
            doc_indices, term_ids = find_terms(texts)
            counts = np.bincount(
                value_counts(doc_indices << 32 | term_ids)[0] & 0xFFFFFFFF,
                minlength=n_terms + 1,
            )
            counts[-1] = len(texts)
            yield counts

    totals = sum_over_batches(
        docs.select("text"), count_doc_frequencies, (n_terms + 1,)
    )
    return 1 + np.log((1 + totals[-1]) / (1 + totals[:-1]))


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size along with its class definition. Each Python worker deserializes it once."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(cloudpickle.dumps(model)))


class _CloudpickleWrapper:
    """Unpickles to the wrapped object. Broadcasts use standard pickle, which would serialize classes by reference."""

    def __init__(self, pickled: bytes):
        self._pickled = pickled

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def _serialize_stripes(stripes: dict[int, np.ndarray]) -> pa.RecordBatch:
    serialized = pa.array(
        [stripe.tobytes() for stripe in stripes.values()], pa.binary()
    )
    return pa.record_batch(
        {"first": pa.array(list(stripes), pa.int64()), "stripe": serialized}
    )


def _deserialize_stripes(
    batch: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[int, np.ndarray]]:
    return zip(
        batch["first"].to_pylist(), map(np.frombuffer, batch["stripe"].to_pylist())
    )
