"""Latent semantic retrieval: fit a latent space with distributed randomised SVD and search texts by cosine similarity."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapewatch.llm.arrays import lengths_to_offsets, ranges, run_offsets, value_counts
from tapewatch.llm.batches import share, sum_over_batches
from tapewatch.llm.words import TokenizedTexts

# Number of hash slots for words, which bounds the document frequency table. One extra slot is reserved for padding.
TERM_SLOTS = 2**18

# Maps each sliding window width to the maximum passage length (in words) it is used for. Windows overlap by 50%.
_WINDOWS = {16: 20, 32: 42, 64: 64}
_NARROWEST, _WIDEST = min(_WINDOWS), max(_WINDOWS)
_WORDS_PER_BATCH = 2**14
_OVERSAMPLING = 10
_ROWS_PER_BATCH = 64

_Hits = tuple[int, np.ndarray, np.ndarray, np.ndarray]


@dataclass
class SparseRows:
    """A sparse matrix in coordinate (COO) format, sorted by row and without duplicate entries."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns])

    def gram_times(self, vectors: np.ndarray) -> np.ndarray:
        """Compute `A.T @ A @ vectors`, where `A` is this matrix.

        A small block of rows uses few columns, so each block is multiplied as a dense matrix over only those columns.
        """
        vectors = vectors.astype(self.values.dtype, copy=False)
        product = np.zeros_like(vectors)
        local_index = np.zeros(len(vectors), np.intp)
        for start, end in pairwise(run_offsets(self.rows // _ROWS_PER_BATCH)):
            columns = self.columns[start:end]
            is_used = np.zeros(len(vectors), bool)
            is_used[columns] = True
            used_columns = np.flatnonzero(is_used)
            local_index[used_columns] = np.arange(len(used_columns))
            block = np.zeros((_ROWS_PER_BATCH, len(used_columns)), vectors.dtype)
            block[self.rows[start:end] % _ROWS_PER_BATCH, local_index[columns]] = (
                self.values[start:end]
            )
            product[used_columns] += block.T @ (
                block @ vectors.take(used_columns, axis=0)
            )
        return product


def randomized_svd(
    table: DataFrame,
    batch_to_rows: Callable[[pa.RecordBatch], Iterable[SparseRows]],
    n_columns: int,
    rank: int,
    n_passes: int = 2,
    start: DataFrame | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top singular values and right singular vectors (Halko, Martinsson and Tropp, SIAM Review 2011).

    `batch_to_rows` builds the matrix rows from each batch of `table`, and the matrix stays on the executors. Each pass
    multiplies a sketch by the Gram matrix, so only sketches of roughly `n_columns` x `rank` values are transferred.
    The sketch is initialised randomly. The first pass only approximates the subspace, and reads `start` instead of
    `table` if it is given.
    """
    product = np.random.default_rng(0).standard_normal(
        (min(rank + _OVERSAMPLING, n_columns), n_columns)
    )
    for source_df in [table if start is None else start, *[table] * (n_passes - 1)]:
        sketch = np.ascontiguousarray(np.linalg.qr(product.T).Q)
        broadcast_sketch = share(table.sparkSession, sketch)
        product = sum_over_batches(
            source_df,
            lambda batch, bc=broadcast_sketch: (
                rows.gram_times(bc.value) for rows in batch_to_rows(batch)
            ),
            sketch.shape,
        ).T
        broadcast_sketch.destroy()
    eigenvalues, eigenvectors = np.linalg.eigh(product @ sketch)
    is_significant = eigenvalues > 1e-10 * eigenvalues.max()
    whitened = (
        eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    ).T @ product
    _, singular_values, singular_vectors = np.linalg.svd(whitened, full_matrices=False)
    return singular_values[:rank], singular_vectors[:rank]


def hash_to_term_slots(words: TokenizedTexts) -> np.ndarray:
    return words.hashes.view(np.int64) & (TERM_SLOTS - 1)


def passage_offsets(words: TokenizedTexts) -> np.ndarray:
    """Return the offsets that split each text evenly into the fewest passages that fit the widest window."""
    n_passages = -(-words.counts // _WIDEST)
    text_ids = np.repeat(np.arange(len(n_passages)), n_passages)
    starts = (
        words.offsets[text_ids]
        + ranges(np.zeros_like(n_passages), n_passages)
        * words.counts[text_ids]
        // n_passages[text_ids]
    )
    return np.append(starts, words.offsets[-1])


class TfIdfVectorizer:
    """Builds TF-IDF vectors for passages, L2-normalised over all words but with columns only for the slots in `terms`."""

    def __init__(self, idf: np.ndarray, terms: np.ndarray):
        self.idf = np.append(idf, 0).astype(np.float32)
        self.terms = terms
        self.column_of_slot = np.full(TERM_SLOTS + 1, len(terms), np.int32)
        self.column_of_slot[terms] = np.arange(len(terms))

    def rows(self, words: TokenizedTexts, offsets: np.ndarray) -> SparseRows:
        flat_indices, counts = value_counts(
            np.repeat(np.arange(len(offsets) - 1), np.diff(offsets)) * TERM_SLOTS
            + hash_to_term_slots(words)
        )
        rows, slots = np.divmod(flat_indices, TERM_SLOTS)
        values = counts * self.idf[slots]
        values /= np.sqrt(np.bincount(rows, values**2))[rows]
        has_column = self.column_of_slot[slots] < len(self.terms)
        return SparseRows(
            rows[has_column], self.column_of_slot[slots[has_column]], values[has_column]
        )


class LatentSearch:
    """Finds text windows that are similar to a set of query passages.

    Windows are projected into the latent space by summing their term vectors. The projection is lossy, so the TF-IDF
    cosine is estimated by dividing the latent dot product by the squared norm of the projected passage and by the
    window's norm in the original space. That norm assumes no word occurs twice, which can only add candidates.

    Consecutive repeats of a word count only for passages that contain such a repeat themselves. They are masked for
    all other passages, because a run of one word would otherwise match every passage containing that word.
    """

    def __init__(
        self,
        vectorizer: TfIdfVectorizer,
        components: np.ndarray,
        passages: SparseRows,
        lengths: np.ndarray,
        has_repeat: np.ndarray,
    ):
        self._weighting = vectorizer
        term_vectors = components.T * vectorizer.idf[vectorizer.terms, None]
        self._term_vectors = np.vstack(
            [term_vectors, np.zeros(len(components))]
        ).astype(np.float32, order="C")
        projected = np.stack([passages.times(component) for component in components])
        query_vectors = (
            projected / np.maximum((projected**2).sum(axis=0), 1e-6)
        ).astype(np.float32)
        window_indices = np.searchsorted(list(_WINDOWS.values()), lengths)
        self._searches = []
        for group_mask in (~has_repeat, has_repeat):
            ids_by_window = [
                np.flatnonzero(group_mask & (window_indices == window))
                for window in range(len(_WINDOWS))
            ]
            self._searches.append(
                [
                    (width, ids, query_vectors[:, ids])
                    for width, ids in zip(_WINDOWS, ids_by_window)
                ]
            )

    def candidates(
        self, words: TokenizedTexts, min_cosine: float
    ) -> Iterator[tuple[int, int, int, int, float]]:
        """Yield (text index, start word, window width, passage index, cosine) for each match of at least `min_cosine`."""
        # Pad each text so that its windows do not depend on its position in the batch.
        stride = _WIDEST // 2
        text_starts = lengths_to_offsets(
            (words.counts + 2 * stride - 1) // stride * stride
        )
        slots = np.full(text_starts[-1] + stride, TERM_SLOTS)
        slots[ranges(text_starts[:-1], words.counts)] = hash_to_term_slots(words)
        is_repeat = np.append(False, slots[1:] == slots[:-1]) & (slots != TERM_SLOTS)

        for batch_start in range(0, text_starts[-1], _WORDS_PER_BATCH):
            batch_slice = slice(batch_start, batch_start + _WORDS_PER_BATCH + stride)
            for width, starts, passage_ids, cosines in self._search(
                slots[batch_slice], is_repeat[batch_slice], min_cosine
            ):
                text_ids = (
                    np.searchsorted(text_starts, batch_start + starts, side="right") - 1
                )
                starts = batch_start + starts - text_starts[text_ids]
                hit_columns = (
                    column[starts < words.counts[text_ids]].tolist()
                    for column in (text_ids, starts, passage_ids, cosines)
                )
                yield from (
                    (text_id, start, width, passage_id, cosine)
                    for text_id, start, passage_id, cosine in zip(*hit_columns)
                )

    def _search(
        self, slots: np.ndarray, is_repeat: np.ndarray, min_cosine: float
    ) -> Iterator[_Hits]:
        """Search with consecutive repeats masked, then unmasked, reprojecting only the half-windows that have a repeat."""
        half_windows, is_repeat = (
            column.reshape(-1, _NARROWEST // 2).T for column in (slots, is_repeat)
        )
        queries_without_repeats, queries_with_repeats = self._searches
        vectors, squared_norms = self._fold(
            np.where(is_repeat, TERM_SLOTS, half_windows)
        )
        yield from self._search_windows(
            vectors, squared_norms, queries_without_repeats, min_cosine
        )
        has_repeat = is_repeat.any(axis=0)
        vectors[has_repeat], squared_norms[has_repeat] = self._fold(
            half_windows[:, has_repeat]
        )
        yield from self._search_windows(
            vectors, squared_norms, queries_with_repeats, min_cosine
        )

    def _fold(self, half_windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        vectors = self._term_vectors.take(
            self._weighting.column_of_slot[half_windows], axis=0
        ).sum(axis=0)
        return vectors, (self._weighting.idf[half_windows] ** 2).sum(axis=0)

    @staticmethod
    def _search_windows(
        vectors: np.ndarray, squared_norms: np.ndarray, queries: list, min_cosine: float
    ) -> Iterator[_Hits]:
        """Yield the hits for each width. A window sums two half-windows; every second window is a half of the next width."""
        for width, passage_ids, query_vectors in queries:
            vectors = vectors[:-1] + vectors[1:]
            squared_norms = squared_norms[:-1] + squared_norms[1:]
            batch_windows = slice(2 * _WORDS_PER_BATCH // width)
            cosines = vectors[batch_windows] @ query_vectors
            cosines /= np.sqrt(np.maximum(squared_norms[batch_windows, None], 1))
            windows, hits = np.divmod(
                np.flatnonzero(cosines >= min_cosine), max(len(passage_ids), 1)
            )
            if len(windows):
                yield width, windows * (width // 2), passage_ids[hits], cosines[
                    windows, hits
                ]
            vectors = vectors[::2]
            squared_norms = squared_norms[::2]
