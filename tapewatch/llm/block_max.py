"""A block-max inverted index (Ding and Suel, SIGIR 2011) for exact top-k search over non-negative sparse vectors."""

import numpy as np

from tapewatch.llm.arrays import ranges, run_offsets


class BlockMaxIndex:
    """Inverted index whose posting lists are split into runs, one per block of rows, with each run's maximum weight.

    The maxima give an upper bound on the score of every row in a block, so a search scans blocks in descending order
    of bound and stops when none can beat the k-th best row. The bounds are tightest if similar rows have adjacent ids.
    """

    def __init__(
        self,
        rows: np.ndarray,
        terms: np.ndarray,
        weights: np.ndarray,
        n_terms: int,
        block_rows: int = 64,
    ):
        order = np.lexsort((rows, terms))
        self._block_rows = block_rows
        self._rows = rows[order]
        self._weights = weights[order]
        terms = terms[order].astype(np.int64)
        self._run_offsets = run_offsets(terms << 32 | self._rows // block_rows)
        run_starts = self._run_offsets[:-1]
        self._run_blocks = self._rows[run_starts] // block_rows
        self._run_maxima = np.maximum.reduceat(self._weights, run_starts)
        self._term_offsets = np.searchsorted(terms[run_starts], np.arange(n_terms + 1))

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top `k` rows by positive inner product, best first, and their scores. Row id breaks ties."""
        runs, run_weights = _expand_children(self._term_offsets, terms, weights)
        run_blocks = self._run_blocks[runs]
        bounds = np.bincount(run_blocks, run_weights * self._run_maxima[runs])
        pending = np.argsort(-bounds, kind="stable")[: np.count_nonzero(bounds)]

        best_rows = np.empty(0, np.int64)
        best_scores = np.empty(0)
        batch_size = 4
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 4 * batch_size
            block_to_slot = np.full(len(bounds), -1)
            block_to_slot[batch] = np.arange(len(batch))
            in_batch = block_to_slot[run_blocks] >= 0
            postings, query_weights = _expand_children(
                self._run_offsets, runs[in_batch], run_weights[in_batch]
            )
            blocks, row_offsets = np.divmod(self._rows[postings], self._block_rows)
            products = query_weights * self._weights[postings]
            scores = np.bincount(
                block_to_slot[blocks] * self._block_rows + row_offsets, products
            )
            slots, row_offsets = np.divmod(np.flatnonzero(scores), self._block_rows)

            rows = np.concatenate(
                [best_rows, batch[slots] * self._block_rows + row_offsets]
            )
            scores = np.concatenate([best_scores, scores[scores > 0]])
            top_k = np.lexsort((rows, -scores))[:k]
            best_rows = rows[top_k]
            best_scores = scores[top_k]
            if len(top_k) == k:
                wins_tie = (bounds[pending] == best_scores[-1]) & (
                    pending * self._block_rows < best_rows[-1]
                )
                pending = pending[(bounds[pending] > best_scores[-1]) | wins_tie]
        return best_rows, best_scores


def _expand_children(
    offsets: np.ndarray, parents: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the child indices of the given parents, and the parent's weight for each child."""
    counts = offsets[parents + 1] - offsets[parents]
    return ranges(offsets[parents], counts), np.repeat(weights, counts)
