import numpy as np
import pytest

from duebook.llm import block_max
from duebook.llm.block_max import BlockMaxIndex, SparseMatrix


def weights(seed, n_rows):
    """Generate weights for a few common and many rare terms, in multiples of 0.25 so that scores often tie."""
    rng = np.random.default_rng(seed)
    return (
        rng.integers(1, 5, (n_rows, 400))
        / 4
        * (rng.random((n_rows, 400)) < 1.5 / np.arange(2, 402))
    )


def to_sparse(matrix):
    return SparseMatrix(*np.nonzero(matrix), matrix[matrix > 0])


@pytest.fixture(params=[(0, 8), (1, 8), (203, 1), (203, 8), (203, 500)], ids=str)
def search(request, monkeypatch):
    monkeypatch.setattr(block_max, "_CELLS", 2000)
    monkeypatch.setattr(block_max, "_LONG_LISTS", 12)
    monkeypatch.setattr(block_max, "_VISITS", 300)
    n_entries, block_size = request.param
    entries = weights(1, n_entries)
    queries = weights(2, 150)
    return (
        BlockMaxIndex(to_sparse(entries), n_entries, 400, block_size),
        to_sparse(queries),
        queries @ entries.T,
    )


@pytest.mark.parametrize("threshold", [0.1, 1.0, 2.25])
def test_wand_threshold_search_matches_brute_force(search, threshold):
    index, queries, scores = search
    assert list(zip(*index.at_least(queries, threshold))) == list(
        zip(*to_sparse(scores * (scores >= threshold)))
    )


@pytest.mark.parametrize("k", [1, 7])
def test_top_k_search_matches_brute_force(search, k):
    index, queries, scores = search
    top_k = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    expected = [
        (row, entry, scores[row, entry])
        for row in range(150)
        for entry in top_k[row]
        if scores[row, entry]
    ]
    assert list(zip(*index.nearest(queries, k))) == expected


def test_search_prunes_most_blocks(monkeypatch):
    index = BlockMaxIndex(to_sparse(weights(1, 800)), 800, 400, 4)
    block_read_counts = []
    original_open = index._open

    def spy_open(queries, rows, blocks):
        block_read_counts.append(len(blocks))
        return original_open(queries, rows, blocks)

    monkeypatch.setattr(index, "_open", spy_open)
    index.at_least(to_sparse(weights(2, 100)), 2.5)
    index.nearest(to_sparse(weights(2, 100)), 1)
    assert sum(block_read_counts) < 0.1 * 2 * 100 * index.n_blocks
