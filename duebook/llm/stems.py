"""Language-independent prefix stemming, which lets inflected forms count as one term.

A whole word is also a stem, suffixed with ``WORD_END``. For example, ``fool`` matches "fools" but ``fool$`` does not.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from duebook.llm.block_max import SparseMatrix
from duebook.llm.texts import dictionary_encode_terms

WORD_END = "$"
STEM_LENGTHS = np.arange(3, 11)


class StemCounts(NamedTuple):
    """A sparse document-term count matrix over ``stems``, with the total word count of each text."""

    stems: pa.StringArray
    cells: SparseMatrix
    words: np.ndarray

    def only(self, mask: np.ndarray) -> StemCounts:
        """Return the counts of the stems selected by ``mask``, with their ids reindexed."""
        rows, stem_ids, counts = self.cells.pick(mask[self.cells.columns])
        return StemCounts(
            self.stems.filter(mask),
            SparseMatrix(rows, (np.cumsum(mask) - 1)[stem_ids], counts),
            self.words,
        )


def count_stems(
    texts: pa.LargeStringArray, vocabulary: pa.StringArray | None = None
) -> StemCounts:
    """Count the stems in each text, restricted to ``vocabulary`` if given."""
    words, tokens = dictionary_encode_terms(texts)
    prefixes = (pc.utf8_slice_codeunits(words, 0, length) for length in STEM_LENGTHS)
    forms = pa.concat_arrays(
        [pc.binary_join_element_wise(words, WORD_END, ""), *prefixes]
    )
    stems = forms.unique() if vocabulary is None else vocabulary

    ids_by_form = (
        pc.index_in(forms, stems)
        .fill_null(-1)
        .to_numpy()
        .reshape(1 + len(STEM_LENGTHS), len(words))
    )
    ids_by_word = np.where(
        pc.utf8_length(words).to_numpy()[:, None] >= np.append(0, STEM_LENGTHS),
        ids_by_form.T,
        -1,
    )
    matched_tokens = tokens.where((ids_by_word >= 0).any(1)[tokens.values])
    stem_ids = ids_by_word[matched_tokens.values]
    counts = SparseMatrix.counting(
        np.repeat(matched_tokens.owners(), (stem_ids >= 0).sum(1)),
        stem_ids[stem_ids >= 0],
    )
    return StemCounts(stems, counts, tokens.lengths)
