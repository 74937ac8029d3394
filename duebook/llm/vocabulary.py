"""A bounded vocabulary of search terms and their document frequencies."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from duebook.llm.arrays import RaggedArray
from duebook.llm.block_max import SparseMatrix
from duebook.llm.tasks import distribute_library
from duebook.llm.texts import iter_chunks


class Vocabulary:
    """Maps distinct term hashes to sequential ids, in the order given."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = pd.Index(hashes.view(np.uint64))

    def __len__(self) -> int:
        return len(self.hashes)

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Return the id of each term, or -1 if it is out of vocabulary."""
        return self.hashes.get_indexer(hashes)

    def frequencies(self, tokens: RaggedArray) -> SparseMatrix:
        """Count the occurrences of each vocabulary term in each text."""
        term_ids = self.numbers(tokens.values)
        in_vocab = tokens.with_values(term_ids).where(term_ids >= 0)
        return SparseMatrix.counting(in_vocab.owners(), in_vocab.values)


def document_frequencies(
    docs: DataFrame,
    n_terms: int,
    count_terms: Callable[[pa.LargeStringArray], SparseMatrix],
) -> np.ndarray:
    """Count the documents that contain each term, pre-aggregating within each partition before the shuffle."""
    distribute_library(docs.sparkSession)

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(n_terms, np.int64)
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                totals += np.bincount(count_terms(texts).columns, minlength=n_terms)
        yield pa.record_batch(
            {"term": np.flatnonzero(totals), "texts": totals[totals > 0]}
        )

    counts = (
        docs.select("text")
        .mapInArrow(aggregate_partition, "term long, texts long")
        .groupBy("term")
        .sum("texts")
        .toArrow()
    )
    frequencies = np.zeros(n_terms, np.int64)
    frequencies[counts[0].to_numpy()] = counts[1].to_numpy()
    return frequencies
