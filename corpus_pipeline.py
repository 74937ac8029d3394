"""Build a training mixture from raw documents: quality filtering, deduplication, decontamination and source mixing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables. Every stage but the last only filters ``docs``, preserving all columns and values. Text is
never truncated, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from duebook.llm import decontamination, exact_dedup, jaccard_join, mixing, quality
from duebook.llm.queries import read_benchmark_items, read_labels, read_table
from duebook.session import build_session
from duebook.sources.workspace import materialise


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the quality classifier on the labelled documents in ``sf_dir`` and drop the rows it rejects.

    Null text is treated as an empty string, and duplicate rows get the same prediction. All documents are kept
    unless the training data contains both classes.
    """
    model = quality.fit_quality_model(
        read_table(spark, sf_dir, "documents"), read_labels(spark, sf_dir, "quality")
    )
    return quality.filter_by_quality(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest id. Null and empty text are treated as equal."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Rows with no words or a null id are kept."""
    return jaccard_join.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item, regardless of id. Rows with null or empty text are kept."""
    return decontamination.drop_contaminated(docs, read_benchmark_items(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size."""
    return mixing.mix_sources(docs)


STAGES = [
    ("quality_filter", filter_quality),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument("result_dir", help="a new folder for the mixture, as Parquet")
    options = parser.parse_args()
    run(build_session(), options.data_dir).orderBy("shuffle_key").write.parquet(
        options.result_dir
    )
