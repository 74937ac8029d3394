"""Jobs that run each operator on a folder of corpus tables with production settings.

The classifiers exclude one fold of the documents from training and flag it as ``held_out``, so that they can be
evaluated on unseen rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    to_json,
    transform,
)

from duebook.llm import (
    chat_format,
    decontamination,
    exact_dedup,
    jaccard_join,
    language_id,
    lm_scoring,
    mixing,
    quality,
    secret_scan,
    toxicity,
)
from duebook.llm.specimens import generate_synthetic_credentials
from duebook.llm.training import in_fold
from duebook.operators.sizing import ensure_parallelism
from duebook.sources.filesystem import join_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``folder``."""
    return spark.read.parquet(join_path(folder, f"{name}.parquet"))


def read_labels(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """Read ``doc_id`` and one column of the ``labels`` table, aliased to ``label``."""
    return read_table(spark, folder, "labels").select(
        "doc_id", col(column).alias("label")
    )


def read_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``benchmark`` table and split its items into questions and answers."""
    return decontamination.split_items(read_table(spark, folder, "benchmark"))


def near_copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, connected by a Jaccard similarity of at least 0.8 on five-word shingles."""
    return jaccard_join.cluster_near_duplicates(
        ensure_parallelism(read_table(spark, folder, "documents"))
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for quality, training on the labels of two thirds of them."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(3, 1)
    model = quality.fit_quality_model(
        docs, read_labels(spark, folder, "quality").where(~held_out)
    )
    scores = quality.score_quality(ensure_parallelism(docs), model)
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", _predicted_label()
    )


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Build one shuffled epoch in which each source is weighted by the square root of its size."""
    return mixing.mix_sources(read_table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language, training on three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = in_fold(4, 2)
    predictions = language_id.identify_languages(
        ensure_parallelism(docs), language_id.fit_language_model(docs.where(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Map every document to the one retained from its group of exact duplicates."""
    return exact_dedup.find_exact_duplicates(
        read_table(spark, folder, "documents")
    ).drop("text_hash")


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a bigram model trained on nine tenths of them."""
    docs = ensure_parallelism(read_table(spark, folder, "documents"))
    held_out = in_fold(10, 0)
    model = lm_scoring.fit_ngram_model(docs.where(~held_out))
    train_tokens = lit(model.totals.tokens).cast("long").alias("train_tokens")
    return lm_scoring.score_texts(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity by its nearest neighbours, training on four fifths of the labels."""
    docs = ensure_parallelism(read_table(spark, folder, "documents"))
    held_out = in_fold(5, 0)
    model = toxicity.fit_toxicity_model(
        docs, read_labels(spark, folder, "toxic").where(~held_out)
    )
    scores = toxicity.score_toxicity(docs, model)
    evidence_cols = array_join("stems", " ").alias("stems"), to_json("evidence").alias(
        "evidence"
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted_label(),
        "vote",
        *evidence_cols,
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Scan documents for secrets with fixed rules and formats inferred from rule matches and synthetic credentials.

    Each reported span covers the full match, so an assignment's span runs from the name to the end of the value.
    """
    docs = ensure_parallelism(read_table(spark, folder, "documents"))
    credentials = secret_scan.extract_rule_credentials(docs).union(
        generate_synthetic_credentials(spark)
    )
    findings = secret_scan.find_secrets(
        docs, secret_scan.fit_secret_formats(docs, credentials)
    )

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def to_sortable_struct(span: Column) -> Column:
        precedence = array_position(lit(list(secret_scan.KINDS)), span["kind"])
        serialized = concat_ws(":", span["kind"], span["match_start"], span["end"])
        return struct(
            span["match_start"].alias("start"),
            precedence.alias("precedence"),
            serialized.alias("written"),
        )

    def serialize_spans(*kinds: str) -> Column:
        return array_join(
            sort_array(transform(filter_spans(*kinds), to_sortable_struct))["written"],
            ",",
        )

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.RULES
        ),
        sha2(serialize_spans(*secret_scan.RULES), 256).alias("base_sha256"),
        serialize_spans(*secret_scan.KINDS).alias("spans"),
        size(filter_spans(secret_scan.INFERRED_KIND)).cast("long").alias("n_format"),
    )


def chat_perspectives(spark: SparkSession, folder: str) -> DataFrame:
    """Render every conversation from each participant's perspective, with the spans to train on."""
    return chat_format.render_per_participant(
        read_table(spark, folder, "conversations")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item, reporting the matched items and the coverage of each."""
    docs = ensure_parallelism(read_table(spark, folder, "documents"))
    return decontamination.mark_contaminated(
        docs, read_benchmark_items(spark, folder)
    ).withColumn("leaks", to_json("leaks"))


def _predicted_label() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")


JOBS = (
    exact_copies,
    near_copy_classes,
    quality_scores,
    document_languages,
    language_model_scores,
    toxicity_scores,
    secret_spans,
    benchmark_leaks,
    chat_perspectives,
    source_mixture,
)
