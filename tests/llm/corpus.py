"""Small synthetic test corpora, with text generated from random syllables."""

import random
import re
import zlib
from itertools import product
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from duebook.operators.frames import constant_table

DOCUMENTS = "doc_id long, text string, lang string, source string"
WORDS = [
    "".join(syllables)
    for syllables in product(*["ba de fi go ku la me ni po ru sa te".split()] * 3)
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score label count token kept keep_id component_id digest shingles text_hash fingerprint verdict spans row doc "
    "size draw block listed node root group part said leaks identity first weight"
).split()


def random_text(seed, n_words=60):
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def replace_random_words(text, seed, n_edits):
    """Replace ``n_edits`` randomly chosen words with tokens that occur nowhere else."""
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = f"new{seed}x{position}"
    return " ".join(words)


def make_documents(spark, texts):
    """Build a documents DataFrame. IDs are the keys if ``texts`` is a dict, otherwise sequential from 0."""
    id_text_pairs = texts.items() if isinstance(texts, dict) else enumerate(texts)
    return constant_table(
        spark,
        [(doc_id, text, "en", "web") for doc_id, text in id_text_pairs],
        DOCUMENTS,
    )


def make_labels(spark, labels):
    return constant_table(spark, labels, "doc_id long, label int")


LONG_TEXT = random_text("long", 170_000)

EDGE_CASE_ROWS = [
    (1, None, None, None),
    (2, "", "en", "web"),
    (3, " \t\r\n", "en", "web"),
    (4, "Él 😀 ÉL\x00", "es", None),
    (5, random_text(5), "en", "books"),
    (5, random_text(5), "en", "books"),
    (6, random_text(5).upper(), "en", "web"),
    (7, random_text(7), "en", "web"),
    (7, random_text(70), "de", "web"),
    (None, random_text(8), "en", "web"),
    (None, None, None, None),
    (-9, LONG_TEXT, "en", "books"),
]
EDGE_CASE_IDS = [row[0] for row in EDGE_CASE_ROWS]


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in (*CONFLICTING_COLUMNS, "a.b"))
    )


def tokenize_lowercase(text):
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def read_input_table(data_dir, table_name):
    return pq.read_table(Path(data_dir) / f"{table_name}.parquet").to_pandas()


def run_corpus_sql(sql, data_dir):
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        connection.read_parquet(str(Path(data_dir) / "documents.parquet")).create_view(
            "documents"
        )
        return pa.table(connection.sql(sql).arrow())
