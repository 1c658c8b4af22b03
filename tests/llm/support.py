"""Helpers for generating synthetic documents and comparing query results with reference SQL."""

import random

import duckdb
from pyspark.sql import functions as F

from tests.support import frame, rows, unordered

# Names that collide with columns created by the operators, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "label",
        "weight",
        "level",
        "listed",
        "component",
        "bucket",
        "text_hash",
        "row",
    ),
    *(
        "found",
        "tree",
        "payload",
        "size",
        "record_id",
        "directory",
        "own",
        "n_tokens",
        "token_ids",
    ),
    "a.b",
)
_SYLLABLES = {
    "aa": "ka to mi su ne ra ho".split(),
    "bb": "sch ung ber lich keit ör".split(),
    "cc": "да но ви ста пр жи".split(),
}


def generate_text(seed, num_words, lang="aa"):
    """Generate `num_words` words of a synthetic language, in eight-word sentences."""
    rng = random.Random(f"{seed} {lang}")
    words = (
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(word + "." * (index % 8 == 7) for index, word in enumerate(words))


def create_documents_df(spark, texts):
    """Create a documents DataFrame from (id, text) pairs, or from plain texts numbered from 0."""
    pairs = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return with_conflicting_columns(frame(spark, "doc_id long, text string", pairs))


def with_conflicting_columns(df):
    return df.select("*", *(F.lit("other").alias(name) for name in CONFLICTING_COLUMNS))


def assert_matches_sql(result, sql, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    expected = connection.sql(sql)
    assert result.columns == expected.columns
    assert unordered(rows(result)) == unordered(expected.fetchall())
