"""Helpers for small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import make_df

# Column names that the operators use internally and that could collide with input columns.
CONFLICTING_COLUMNS = (
    *(
        "score",
        "kept",
        "n_words",
        "secrets",
        "masked",
        "others",
        "row",
        "node",
        "size",
        "shard",
    ),
    *(
        "length",
        "offset",
        "ids",
        "start",
        "host",
        "path",
        "payload",
        "coverage",
        "with.dot",
    ),
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\v\f",
    "one",
    "Crème brûlée, ΟΔΟΣ İPEK 漢字 \U0001f600 zero\u200bwidth\u00a0 \u3000 \u0085 end.",
    "it's  two  spaces ,\n\n and.  a,b.c <|endoftext|> \x00\x1c Cre\u0300me 12.5 ",
]


def make_random_text(seed: int, num_words: int) -> str:
    """Generate random words from a vocabulary large enough to avoid chance phrase repeats."""
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeioué"
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Create a documents DataFrame that also includes ``CONFLICTING_COLUMNS``.

    Each row is a ``(doc_id, text)`` tuple, or a text whose zero-based index is used as its id.
    """
    pairs = [
        row if isinstance(row, tuple) else (index, row)
        for index, row in enumerate(rows)
    ]
    return add_conflicting_columns(make_df(spark, pairs, "doc_id long, text string"))


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_table_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table_name}.parquet")).to_pylist()


def run_corpus_sql(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(str(Path(data_dir, f"{name}.parquet"))).create_view(
                name
            )
        result = connection.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]
