"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR

The data directory contains the ``documents``, ``labels`` and ``benchmark`` tables. Each stage
processes the full output of the previous one. All stages except the last preserve the input
columns, regardless of their names, and every stage returns an empty table for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.functions.literals import quoted
from tidytill.llm import tables
from tidytill.llm.decontamination import find_overlaps
from tidytill.llm.packing import assemble_sequences, pack
from tidytill.llm.quality import fit_log_ratios, score_quality
from tidytill.llm.queries import SEQUENCE_LENGTH, training_pieces
from tidytill.llm.secret_scan import Formats, mask_secrets, extract_pattern_credentials
from tidytill.llm.similarity_join import similarity_join
from tidytill.llm.tasks import deduplicate_by_key
from tidytill.operators.joins import lookup_join
from tidytill.runtime.session import build_session
from tidytill.runtime.workspace import releasing_stages, scratch_path
from tidytill.sources.tables import write_table


def drop_poor_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows that pass the quality rules and score as similar to the trusted documents.

    Null, empty and short texts are dropped. Duplicate rows and rows with a null id are scored
    like any other row.
    """
    log_ratios = fit_log_ratios(tables.filter_trusted_docs(docs, sf_dir), docs)
    scored_df = score_quality(
        _nest_extra_columns(docs), log_ratios, keep=["text", "others"]
    )
    return _unnest_extra_columns(scored_df.filter("kept"), docs.columns)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Rows that share an id are deduplicated by keeping the maximum text. Rows with a null id are
    dropped. Texts with no words never count as duplicates and are kept.
    """
    duplicates_df = similarity_join(docs).filter("class_id <> doc_id")
    return _exclude_docs(deduplicate_by_key(docs), duplicates_df)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows for document ids that are contaminated with a benchmark item.

    Rows with a null id cannot be checked, so they are dropped too. Null and empty texts are kept.
    """
    overlaps_df = find_overlaps(docs, tables.benchmark(spark, sf_dir))
    return _exclude_docs(docs.filter("doc_id IS NOT NULL"), overlaps_df)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask every secret and update the ``n_chars`` column if it exists.

    No rows are dropped. Rows without secrets, including null and empty texts, are unchanged.
    """
    formats = Formats.learn(extract_pattern_credentials(docs), docs)
    masked_df = mask_secrets(
        _nest_extra_columns(docs), formats, keep=["text", "others"]
    )
    if "n_chars" in docs.columns:
        length = F.length("masked").cast(docs.schema["n_chars"].dataType)
        updated_struct = F.col("others").withField(
            "n_chars", F.coalesce(length, "others.n_chars")
        )
        masked_df = masked_df.withColumn("others", updated_struct)
    return _unnest_extra_columns(
        masked_df.withColumn("text", F.coalesce("masked", "text")), docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and position in a sequence.

    A null or empty text yields one chunk containing only the end-of-text token. Duplicate rows
    are each packed, and rows with a null id are dropped.
    """
    return pack(training_pieces(docs), SEQUENCE_LENGTH)


STAGES = [
    ("quality", drop_poor_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = tables.documents(spark, sf_dir)
    for stage_name, transform in STAGES:
        with releasing_stages():
            docs = write_table(
                transform(spark, docs, sf_dir), scratch_path(spark, stage_name)
            )
    return docs


def _nest_extra_columns(docs: DataFrame) -> DataFrame:
    """Nest all columns except ``text`` in a struct to avoid name collisions with result columns."""
    return docs.select(
        "text", F.struct(*map(quoted, docs.drop("text").columns)).alias("others")
    )


def _unnest_extra_columns(docs: DataFrame, columns: list[str]) -> DataFrame:
    return docs.select("text", "others.*").select(*map(quoted, columns))


def _exclude_docs(docs: DataFrame, excluded_df: DataFrame) -> DataFrame:
    filtered_df = lookup_join(
        docs, excluded_df.select("doc_id"), ["doc_id"], "text", "left_anti"
    )
    return filtered_df.select(*map(quoted, docs.columns))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents, labels and benchmark tables"
    )
    parser.add_argument(
        "output_dir", help="new folder for one Parquet row per sequence"
    )
    arguments = parser.parse_args()
    assemble_sequences(run(build_session(), arguments.data_dir)).write.parquet(
        arguments.output_dir
    )
