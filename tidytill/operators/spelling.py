"""Fuzzy matching of strings at edit distance 1, without pairwise comparison.

Two distinct strings differ by one insertion, deletion or substitution if and only if they share a
*context*: a prefix and a suffix with at most one character between them. All strings that share a
context are one edit apart, so contexts work as equi-join keys and matches need no verification.
"""

from pyspark.sql import DataFrame

from tidytill.operators.components import build_edges_by_shared_key
from tidytill.operators.joins import lookup_join
from tidytill.runtime.workspace import checkpoint

_CONTEXT_HASH_COLUMNS = ["frame_a", "frame_b"]


def build_single_edit_edges(df: DataFrame, node_col: str, text_col: str) -> DataFrame:
    """Build edges connecting strings one code point edit apart. Nodes and strings must be unique.

    A string of n characters has about 2n contexts. To prune most of them, block contexts are
    computed first, each omitting a block of about sqrt(n) characters. Only blocks whose context
    is shared with another string are expanded into character contexts.
    """
    blocks_df = checkpoint(
        _block_contexts(df.select(node_col, text_col).toDF("node", "t"))
    )
    shared_df = (
        blocks_df.groupBy(*_CONTEXT_HASH_COLUMNS)
        .count()
        .filter("count > 1")
        .drop("count")
    )
    candidates_df = lookup_join(
        blocks_df, shared_df, _CONTEXT_HASH_COLUMNS, spread_by="node", how="left_semi"
    )
    return build_edges_by_shared_key(
        checkpoint(_character_contexts(candidates_df)),
        "node",
        _CONTEXT_HASH_COLUMNS,
        row_id="node",
    )


def _hash_128(args_sql: str) -> list[str]:
    """Build a 128-bit hash, so any context takes 16 bytes with negligible collision risk."""
    return [
        f"xxhash64({seed}, {args_sql}) AS {name}"
        for seed, name in enumerate(_CONTEXT_HASH_COLUMNS)
    ]


def _block_contexts(df: DataFrame) -> DataFrame:
    """Split each string into blocks and hash the context around each block.

    Block boundaries follow the longer string of a pair, so each string is processed twice: at its
    own length, and as the shorter string (``short`` = 1), missing one character in the block.
    """
    return (
        df.selectExpr(
            "node", "t", "length(t) AS length", "explode(array(0, 1)) AS short"
        )
        .selectExpr("*", "int(sqrt(length + short)) + 1 AS width")
        .selectExpr(
            "*", "explode(sequence(0, greatest(length + short - 1, 0), width)) AS start"
        )
        .selectExpr(
            "node",
            "short",
            "substr(t, start + 1, width - short) AS block",
            *_hash_128(
                "length + short, start, left(t, start), substr(t, start + width - short + 1)"
            ),
        )
    )


def _character_contexts(blocks_df: DataFrame) -> DataFrame:
    """Hash the context around each character of a block, or each insertion point if ``short``."""
    return (
        blocks_df.filter("length(block) + short > 0")
        .selectExpr("*", "explode(sequence(0, length(block) + short - 1)) AS at")
        .selectExpr(
            "node",
            *_hash_128(
                f"{', '.join(_CONTEXT_HASH_COLUMNS)}, at, left(block, at), substr(block, at + 2 - short)"
            ),
        )
    )
