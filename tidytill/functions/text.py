"""String normalization: missing-value tokens, whitespace and case."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder strings that spreadsheets and CSV tools write for missing values.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a run of Unicode whitespace or the four ASCII separator control characters. The lookbehind
# skips a single space after a printable ASCII character, which is common and needs no change.
_WHITESPACE_RUN_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]++(?<![!-~] )"


def null_if_missing(text: Column) -> Column:
    """Replace missing-value tokens with null. Matching is case- and whitespace-sensitive."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def null_if_missing_columns(columns: Iterable[str]) -> dict[str, Column]:
    """Build ``null_if_missing`` expressions for many columns, using one call to Spark for each."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return {
        name: F.expr(f"if(`{name}` IN ({tokens}), NULL, `{name}`)") for name in columns
    }


def squash_whitespace(text: Column) -> Column:
    """Trim a string and collapse each internal run of whitespace to a single space."""
    return F.trim(F.regexp_replace(text, _WHITESPACE_RUN_PATTERN, " "))


def lower_case(text: Column) -> Column:
    """Lowercase using Unicode default rules. Plain ``lower`` depends on each executor's locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def lookup_key(text: Column) -> Column:
    """Build a lookup key by normalizing whitespace and lowercasing."""
    return lower_case(squash_whitespace(text))


def row_digest(columns: Iterable[Column | str]) -> Column:
    """Hash string columns with SHA-256 so that rows can be compared by a 32-byte digest."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))
