"""Queries that run each corpus operator over the full tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidytill.llm import packing, quality, secret_scan, tables, token_files, warc
from tidytill.llm.decontamination import flag_contaminated
from tidytill.llm.repeats import deduplicate_substrings
from tidytill.llm.similarity_join import similarity_join
from tidytill.llm.tokens import TextEncoder, get_tokenizer_path
from tidytill.llm.toxicity import ToxicityModel
from tidytill.llm.url_filter import UrlRule, classify_urls
from tidytill.runtime.workspace import scratch_path

SEQUENCE_LENGTH = 2048
TOXICITY_THRESHOLD = 0.7
URL_RULES = (
    UrlRule("block", "net"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

# Matches scripts, styles, comments and tags. Unclosed markup matches to the end of the page.
_MARKUP_PATTERN = r"(?is)<(?:(script|style)\b.*?(?:</\1>|\z)|!--.*?(?:-->|\z)|[^>]*+>?)"


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out a third of the labels from training."""
    docs = tables.documents(spark, data_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = ToxicityModel.fit(docs, tables.labels(spark, data_dir).filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "n_cues",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its neighbor count at similarity >= 0.8."""
    return similarity_join(tables.documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page by the URL rules, falling back to its host's fraction of bad pages.

    Pages are unlabeled, so labels are derived from the quality rules: a page is bad if its visible
    text fails the rules or has more than one symbol per ten words.
    """
    pages = tables.pages(spark, data_dir)
    page_texts = pages.select(
        "url", F.regexp_replace("html", _MARKUP_PATTERN, " ").alias("text")
    )
    labels = quality.apply_quality_rules(page_texts.dropna(), keep=["url"]).selectExpr(
        "url", "base_failed OR 10 * n_symbols > n_words AS bad"
    )
    return classify_urls(pages, labels, URL_RULES)


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives and read each record back through the archive index."""
    pages = tables.pages(spark, data_dir)
    path = scratch_path(spark, "crawl")
    warc.write_archives(pages, path)
    return warc.read_captures(pages, path).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals when 50-byte substrings are kept only in their first document."""
    return deduplicate_substrings(tables.documents(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of any benchmark item, in any order."""
    return flag_contaminated(
        tables.documents(spark, data_dir), tables.benchmark(spark, data_dir)
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether it passes the rules and resembles trusted text."""
    docs = tables.documents(spark, data_dir)
    log_ratios = quality.fit_log_ratios(
        tables.filter_trusted_docs(docs, data_dir), docs
    )
    scored = quality.score_quality(docs, log_ratios)
    return scored.select(*scored.drop("log_ratio").columns, "log_ratio")


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in each document using fixed patterns and formats learned from their matches.

    Each span covers the full match, so the span of an assignment starts at the variable name.
    """
    docs = tables.documents(spark, data_dir)
    formats = secret_scan.Formats.learn(
        secret_scan.extract_pattern_credentials(docs), docs
    )

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def to_sortable_span(secret: Column) -> Column:
        kind = secret["kind"]
        start = secret["match_start"]
        return F.struct(
            start.alias("start"),
            F.array_position(F.lit(secret_scan.KINDS), kind).alias("rank"),
            F.concat_ws(":", kind, start, secret["end"]).alias("span"),
        )

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.sort_array(F.transform(secrets, to_sortable_span))["span"], ","
        )

    return secret_scan.find_secrets(docs, formats).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ),
        F.sha2(format_spans(filter_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("secrets")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return each piece's position."""
    pieces = training_pieces(tables.documents(spark, data_dir))
    return packing.pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write compressed token files and read back each document's position and checksum."""
    encoder = TextEncoder.load(spark, get_tokenizer_path("byte_bpe_50k.json"), end_id=2)
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(tables.documents(spark, data_dir), path, encoder)
    stored = token_files.read_token_files(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def training_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize documents and split them into pieces that fit in a training sequence."""
    encoder = TextEncoder.load(
        docs.sparkSession, get_tokenizer_path("word_bpe_49k.json"), end_id=0
    )
    return packing.split_documents(docs, encoder, SEQUENCE_LENGTH)
