"""Test secret detection with patterns and learned formats. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string
from itertools import product

import pytest

from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_table_rows,
)
from tidytill.llm import queries, tables
from tidytill.llm.automata import Automaton
from tidytill.llm.secret_scan import (
    Formats,
    find_secrets,
    mask_secrets,
    extract_pattern_credentials,
)

HEX = "0123456789abcdef"
BASE62 = string.ascii_letters + string.digits
ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)


def make_fake_secret(seed: int, alphabet: str, length: int, prefix: str = "") -> str:
    return prefix + "".join(random.Random(seed).choices(alphabet, k=length))


def reference_pattern_spans(
    text: str | None, group: int = 2
) -> list[tuple[str, int, int]]:
    text = text or ""
    spans = [
        ("assign", *m.span(group))
        for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text)
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def formats(spark):
    rows = [("vendor", make_fake_secret(n, BASE62, 24, "vnd_")) for n in range(300)]
    rows += [("pin", make_fake_secret(n, HEX, 18)) for n in range(300)] + [
        (None, "x"),
        ("pin", None),
    ]
    background_texts = [
        f"{make_random_text(n, 300)} {make_random_text(n, 9).upper()} {make_fake_secret(n, string.digits, 16)}"
        for n in range(99)
    ]
    return Formats.learn(
        make_df(spark, rows, "kind string, value string"),
        documents(spark, background_texts),
    )


def test_patterns_match_reference_on_edge_case_long_and_duplicate_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        f'é\U0001f600 API_KEY\' : "{make_fake_secret(1, HEX, 24)}" {make_fake_secret(2, HEX, 23)}',
        "token=short secret=token=abcdef to\u212aen=abcdefg passwd=\nabcdefg",
        f"{make_fake_secret(3, 'AB23', 16, 'xAKIA')} {make_fake_secret(3, 'AB23', 15, 'AKIA')}",
        f"{make_random_text(4, 200_000)} password={'a' * 50_000}",
    ]
    rows = find_secrets(
        documents(spark, [*texts, (None, texts[-2])] * 2), keep=["text"]
    ).collect()
    assert len(rows) == 2 * len(texts) + 2
    assert all(
        [span[:3] for span in row.secrets] == reference_pattern_spans(row.text)
        for row in rows
    )
    assert all(
        row.text[span.start : span.end] == span.value
        for row in rows
        for span in row.secrets
    )


def test_state_merging_recovers_prefix_and_loop():
    automaton = Automaton.infer(
        make_fake_secret(n, BASE62, 30, "key-") for n in range(500)
    )
    assert len(automaton.arcs) <= 6
    unseen = make_fake_secret(999, BASE62, 30)
    assert (
        automaton.log_likelihood(f"key-{unseen}")
        > automaton.log_likelihood(f"kye-{unseen}") + 3
    )


def test_automaton_is_normalized_and_approximates_training_distribution():
    rng = random.Random(1)
    automaton = Automaton.infer(
        "+-" * int(math.log(rng.random(), 0.5)) for _ in range(2000)
    )
    texts = (
        "".join(symbols)
        for length in range(13)
        for symbols in product("+-", repeat=length)
    )
    total_probability = sum(math.exp(automaton.log_likelihood(text)) for text in texts)
    assert total_probability == pytest.approx(1, abs=0.02)
    assert math.exp(automaton.log_likelihood("+-+-")) == pytest.approx(1 / 8, abs=0.01)
    assert len(automaton.arcs) == 2


def test_learned_formats_detect_held_out_keys_without_false_positives(spark, formats):
    keys = [
        (
            make_fake_secret(n, BASE62, 24, "vnd_")
            if n % 2
            else make_fake_secret(n, HEX, 18)
        )
        for n in range(900, 1000)
    ]
    non_secrets = [
        make_random_text(n, 12).replace(" ", "").replace("é", "e")
        for n in range(500, 540)
    ]
    non_secrets += [word.upper() for word in non_secrets] + [
        make_fake_secret(n, string.digits, 16) for n in range(500, 540)
    ]
    docs = documents(spark, [f"é {token}, ü {token}" for token in keys + non_secrets])
    rows = find_secrets(docs, formats, keep=["text"]).collect()
    detected = {row.text[span.start : span.end] for row in rows for span in row.secrets}
    assert detected <= set(keys) and len(detected) >= 97
    assert all(
        span.log_odds >= formats.min_log_odds for row in rows for span in row.secrets
    )


def test_formats_learned_from_corpus_detect_keys_too_short_for_patterns(
    spark, large_tables
):
    docs = tables.documents(spark, large_tables)
    train_df = docs.filter("doc_id % 2 = 0")
    learned_formats = Formats.learn(extract_pattern_credentials(train_df), train_df)
    held_out_df = extract_pattern_credentials(docs).subtract(
        extract_pattern_credentials(train_df)
    )
    short_keys_df = held_out_df.filter("kind = 'hex'").selectExpr(
        "'see ' || left(value, 20) || '.' AS text"
    )
    kinds = [
        [span.kind for span in row.secrets]
        for row in find_secrets(short_keys_df, learned_formats, ()).collect()
    ]
    assert len(kinds) > 10 and kinds.count(["format"]) > 0.9 * len(kinds)


def test_masking_replaces_only_secrets(spark, formats):
    text = f'é token = "{make_fake_secret(1, HEX, 40)}" and {make_fake_secret(901, BASE62, 24, "vnd_")}.'
    masked_df = mask_secrets(documents(spark, [text, "clean", None]), formats).orderBy(
        "doc_id"
    )
    assert [row.masked for row in masked_df.collect()] == [
        'é token = "[SECRET]" and [SECRET].',
        None,
        None,
    ]


def test_empty_input_learns_no_formats_and_returns_no_rows(spark):
    empty_df = documents(spark, [])
    empty_formats = Formats.learn(extract_pattern_credentials(empty_df), empty_df)
    assert (
        not empty_formats.automata and find_secrets(empty_df, empty_formats).isEmpty()
    )


def test_query_hashes_and_includes_pattern_spans(spark, medium_tables):
    rows_by_id = {
        row.doc_id: row for row in queries.secret_spans(spark, medium_tables).collect()
    }
    for document in read_table_rows(medium_tables, "documents"):
        spans, row = reference_pattern_spans(document["text"], group=0), rows_by_id.pop(
            document["doc_id"]
        )
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert row[1:4] == tuple(
            sum(s[0] == kind for s in spans) for kind in ("assign", "access", "hex")
        )
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
    assert not rows_by_id


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    expected = {
        f'é Token = "{make_fake_secret(1, HEX, 24)}"': "assign:2:35,hex:11:35",
        f"{make_fake_secret(2, HEX, 23)}api_key:abcdef": "hex:0:24,assign:23:37",
        "secret=short": "",
    }
    documents(spark, list(expected)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [row.base_sha256 for row in rows] == [
        hashlib.sha256(spans.encode()).hexdigest() for spans in expected.values()
    ]
