"""Test deobfuscation and toxicity scoring. The insults and obfuscated spellings are synthetic."""

import itertools

import pytest

from tests.builders import make_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_random_text,
    read_table_rows,
)
from tidytill.llm import deobfuscation, queries
from tidytill.llm.deobfuscation import deobfuscate_texts
from tidytill.llm.toxicity import ToxicityModel

INSULTS = ("idiot", "stupid", "loser", "fool")
LABELS_SCHEMA = "doc_id long, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    def make_text(n: int) -> str:
        middle = (
            "hello and well known"
            if n % 5
            else f"{INSULTS[n % 4]} and {INSULTS[(n + 1) % 4]}"
        )
        return f"{make_random_text(n, 20 + n % 70)} {middle} {make_random_text(-n - 1, 20)}"

    labels = [(n, int(n % 5 == 0)) for n in range(400)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    return ToxicityModel.fit(
        documents(spark, list(map(make_text, range(400)))),
        make_df(spark, labels, LABELS_SCHEMA),
    )


def test_deobfuscates_leetspeak_spacing_and_repeated_characters(spark, model):
    cases = {
        "You 1D10T!": "you idiot!",
        "$tup1d, l0$3r": "stupid, loser",
        "so s t u p i d today": "so stupid today",
        "l.o.s.e.r i.d.i.o.t": "loser idiot",
        "i - d - i - o - t": "idiot",
        "s t u p i d  f o o l": "stupid  fool",
        "stuuuuupid foooool iiddiioott id*ot": "stupid fool idiot idiot",
        "Hello, well-known 2024 1.5": "hello, well-known 2024 1.5",
        "": "",
        None: "",
    }
    deobfuscated_df = deobfuscate_texts(
        documents(spark, list(cases)).coalesce(1), model.characters.value, ["text"]
    )
    assert dict(deobfuscated_df.collect()) == cases


@pytest.mark.parametrize("token", ["1d10t", "f00l", "l*s3rr", "b4-d0", "he11ooo"])
def test_viterbi_matches_exhaustive_search(model, token):
    char_model = model.characters.value

    def score_path(path) -> float:
        total = sum(channel_score for _, _, channel_score in path)
        history = []
        for symbol in b"".join(symbols for _, symbols, _ in path) + b"\0":
            ngram = (0, 0, 0, *history, symbol)[-4:]
            total += char_model.log_probabilities.reshape((32,) * 4)[ngram]
            history = [*history, symbol] if symbol else []
        return total

    lattice = [
        deobfuscation._build_lattice_arcs(c, len(list(run)), False)
        for c, run in itertools.groupby(token)
    ]
    best_path = max(itertools.product(*lattice), key=score_path)
    assert char_model.decode(token) == "".join(text for text, _, _ in best_path)


def test_detects_insults_regardless_of_obfuscation_or_position(spark, model):
    filler = make_random_text(7, 40)
    texts = [
        f"{filler} idiot loser",
        f"{filler} 1d10t l o s e r",
        filler,
        *EDGE_CASE_TEXTS,
    ]
    texts += [f"{make_random_text(8, 400_000)} stupid idiot loser fool", "a" * 100_000]
    rows = model.score(
        documents(spark, [*texts, (0, texts[0]), (None, filler)])
    ).collect()
    scores = {row.doc_id: row.score for row in rows}
    assert len(rows) == len(texts) + 2 and all(0 <= row.score <= 1 for row in rows)
    assert (
        scores[0] == scores[1] and scores[2] == scores[None] and scores[3] == scores[4]
    )
    assert sorted(n for n, score in scores.items() if score >= 0.7) == [
        0,
        1,
        len(texts) - 2,
    ]


def test_model_fitted_on_empty_data_predicts_non_toxic(spark):
    empty_df = documents(spark, [])
    untrained_model = ToxicityModel.fit(empty_df, make_df(spark, [], LABELS_SCHEMA))
    assert untrained_model.score(empty_df).isEmpty()
    assert untrained_model.score(documents(spark, ["idiot"])).first().score < 0.1


def test_held_out_recall_and_precision_exceed_thresholds(spark, large_tables):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(large_tables, "labels")
    }
    rows = queries.toxicity_scores(spark, large_tables).filter("held_out").collect()
    outcomes = [
        (labels[row.doc_id], row.predicted) for row in rows if row.doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(pair) for pair in ((1, 1), (1, 0), (0, 1)))
    assert tp / (tp + fn) > 0.85 and tp / (tp + fp) > 0.93
