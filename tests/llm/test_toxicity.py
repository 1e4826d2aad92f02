"""Restoring disguised text and scoring it. The insults and their disguises are made up for the tests."""

import itertools
import random
import zlib

import numpy as np
import pytest

from hoptrail.llm import deobfuscation, queries
from hoptrail.llm.toxicity import Lexicon, fit_toxicity, score_toxicity
from tests.llm.support import (
    documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

INSULTS = ["idiot", "stupid", "loser"]


def create_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int").coalesce(1)


@pytest.fixture(scope="module")
def model(spark):
    def make_text(doc_id):
        return f"{prose(doc_id, 30)} {INSULTS[doc_id % 3] if doc_id % 5 == 0 else ''} {prose(1000 + doc_id, 30)}"

    # Near-duplicates of one toxic document. The model must not learn their rare benign word as toxic.
    near_duplicates = [
        f"{prose(7777)} xylophone idiot {prose(seed, 2)}" for seed in range(30)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0 or doc_id >= 300)) for doc_id in range(330)]
    docs_df = documents(
        spark, [*map(make_text, range(300)), *near_duplicates, None, (None, "no id")]
    )
    return fit_toxicity(
        docs_df,
        create_labels_df(
            spark, [*labels, (0, 0), (1, None), (None, 1), (330, 0), (999, 1)]
        ),
    )


@pytest.mark.parametrize(
    ("written", "restored"),
    [
        ("la 1D10T ma", "la idiot ma"),
        ("$tup1d", "stupid"),
        ("mama l o s e r sasa", "mama loser sasa"),
        ("i.d.i.o.t", "idiot"),
        ("s t u p 1 d", "stupid"),
        ("stuuuuupid loserrrr", "stupid loser"),
        ("lo\u200bser", "loser"),
        ("lo" + "o" * 2000 + "ser", "loser"),
        ("bako 2024 tiri 1 0 5", "bako 2024 tiri 1 0 5"),
        ("漢字 😀\n", "漢字 😀\n"),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, written, restored):
    assert model.characters.restore(["", written, "baba"]) == ["", restored, "baba"]


def test_viterbi_finds_minimum_cost_path(model):
    ngram_costs = model.characters.costs
    rng = random.Random(1)
    for _ in range(60):
        buffer = deobfuscation._CharacterBuffer(
            ["".join(rng.choices("ssttoo101$ .a", k=9))]
        )
        positions, costs = buffer.lattice(ngram_costs)

        def path_cost(path):
            decoded = deobfuscation._CharacterBuffer(
                buffer.read(positions, np.array(path, int))
            )
            return (
                ngram_costs[decoded.grams].sum()
                + costs[np.arange(len(positions)), list(path)].sum()
            )

        all_paths = itertools.product(*(np.flatnonzero(row >= 0) for row in costs))
        assert path_cost(
            deobfuscation._viterbi(buffer, positions, costs, ngram_costs)
        ) == min(map(path_cost, all_paths))


def test_lexicon_contains_exactly_the_insults(model):
    assert sorted(model.lexicon.risks) == sorted(INSULTS)


def test_terms_match_at_the_start_of_a_word():
    lexicon = Lexicon({"scum ": [0.9] * 4, "idio": [0.1, 0.2, 0.3, 0.8]}, floor=0.0)
    texts = ["scum", "a scum.", "scumble", "idiots", "peridiole", "x" * 9000 + " idiot"]
    assert list(map(lexicon.score, texts)) == pytest.approx([0.9, 0.9, 0, 0.8, 0, 0.1])


def test_scores_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    long_text = prose(1, 300_000)
    rows = [
        (0, None),
        (1, ""),
        (2, long_text),
        (3, f"{long_text} 1 d 1 o t"),
        (None, "l0ser"),
        (4, "loser"),
        (4, "loser"),
    ]
    scored_df = score_toxicity(
        with_conflicting_columns(documents(spark, rows), "score", "Predicted", "other"),
        model,
        with_text=True,
    )
    table = scored_df.toArrow()
    assert table.column_names == [
        "doc_id",
        "text",
        "score",
        "predicted",
        "other",
        "restored",
    ]
    assert collect_sorted_rows(table, "doc_id", "predicted") == [
        (None, 1),
        (0, 0),
        (1, 0),
        (2, 0),
        (3, 1),
        (4, 1),
        (4, 1),
    ]
    assert all(0 < score < 1 for score in table["score"].to_pylist())


@pytest.mark.parametrize(
    ("texts", "labels"),
    [([], []), (["idiot"], []), (["idiot"], [(0, 1)]), ([""], [(0, 0)])],
)
def test_predicts_non_toxic_unless_trained_on_both_classes(spark, texts, labels):
    docs_df = documents(spark, texts)
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_labels_df(spark, labels))
    )
    assert collect_sorted_rows(scored_df, "predicted") == [(0,)] * len(texts)


def test_held_out_precision_and_recall_on_sample_documents(spark, samples):
    data_dir = f"{samples}/sf0.1"
    labels = {
        row["doc_id"]: row["toxic"] for row in read_stored_rows(data_dir, "labels")
    }
    rows = collect_sorted_rows(
        queries.compute_toxicity_scores(spark, data_dir),
        "doc_id",
        "held_out",
        "predicted",
    )
    assert all(
        held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        for doc_id, held_out, _ in rows
    )
    outcomes = [
        (labels[doc_id], predicted)
        for doc_id, held_out, predicted in rows
        if held_out and doc_id in labels
    ]
    tp, fn, fp = (outcomes.count(outcome) for outcome in [(1, 1), (1, 0), (0, 1)])
    assert tp / (tp + fn) >= 0.9 and tp / (tp + fp) >= 0.9
