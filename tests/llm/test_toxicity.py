"""Toxicity scoring tests. The insults and threats in this file are synthetic test data."""

import pyarrow as pa
import pytest

from creditloom.llm import queries
from creditloom.llm.clause_grammar import INTENSIFIED, NEGATED, REPORTED, TARGETED
from creditloom.llm.toxicity import (
    SEED_STRENGTH,
    ToxicityModel,
    fit_toxicity,
    score_toxicity,
)
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.support import pairwise_auc, read_table, table

LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize(
    "text, factor",
    [
        ("An idiot", 1),
        ("You're an IDIOT!", TARGETED),
        ("idiot, you", TARGETED),
        ("you total idiot", TARGETED * INTENSIFIED),
        ("you stupid idiot", 2 * TARGETED),
        ("You. An idiot", 1),
        ("you aren't an idiot", TARGETED * NEGATED),
        ("not stupid, but an idiot", NEGATED + 1),
        ("Sam said that you are an idiot", TARGETED * REPORTED),
        ("the word “idiot” suits a moron", REPORTED + 1),
        ("I will kill you", TARGETED),
        ("je vais te tuer", TARGETED),
        ("go kill yourself", TARGETED),
        ("I will never kill you", TARGETED * NEGATED),
        ("I will kill the process", 0),
        ("cigarettes kill you", 0),
        ("an idiom", 0),
    ],
)
def test_clause_weight_depends_on_matched_pattern(text, factor):
    [clauses], _ = ToxicityModel().match(pa.array([text]))
    assert sum(weight for _, _, weight in clauses) == pytest.approx(
        factor * SEED_STRENGTH
    )


def test_seed_model_returns_predictions_and_clause_spans(spark):
    long_text = f"{generate_text(0, 200_000)}. Später: you moron!"
    rows = [
        (0, None),
        (1, ""),
        (2, "you are not an idiot"),
        (3, 'Kim wrote "you idiot"'),
        (None, long_text),
        (1, ""),
    ]
    docs_df = with_extra_columns(
        table(spark, "doc_id long, text string", rows), "score", "clauses"
    )
    scored_df = score_toxicity(docs_df, ToxicityModel())
    rows = collect_by_doc_id(scored_df)
    assert scored_df.count() == 6 and {
        doc_id for doc_id, row in rows.items() if row.predicted
    } == {None}
    assert 0 < rows[0].score == rows[1].score < rows[2].score < rows[3].score < 0.5
    assert [long_text[clause.start : clause.stop] for clause in rows[None].clauses] == [
        "Später: you moron!"
    ]


def test_fit_learns_new_insults_without_overfitting_to_near_duplicates(spark):
    duplicated_text = f"{generate_text('copied', 100)} quillfeather zorblat"
    toxic = [
        f"{generate_text(n, 40)} zorbl{suffix} {generate_text(-n, 40)}"
        for n, suffix in enumerate(["at", "ix", "o", "um"] * 10)
    ]
    toxic += [
        f"{replace_random_words(duplicated_text, n, 1)} zorblat" for n in range(40)
    ]
    clean = [f"{generate_text(n, 80)} loser" for n in range(100, 400)]
    labels = [(n, int(n < len(toxic))) for n in range(len(toxic) + len(clean))] + [
        (0, 0),
        (90, None),
        (None, 1),
    ]
    docs_df = with_extra_columns(make_documents(spark, toxic + clean), "toxic", "word")
    model = fit_toxicity(
        docs_df, with_extra_columns(table(spark, LABEL_SCHEMA, labels), "text")
    )
    eval_texts = [
        f"{generate_text('new', 60)} {word}"
        for word in ("zorblat", "zorblesque", "quillfeather", "loser")
    ]
    assert [
        row.predicted
        for row in score_toxicity(make_documents(spark, eval_texts), model).collect()
    ] == [1, 1, 0, 0]


@pytest.mark.parametrize(
    "texts, labels",
    [([], []), (["calm", None], [(0, 0), (1, 1)]), (["calm"], [(7, 1)])],
)
def test_fit_returns_seed_model_without_usable_training_data(spark, texts, labels):
    docs_df = make_documents(spark, texts)
    model = fit_toxicity(docs_df, table(spark, LABEL_SCHEMA, labels))
    assert model == ToxicityModel() and len(
        score_toxicity(docs_df, model).collect()
    ) == len(texts)


def test_held_out_accuracy_on_the_corpus(spark, data_root):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table(data_root / "sf0.1", "labels")
    }
    scored_rows = (
        queries.toxicity_scores(spark, str(data_root / "sf0.1"))
        .filter("held_out")
        .collect()
    )
    labelled_rows = [
        (row, labels[row.doc_id]) for row in scored_rows if row.doc_id in labels
    ]
    assert (
        pairwise_auc(
            [row.score for row, _ in labelled_rows],
            [label for _, label in labelled_rows],
        )
        > 0.95
    )
    assert sum(row.predicted == label for row, label in labelled_rows) > 0.98 * len(
        labelled_rows
    )
