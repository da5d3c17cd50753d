from itertools import combinations

import numpy as np
import pytest

from creditloom.llm import queries
from creditloom.llm.language import (
    LanguageModel,
    codewords,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import (
    collect_by_doc_id,
    make_documents,
    generate_text,
    with_extra_columns,
)
from tests.support import column, read_table, table

LABELLED_SCHEMA = "doc_id long, text string, lang string"

# Syllables used to generate the words of each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi nu pe",
    "bb": "ka sch ung ver mi",
    "cc": "да не то ка",
    "dd": "eau oi lo que ré",
}


@pytest.fixture(scope="module")
def model(spark):
    doc_counts = {"aa": 2500, "bb": 700, "cc": 700, "dd": 8}
    rows = [
        (generate_text(n, 30, SYLLABLES[lang]), lang)
        for lang, n_docs in doc_counts.items()
        for n in range(n_docs)
    ]
    rows += [(None, "ee"), ("123", "ee"), ("kalo", None)]
    docs_df = table(
        spark,
        LABELLED_SCHEMA,
        [(doc_id, *row) for doc_id, row in enumerate(rows)] + [(None, *rows[0])] * 2,
    )
    return fit_language_model(
        with_extra_columns(docs_df, "label", "rank", "draw"), sample_size=2400
    )


@pytest.mark.parametrize(
    "n_languages, distance", [(2, 1), (3, 2), (4, 4), (6, 16), (7, 4), (40, 32)]
)
def test_codewords_have_expected_min_hamming_distance(n_languages, distance):
    assert (
        min(
            (left != right).sum()
            for left, right in combinations(codewords(n_languages), 2)
        )
        == distance
    )


def test_decode_corrects_single_bit_errors_and_applies_bit_weights():
    codebook = codewords(4)
    model = LanguageModel(
        tuple("abcd"), codebook, np.empty(0), np.full(codebook.shape, 1 / 7)
    )
    for language, bit in np.ndindex(codebook.shape):
        assert (
            model.decode(
                codebook[language] * np.where(np.arange(7) == bit, -1, 1)
            ).argmax()
            == language
        )

    flipped_bits = np.flatnonzero(codebook[0] != codebook[1])[:3]
    margins = np.where(np.isin(np.arange(7), flipped_bits), codebook[1], codebook[0])
    assert model.decode(margins).argmax() == 1
    model.trust[0] = np.where(np.isin(np.arange(7), flipped_bits), 0, 1 / 4)
    assert model.decode(margins).argmax() == 0


def test_learns_rare_language_despite_class_imbalance(spark, model):
    assert model.languages == tuple(SYLLABLES)
    texts = [
        generate_text("unseen", n_words, SYLLABLES[lang])
        for lang in SYLLABLES
        for n_words in (8, 100_000)
    ]
    predictions_df = identify_languages(make_documents(spark, texts), model)
    assert column(predictions_df, "lang_pred") == [
        lang for lang in SYLLABLES for _ in range(2)
    ]
    assert not any(column(predictions_df, "ambiguous"))


def test_handles_mixed_language_and_non_alphabetic_texts(spark, model):
    mixed_text = f"{generate_text(0, 300, SYLLABLES['aa'])} {generate_text(0, 300, SYLLABLES['cc'])}"
    docs_df = with_extra_columns(
        make_documents(spark, [mixed_text, None, "", "12 + 3 ́", "X"]), "score", "lang"
    )
    rows = collect_by_doc_id(identify_languages(docs_df, model))
    assert (
        rows[0].ambiguous
        and rows[0].lang_pred in ("aa", "cc")
        and rows[4].lang_pred in SYLLABLES
    )
    assert {(rows[n].lang_pred, rows[n].score) for n in (1, 2, 3)} == {("und", 0.0)}


@pytest.mark.parametrize("rows, expected", [([], "und"), ([(0, "only", "aa")], "aa")])
def test_handles_zero_or_one_training_language(spark, rows, expected):
    model = fit_language_model(table(spark, LABELLED_SCHEMA, rows))
    assert (
        column(
            identify_languages(make_documents(spark, ["word"] * 2), model), "lang_pred"
        )
        == [expected] * 2
    )
    assert identify_languages(make_documents(spark, []), model).collect() == []


def test_held_out_accuracy_on_corpus(spark, medium_dir):
    true_labels = {
        doc["doc_id"]: doc["lang"] for doc in read_table(medium_dir, "documents")
    }
    held_out = (
        queries.document_languages(spark, str(medium_dir)).filter("held_out").collect()
    )
    assert sum(
        row.lang_pred == true_labels[row.doc_id] for row in held_out
    ) > 0.98 * len(held_out)
