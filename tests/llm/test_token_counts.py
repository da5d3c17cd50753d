import random
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from creditloom.llm import queries, token_counts
from creditloom.llm.token_counts import CHUNK_SIZE, count_tokens, load_counter
from creditloom.llm.vocabularies import tokenizer_path
from tests.llm.support import make_documents, generate_text, with_extra_columns
from tests.support import assert_same_rows, read_table, table

TOKENIZER_PATH = tokenizer_path(queries.COUNTING_TOKENIZER)
REFERENCE_TOKENIZER = SentencePieceProcessor(model_file=TOKENIZER_PATH)


def assert_counts_match_reference(texts):
    assert load_counter(Path(TOKENIZER_PATH).read_bytes()).count(texts).tolist() == [
        len(REFERENCE_TOKENIZER.encode(t)) for t in texts
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.text() | st.text("ab ▁\r\n=-*.;)", max_size=400), max_size=5))
def test_counts_match_reference_for_arbitrary_text(texts):
    assert_counts_match_reference(texts)


def test_counts_match_reference_for_concatenated_vocabulary_pieces():
    rng = random.Random(0)
    pieces = [
        REFERENCE_TOKENIZER.id_to_piece(token_id)
        for token_id in range(len(REFERENCE_TOKENIZER))
    ]
    texts = ["".join(rng.choices(pieces, k=40)) for _ in range(150)]
    assert_counts_match_reference(
        [*texts, *(text.replace("▁", "") for text in texts), "<s>a</s><unk><0x41>"]
    )


@pytest.mark.parametrize("unit", ["a", " ", "ab", "-=", "\r", "梦", "😀"])
def test_state_propagates_across_chunks_of_repeated_text(unit):
    assert_counts_match_reference(
        [
            f"x{unit * n}"
            for n in (
                1,
                15,
                16,
                17,
                CHUNK_SIZE - 2,
                CHUNK_SIZE - 1,
                CHUNK_SIZE,
                40 * CHUNK_SIZE + 3,
            )
        ]
    )


def test_counts_match_reference_for_text_spanning_multiple_scans():
    assert_counts_match_reference(
        ["short", generate_text(0, 140_000) + "a" * 200_001, "short"]
    )


def test_counts_match_reference_after_evicting_compiled_states(monkeypatch):
    monkeypatch.setattr(token_counts, "_MOST_TABLE_BYTES", 0)
    for seed in range(3):
        assert_counts_match_reference([generate_text(seed, 200)])


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [(0, None), (1, ""), (None, "né"), (3, "a\nb"), (3, "a\nb")]
    counts_df = count_tokens(
        with_extra_columns(table(spark, "doc_id long, text string", rows), "n_tokens"),
        TOKENIZER_PATH,
    )
    expected = [(0, 0, 0), (1, 0, 0), (None, 3, 1), (3, 3, 3), (3, 3, 3)]
    assert_same_rows(counts_df.select("doc_id", "n_bytes", "n_tokens"), expected)
    assert count_tokens(make_documents(spark, []), TOKENIZER_PATH).collect() == []


def test_counts_match_reference_for_corpus(spark, medium_dir):
    docs = read_table(medium_dir, "documents")
    counts = [len(REFERENCE_TOKENIZER.encode(doc["text"])) for doc in docs]
    expected = [
        (doc["doc_id"], len(doc["text"].encode()), n, n > 4096)
        for doc, n in zip(docs, counts, strict=True)
    ]
    assert_same_rows(queries.document_tokens(spark, str(medium_dir)), expected)
