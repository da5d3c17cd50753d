import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from creditloom.llm import queries
from creditloom.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from creditloom.llm.patterns import (
    best_fit_decreasing,
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_patterns,
)
from creditloom.llm.vocabularies import load_encoder, tokenizer_path
from tests.llm.support import make_documents, generate_text, with_extra_columns
from tests.support import read_table, table

TOKENIZER_PATH = tokenizer_path(queries.PACKING_TOKENIZER)
PIECE_SCHEMA = "doc_id long, piece int, length long"

histograms = st.dictionaries(st.integers(1, 40), st.integers(1, 500), max_size=25)


def reference_token_ids(texts):
    encodings = Tokenizer.from_file(TOKENIZER_PATH).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, 2] for encoding in encodings]


def count_sequences(plan):
    return sum(pattern.repeats for pattern in plan)


def assert_gapless(packed_pieces, capacity):
    sequence_lengths = Counter()
    for piece in sorted(packed_pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= capacity
    assert sorted(sequence_lengths) == list(range(len(sequence_lengths)))


@settings(deadline=None, database=None)
@given(histograms)
def test_plan_covers_histogram_exactly(histogram):
    length_counts = Counter()
    for lengths, repeats in plan_patterns(histogram, 40):
        assert 0 < sum(lengths) <= 40 and repeats > 0
        length_counts.update(lengths * repeats)
    assert length_counts == histogram


@settings(deadline=None, database=None)
@given(histograms)
def test_fit_satisfies_least_squares_optimality_conditions(histogram):
    patterns = enumerate_full_patterns(sorted(histogram), 40)
    target = np.array([histogram.get(length, 0) for length in range(41)], float)
    selected, repeats = fit_repeat_counts(patterns, target)
    matrix = (patterns[:, :, None] == np.arange(1, 41)).sum(axis=1)
    neg_gradient = matrix @ (target[1:] - repeats @ matrix[selected])
    assert (
        (repeats >= -1e-9).all()
        and (neg_gradient <= 0.05).all()
        and np.allclose(neg_gradient[selected], 0, atol=1e-6)
    )


def test_pattern_packing_is_optimal_where_best_fit_is_not():
    histogram = {51: 600, 27: 600, 22: 600, 38: 600, 31: 1200}
    assert (
        count_sequences(plan_patterns(histogram, 100))
        == 1200
        < count_sequences(best_fit_decreasing(histogram, 100))
    )


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    path = tokenizer_path(name)
    encoder = load_encoder(Path(path).read_bytes())
    reference = Tokenizer.from_file(path)
    unicode_samples = [
        "".join(
            f"{chr(code_point)}'s {chr(code_point)}1"
            for code_point in range(start, start + 0x800, 3)
        )
        for start in range(0, 0x20000, 0x800)
        if start != 0xD800
    ]
    for text in [
        "",
        "a<|endoftext|>b",
        "it's  \n\n odd\t\x00\x85 ",
        " " * 300_000,
        "!" * 150_000,
        *unicode_samples,
    ]:
        assert (
            encoder.encode(text).tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        None,
        "",
        " x" * 31,
        " x" * 32,
        " x" * 63,
        generate_text(0, 30_000),
        *(generate_text(n, n % 17) for n in range(200)),
    ]
    packed_df = pack_pieces(
        tokenize_and_split(
            with_extra_columns(make_documents(spark, texts), "piece", "ids"),
            TOKENIZER_PATH,
            32,
        ),
        32,
    )
    packed_pieces = packed_df.collect()
    assert_gapless(packed_pieces, 32)
    assert all(piece.length == 32 for piece in packed_pieces if piece.piece > 0)

    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4")
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for piece in sorted(packed_pieces, key=lambda piece: piece.piece):
        assert piece.start == len(restored[piece.doc_id])
        restored[piece.doc_id] += sequences[piece.sequence_id][piece.offset :][
            : piece.length
        ].tolist()
    assert restored == dict(enumerate(reference_token_ids(texts)))


def test_handles_duplicates_invalid_lengths_and_column_name_collisions(spark):
    rows = [(1, 0, 5)] * 4 + [(None, None, 10), (2, 0, None), (3, 0, 11), (4, 0, 0)]
    pieces_df = with_extra_columns(
        table(spark, PIECE_SCHEMA, rows), "offset", "size", "first_rank", "count"
    )
    packed_pieces = pack_pieces(pieces_df, 10).collect()
    assert_gapless(
        [piece for piece in packed_pieces if piece.sequence_id is not None], 10
    )
    assert Counter(piece.sequence_id is None for piece in packed_pieces) == {
        False: 5,
        True: 3,
    }
    assert {piece["size"] for piece in packed_pieces} == {"clutter"}


def test_packing_is_independent_of_partitioning(spark):
    pieces_df = table(spark, PIECE_SCHEMA, [(n, 0, 1 + n * n % 16) for n in range(500)])
    assert sorted(pack_pieces(pieces_df, 16).collect()) == sorted(
        pack_pieces(pieces_df.repartition(7), 16).collect()
    )


def test_empty_input_produces_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenize_and_split(make_documents(spark, []), TOKENIZER_PATH))
        ).count()
        == 0
    )


def test_corpus_packing_is_within_one_percent_of_lower_bound(spark, medium_dir):
    docs = read_table(medium_dir, "documents")
    token_ids = dict(
        zip(
            (doc["doc_id"] for doc in docs),
            reference_token_ids(doc["text"] for doc in docs),
            strict=True,
        )
    )
    packed_pieces = queries.pattern_packing(spark, str(medium_dir)).collect()
    assert_gapless(packed_pieces, 1024)
    for piece in packed_pieces:
        assert piece.ids_crc32 == zlib.crc32(
            np.array(token_ids[piece.doc_id][piece.start :][: piece.length], "<u4")
        )
    n_tokens = sum(map(len, token_ids.values()))
    assert sum(piece.length for piece in packed_pieces) == n_tokens
    assert len({piece.sequence_id for piece in packed_pieces}) <= 1.01 * n_tokens / 1024
