import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm.fingerprints import (
    MIN_PHRASE_CHARS,
    fingerprint_documents,
    compute_fingerprints,
    fingerprint_similarity,
    parse_phrase_levels,
    extract_phrase_hashes,
    deterministic_coin_tossing,
)
from creditloom.llm.texts import code_points
from tests.llm.support import (
    make_documents,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.support import table


def parse_levels(text):
    return list(parse_phrase_levels(*code_points(pa.array([text]))))


def names(text):
    return {
        phrase_hash
        for level in parse_levels(text)
        for phrase_hash in level.names[level.lengths >= MIN_PHRASE_CHARS].tolist()
    }


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2**64 - 1), min_size=1, unique=True))
def test_coin_tossing_produces_proper_six_colouring(values):
    colours = deterministic_coin_tossing(
        np.array(values, np.uint64), np.arange(len(values)) == 0
    )
    assert colours.max() < 6 and (colours[1:] != colours[:-1]).all()


@settings(deadline=None, database=None)
@given(st.text(min_size=1) | st.text("ab", min_size=1, max_size=300))
def test_each_level_partitions_text_without_hash_collisions(text):
    phrase_by_hash, n_symbols = {}, len(text)
    for level in parse_levels(text):
        phrases = [
            text[start : start + length]
            for start, length in zip(level.starts, level.lengths, strict=True)
        ]
        assert "".join(phrases) == text and len(phrases) <= max(n_symbols // 2, 1)
        assert all(
            phrase_by_hash.setdefault(phrase_hash, phrase) == phrase
            for phrase_hash, phrase in zip(level.names, phrases, strict=True)
        )
        n_symbols = len(phrases)
    assert n_symbols == 1


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab\x00é", max_size=40), min_size=1, max_size=8))
def test_fingerprint_is_independent_of_other_texts_in_batch(texts):
    batch_fingerprints = compute_fingerprints(pa.array(texts))
    assert batch_fingerprints == [
        compute_fingerprints(pa.array([text]))[0] for text in texts
    ]
    assert len(set(batch_fingerprints)) == len(set(texts))


@pytest.mark.parametrize("offset", [1, 2, 3, 50, 1001])
def test_embedded_passage_loses_few_phrases_per_level_at_any_offset(offset):
    passage = generate_text("passage", 2000)
    document = generate_text("host", 300)[:offset] + passage + generate_text("tail", 40)
    for standalone, embedded in zip(
        parse_levels(passage), parse_levels(document), strict=False
    ):
        assert len(set(standalone.names) - set(embedded.names)) <= 8


def test_fingerprint_similarity_approximates_phrase_jaccard(spark):
    text = generate_text(0, 500)
    long_text = generate_text(1, 150_000)
    pairs = [
        (text, replace_random_words(text, 0, 5)),
        (text, replace_random_words(text, 0, 80)),
        (text, text.upper()),
        (long_text, long_text[:-300_000]),
    ]
    edge_cases = [
        (text, text),
        (None, ""),
        ("", "a"),
        ("a", "b"),
        ("a", "a"),
        ("a", "a"),
    ]
    pairs_df = with_extra_columns(
        table(spark, "text string, other string", pairs + edge_cases), "one"
    )
    fingerprints_df = fingerprint_documents(pairs_df, {"text": "one", "other": "two"})
    actual = [
        row[0]
        for row in fingerprints_df.select(
            fingerprint_similarity("one", "two")
        ).collect()
    ]
    expected = [
        len(left & right) / len(left | right)
        for left, right in (map(names, pair) for pair in pairs)
    ]
    assert actual[:4] == pytest.approx(expected, abs=0.12)
    assert actual[4:] == [1, 1, 0, 0, 1, 1]


def test_shared_phrase_hashes_locate_shared_passage(spark):
    passage = generate_text("passage", 200)
    texts = [
        f"{generate_text(0, 50)} {passage}",
        f"é{passage} {generate_text(1, 90)}",
        None,
        "",
        generate_text(2, 200),
    ]
    phrases_by_hash = {}
    for row in extract_phrase_hashes(
        with_extra_columns(make_documents(spark, texts), "name")
    ).collect():
        phrases_by_hash.setdefault(row.name, {})[row.doc_id] = texts[row.doc_id][
            row.start :
        ][: row.length]
    shared = [matches for matches in phrases_by_hash.values() if len(matches) > 1]
    assert shared and all(
        matches.keys() == {0, 1} and matches[0] == matches[1] in passage
        for matches in shared
    )


def test_handles_empty_input(spark):
    assert (
        fingerprint_documents(make_documents(spark, [])).collect()
        == extract_phrase_hashes(make_documents(spark, [])).collect()
        == []
    )
