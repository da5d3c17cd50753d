from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from creditloom.llm import mixing, queries
from creditloom.llm.mixing import (
    OTHER_SOURCES,
    document_sizes,
    select_scheduled_documents,
    schedule_period,
    schedule_blocks,
    compute_tempered_shares,
    to_integer_shares,
)
from tests.llm.support import with_extra_columns
from tests.support import column, read_table, table

SIZE_SCHEMA = "doc_id long, source string, size long"


def assert_proportional_shares(sources, shares):
    period, counts = sum(shares.values()), Counter()
    for n_slots, source in enumerate(sources, start=1):
        counts[source] += 1
        assert all(
            abs(counts[name] * period - share * n_slots) < period
            for name, share in shares.items()
        )


def sources_by_slot(spans):
    assignments = {(span.slot, span.source) for span in spans if span.slot is not None}
    assert sorted(slot for slot, _ in assignments) == list(range(len(assignments)))
    assert all(
        span.release <= span.slot < span.deadline
        for span in spans
        if span.slot is not None
    )
    return [source for _, source in sorted(assignments)]


def assert_spans_cover_sizes(spans, sizes):
    covered = defaultdict(int)
    for span in sorted(
        (span for span in spans if span.epoch == 0), key=lambda span: span.start
    ):
        assert span.start == covered[span.doc_id]
        covered[span.doc_id] += span.length
    assert covered == sizes


@pytest.fixture(scope="module")
def rows():
    return [
        (
            n,
            "web" if n % 3 else ("code", "books")[n % 2],
            5000 if n == 1 else n * 7 % 90,
        )
        for n in range(600)
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 60), min_size=1, max_size=12))
def test_each_source_stays_within_one_block_of_its_share(shares):
    assert_proportional_shares(
        [source for source, _ in schedule_period(shares)] * 2, dict(enumerate(shares))
    )


def test_fractional_weights_convert_to_exact_integer_shares():
    assert to_integer_shares([0.5, 0.3, 0.2]) == [5, 3, 2] and to_integer_shares(
        [1 / 3, 2 / 3]
    ) == [1, 2]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 4) | st.integers(1, 60), min_size=1, max_size=12))
def test_slot_range_matches_slice_of_full_period(shares):
    full_period = schedule_period(shares)
    assert all(
        schedule_period(shares, start) == full_period[start:]
        for start in range(len(full_period))
    )


@pytest.mark.parametrize("weights", [(173, 61, 2), (2**0.5, 3**0.5, 0.1**0.5)])
def test_slot_assignment_is_independent_of_range_size(
    spark, rows, monkeypatch, weights
):
    monkeypatch.setattr(mixing, "_SLOTS_PER_RANGE", 150)
    names = ["books", "code", "web"]
    shares = to_integer_shares(weights)
    spans = schedule_blocks(
        table(spark, SIZE_SCHEMA, rows), dict(zip(names, weights)), 1500, block_size=100
    ).collect()
    assert sources_by_slot(spans) == [
        names[source] for source, _ in schedule_period(shares, 0, 1500)
    ]
    assert_proportional_shares(sources_by_slot(spans), dict(zip(names, weights)))


def test_long_schedule_matches_target_counts_exactly(spark):
    targets = {"large": 150_001, "medium": 70_000, "small": 53, "single": 1}
    sizes_df = table(
        spark, SIZE_SCHEMA, [(n, *target) for n, target in enumerate(targets.items())]
    )
    spans = schedule_blocks(
        sizes_df, targets, sum(targets.values()), block_size=1
    ).collect()
    sources = sources_by_slot(spans)
    assert Counter(sources) == targets and {span.epoch for span in spans} == {0}
    assert_proportional_shares(sources, targets)


def test_default_schedule_ends_when_a_source_is_exhausted(spark, rows):
    sizes_df = table(spark, SIZE_SCHEMA, rows)
    weights = {"web": 0.5, "code": 0.3, "books": 0.2}
    spans = schedule_blocks(sizes_df, weights, block_size=100).collect()
    assert_proportional_shares(
        sources_by_slot(spans), {"web": 5, "code": 3, "books": 2}
    )
    assert_spans_cover_sizes(spans, {doc_id: size for doc_id, _, size in rows})
    assert {span.source for span in spans if span.slot is None} == {"web", "books"}
    assert {span.epoch for span in spans} == {0}
    assert Counter(spans) == Counter(
        schedule_blocks(sizes_df.repartition(5), weights, block_size=100).collect()
    )


def test_longer_schedule_upsamples_small_sources_in_full_blocks(spark, rows):
    shares = {"web": 1, "code": 2, "books": 4}
    spans = schedule_blocks(
        table(spark, SIZE_SCHEMA, rows), shares, slots=300, block_size=100
    ).collect()
    assert len(sources_by_slot(spans)) == 300
    assert_proportional_shares(sources_by_slot(spans), shares)
    slot_lengths = Counter()
    for span in spans:
        slot_lengths[span.slot] += span.length
    n_epochs = len({(span.source, span.epoch) for span in spans})
    assert (
        n_epochs > 5
        and sum(slot_lengths[slot] != 100 for slot in range(300)) <= n_epochs
    )


def test_tempering_downsamples_large_sources_and_keeps_small_sources_in_full(spark):
    rows = [
        (0, "hot", 1600),
        (1, "warm", 400),
        (2, "mid", 100),
        (3, "tiny", 4),
        (4, None, 5),
    ]
    targets_df, n_slots = compute_tempered_shares(
        table(spark, SIZE_SCHEMA, rows), block_size=1
    )
    assert (dict(targets_df.collect()), n_slots) == (
        {"hot": 400, "warm": 200, "mid": 100, "tiny": 4, None: 5},
        709,
    )


def test_many_equal_sources_are_scheduled_round_robin(spark):
    sizes_df = table(
        spark, SIZE_SCHEMA, [(n, f"site{n % 3000:04}", 9) for n in range(9000)]
    )
    spans = schedule_blocks(
        sizes_df, *compute_tempered_shares(sizes_df, block_size=10), block_size=10
    ).collect()
    assert len({span.doc_id for span in spans if span.slot is None}) == 0
    assert sources_by_slot(spans) == [f"site{n:04}" for n in range(3000)] * 3


def test_handles_nulls_duplicates_and_column_name_collisions(spark):
    rows = [
        (0, "a", None),
        (1, "a", ""),
        (2, None, "xy"),
        (None, "b", "xy"),
        (4, "off", "x"),
        *[(5, "a", "xyz")] * 2,
    ]
    docs_df = with_extra_columns(
        table(spark, "doc_id long, source string, text string", rows),
        "size",
        "slot",
        "lane",
        "start",
    )
    schedule_df = schedule_blocks(
        document_sizes(docs_df), {"a": 1, "off": 0, OTHER_SOURCES: 1}, block_size=10
    )
    slots = Counter(
        (span.doc_id, span.slot, span.length) for span in schedule_df.collect()
    )
    assert slots == Counter(
        [
            (0, 0, 0),
            (1, 0, 0),
            (5, 0, 3),
            (5, 0, 3),
            (2, 1, 2),
            (None, 1, 2),
            (4, None, 1),
        ]
    )
    selected_df = select_scheduled_documents(docs_df, schedule_df)
    assert (
        selected_df.columns == docs_df.columns
        and column(selected_df, "source")[:4] == ["a"] * 4
        and selected_df.count() == 6
    )


def test_handles_empty_input_and_rejects_negative_weights(spark):
    sizes_df = table(spark, SIZE_SCHEMA, [])
    assert (
        schedule_blocks(sizes_df, *compute_tempered_shares(sizes_df)).count()
        == schedule_blocks(sizes_df, {"a": 1}).count()
        == 0
    )
    with pytest.raises(ValueError, match="weights"):
        schedule_blocks(sizes_df, {"a": -1})


def test_corpus_mix_is_proportional_to_weights(spark, medium_dir):
    spans = queries.source_mix(spark, str(medium_dir)).collect()
    assert_proportional_shares(
        sources_by_slot(spans), {span.source: span.weight for span in spans}
    )
    assert_spans_cover_sizes(
        spans,
        {
            doc["doc_id"]: len(doc["text"])
            for doc in read_table(medium_dir, "documents")
        },
    )
