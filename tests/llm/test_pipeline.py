"""Corpus pipeline tests. The corpus, including its insults and boilerplate notices, is synthetic test data."""

from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.support import table

FOOTER = "Accept all cookies"


def write_corpus(spark, data_dir, rows, labels):
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [
            (doc_id, text, None, source, len(text or ""))
            for doc_id, source, text in rows
        ],
    )
    with_extra_columns(docs_df, "score", "class_id", "slot", "length").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, "doc_id long, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    article = generate_text("article", 200)
    story = generate_text("story", 200)
    rows = [
        (n, f"site{n % 12}", f"{generate_text(n, 150)}\n{FOOTER}") for n in range(120)
    ]
    rows += [(n, "hot", generate_text(n, 150)) for n in range(200, 400)]
    rows += [
        (n, "site1", f"{generate_text(n, 70)} you zorblat {generate_text(-n, 70)}")
        for n in range(400, 430)
    ]
    rows += [(n, f"site{n % 12}", article) for n in range(500, 512)]
    rows += [(n, "site2", replace_random_words(story, n, 1)) for n in range(600, 605)]
    rows += [
        (700, None, None),
        (701, "site3", ""),
        (None, "site3", "no id"),
        (702, "hot", generate_text(702, 20_000)),
        rows[0],
    ]
    write_corpus(spark, data_dir, rows, [(n, int(n >= 400)) for n in range(425)])

    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(
            spark, with_extra_columns(docs_df, "n_lines", "offset"), str(data_dir)
        ).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        results[name] = docs_df
    return results


def ids(df):
    return Counter(row.doc_id for row in df.collect())


def test_intermediate_stages_return_document_schema(spark, stages):
    assert all(
        df.dtypes == table(spark, DOCUMENT_SCHEMA, []).dtypes
        for df in list(stages.values())[:-1]
    )


def test_removes_labelled_and_unlabelled_toxic_documents(stages):
    retained_ids = ids(stages["toxicity"])
    assert not retained_ids.keys() & range(400, 430) and retained_ids.total() == 342


def test_line_dedup_removes_footer_and_preserves_rows(stages):
    rows = stages["line_dedup"].filter("text IS NOT NULL").collect()
    assert ids(stages["line_dedup"]) == ids(stages["toxicity"])
    assert all(FOOTER not in row.text and row.n_chars == len(row.text) for row in rows)


def test_keeps_one_document_per_duplicate_cluster(stages):
    assert ids(stages["line_dedup"]) - ids(stages["jaccard_join"]) == Counter(
        [0, *range(501, 512), *range(601, 605)]
    )


def test_downsamples_only_the_dominant_source(stages):
    before, after = (
        dict(stages[name].groupBy("source").count().collect())
        for name in ("jaccard_join", "source_mix")
    )
    assert 0 < after.pop("hot") < before.pop("hot") / 2 and after == before


def test_packs_every_document_from_source_mix(stages):
    assert ids(stages["packing"].filter("piece = 0")) == ids(stages["source_mix"])


def test_empty_corpus_produces_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
