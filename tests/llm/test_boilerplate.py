import duckdb
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, lit, parse_url

from creditloom.llm import queries
from creditloom.llm.boilerplate import (
    BOILERPLATE_REMOVAL_SQL,
    remove_boilerplate,
    find_boilerplate_lines,
)
from tests.llm.support import collect_by_doc_id, with_extra_columns
from tests.support import assert_same_rows, column, get_executed_plan, table

PAGE_SCHEMA = "doc_id long, source string, text string"


def test_removes_lines_by_distinct_site_count(spark):
    rows = [
        (0, "a", "Accept cookies\nfirst\n\nmenu of a"),
        (1, "b", "second\n  Accept cookies\r\n\nAccept cookies"),
        (2, "c", "Accept cookies"),
        (3, "a", "menu of a\n\naccept cookies"),
        (3, "a", "menu of a\n\naccept cookies"),
        (None, None, "menu of a\nAccept cookies"),
        (5, "b", "menu of a\n"),
        (6, "c", None),
        (7, "c", ""),
    ]
    docs_df = with_extra_columns(
        table(spark, PAGE_SCHEMA, rows), "n_lines", "site", "line_hash", "col"
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    assert cleaned_df.columns == [*docs_df.columns, "n_removed"]
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed"),
        [
            (0, "first\n\nmenu of a", 4, 1),
            (1, "second\n", 4, 2),
            (2, "", 1, 1),
            *[(3, "menu of a\n\naccept cookies", 3, 0)] * 2,
            (None, "menu of a", 2, 1),
            (5, "menu of a\n", 2, 0),
            (6, None, 0, 0),
            (7, "", 1, 0),
        ],
    )
    assert not any(
        keyword in get_executed_plan(cleaned_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )


def test_exact_counts_correct_hll_errors_near_threshold(spark):
    site_counts = [5, 40, *range(290, 311), 1500, 4000]
    occurrences_df = table(
        spark,
        "line_hash long, site long",
        [(n, n * 10_000 + s) for n in site_counts for s in range(n)] * 2,
    )
    estimates_df = occurrences_df.groupBy("line_hash").agg(
        hll_sketch_estimate(hll_sketch_agg("site", 6))
    )
    assert any(
        (n_sites >= 300) != (estimate >= 300)
        for n_sites, estimate in estimates_df.collect()
    )
    boilerplate_df = find_boilerplate_lines(
        occurrences_df.repartition(5), min_sites=300, sketch_bits=6
    )
    assert sorted(column(boilerplate_df, "line_hash")) == [
        n_sites for n_sites in site_counts if n_sites >= 300
    ]


def test_can_preserve_syndicated_copies_with_site_expression(spark):
    article = "headline\nbody\nfooter"
    long_text = "\n".join(f"line {n}\nfooter" for n in range(50_000))
    rows = [
        (0, "https://a.example/1", article),
        (1, "https://b.example/1", article),
        (2, "https://b.example/2", long_text),
    ]
    host = parse_url("source", lit("HOST"))
    cleaned = collect_by_doc_id(
        remove_boilerplate(
            table(spark, PAGE_SCHEMA, rows), host, min_sites=2, spare_copies=True
        )
    )
    assert cleaned[0].text == cleaned[1].text == article
    assert (cleaned[2].text, cleaned[2].n_removed) == (
        long_text.replace("\nfooter", ""),
        50_000,
    )


def test_handles_empty_input(spark):
    assert remove_boilerplate(table(spark, PAGE_SCHEMA, [])).count() == 0


def test_line_dedup_matches_reference_sql(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.read_parquet(str(medium_dir / "documents.parquet")).create_view(
            "documents"
        )
        expected = connection.sql(BOILERPLATE_REMOVAL_SQL).to_arrow_table()
    assert sum(expected["n_removed"].to_pylist()) > 0
    assert_same_rows(queries.line_dedup(spark, str(medium_dir)), expected)
