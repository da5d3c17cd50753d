import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest

from creditloom.llm import queries
from creditloom.llm.components import connected_components
from creditloom.llm.forest import LSHForest
from creditloom.llm.jaccard import JaccardJoin, drop_near_duplicates
from creditloom.llm.shingles import shingle_sets
from tests.llm.support import (
    make_documents,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.support import read_table, table


def brute_force_links(texts):
    shingles = {}
    for doc_id, text in texts.items():
        if words := (text or "").lower().split():
            shingles[doc_id] = {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, 1))
            }
    overlaps = {
        (a, b): len(shingles[a] & shingles[b])
        for a, b in combinations(sorted(shingles), 2)
    }
    similarities = {
        (a, b): n / (len(shingles[a]) + len(shingles[b]) - n)
        for (a, b), n in overlaps.items()
    }
    return {
        pair: similarity
        for pair, similarity in similarities.items()
        if similarity >= 0.8
    }


def least_connected(nodes, edges):
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_clusters(texts):
    edges = brute_force_links(texts)
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    return sorted(
        (doc_id, component_id, degrees[doc_id])
        for doc_id, component_id in least_connected(texts, edges).items()
    )


def test_join_matches_brute_force_when_groups_span_many_blocks(spark):
    base = generate_text("base", 300)
    passage = generate_text("passage", 60)
    long_text = generate_text("long", 40_000)
    words = generate_text("c", 600).split()
    texts = [
        None,
        "",
        " \n",
        "",
        "one two",
        "ONE  two",
        "one two three",
        long_text,
        replace_random_words(long_text, 0, 100),
        *[base] * 30,
    ]
    texts += [replace_random_words(base, n, 1 + n % 9) for n in range(70)]
    texts += [f"{passage} {generate_text(n, 5 + n)}" for n in range(60)]
    texts += [" ".join(words[start : start + 200]) for start in range(0, 400, 20)]
    texts += ["a b c d e f g h", "a b c d e f g h i", "a b c d e f g"]
    random.Random(0).shuffle(texts)
    join = JaccardJoin(
        with_extra_columns(
            make_documents(spark, texts), "digest", "copies", "class_id"
        ),
        block_texts=8,
    )
    assert sorted(map(tuple, join.classes().collect())) == brute_force_clusters(
        dict(enumerate(texts))
    )

    representatives = {row.representative for row in join.membership().collect()}
    edges = brute_force_links({doc_id: texts[doc_id] for doc_id in representatives})
    assert sorted(map(tuple, join.pairs().collect())) == sorted(
        (*pair, similarity) for pair, similarity in edges.items()
    )
    assert 0.8 in edges.values()


def test_large_near_duplicate_groups_skip_pairwise_comparison(spark, monkeypatch):
    base_a = generate_text("one", 200)
    base_b = generate_text("other", 200)
    texts = [
        replace_random_words(base, n, 1)
        for base in (base_a, base_b)
        for n in range(320)
    ]
    texts += [*texts[:5], *(replace_random_words(base_a, -n, n) for n in range(3, 7))]
    routes, original_routes = [], JaccardJoin._routes

    def record_routes(join, assigned_df):
        routes.append(original_routes(join, assigned_df))
        return routes[-1]

    monkeypatch.setattr(JaccardJoin, "_routes", record_routes)
    clusters_df = JaccardJoin(make_documents(spark, texts), block_texts=16).classes()
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(
        dict(enumerate(texts))
    )
    # Each group spans 20 blocks, so pairwise comparison would route every member to 20 blocks.
    assert sum(len(row.partners) for row in routes[0].collect()) < 5 * len(texts)


def test_lsh_forest_prunes_texts_that_share_only_a_passage(spark):
    forest = LSHForest()
    passage = generate_text("passage", 70)
    texts = [f"{passage} {generate_text(n, 130)}" for n in range(600)]
    roots, paths = forest.labels(
        shingle_sets(pa.array([*texts, replace_random_words(texts[7], 0, 3)]), 5)
    )
    labelled_df = table(
        spark,
        "doc_id long, roots array<long>, paths array<long>",
        zip(range(601), roots, paths),
    )
    candidate_ids = {row.doc_id for row in forest.shared_nodes(labelled_df).collect()}

    ids_by_shortest_prefix = defaultdict(list)
    for doc_id, nodes in enumerate(
        map(zip, roots, paths >> 8 * (8 - forest.shortest_prefix))
    ):
        for node in nodes:
            ids_by_shortest_prefix[node].append(doc_id)
    colliding_ids = {
        doc_id
        for ids in ids_by_shortest_prefix.values()
        if len(ids) > 1
        for doc_id in ids
    }
    assert {7, 600} <= candidate_ids and len(candidate_ids) < len(colliding_ids) / 5


def test_higher_recall_requires_shorter_prefixes():
    assert (
        LSHForest(recall=0.9).shortest_prefix
        > LSHForest(recall=0.99999).shortest_prefix
    )
    with pytest.raises(ValueError, match="can't reach"):
        LSHForest(trees=2)


def test_connected_components_on_path_and_star_graphs(spark):
    nodes = random.Random(1).sample(range(-500, 500), 300)
    edges = [
        *zip(nodes[:99], nodes[1:100]),
        *((nodes[100], node) for node in nodes[100:]),
        (nodes[1], nodes[0]),
    ]
    expected = {
        node: component_id
        for node, component_id in least_connected(nodes, edges).items()
        if node != component_id
    }
    assert (
        dict(connected_components(table(spark, "a long, b long", edges)).collect())
        == expected
    )


def test_deduplication_handles_duplicate_rows_and_null_ids(spark):
    text = generate_text(0, 100)
    rows = [
        (5, text),
        (5, text),
        (9, replace_random_words(text, 0, 1)),
        (None, text),
        (2, None),
        (3, None),
        (4, "p q"),
        (4, "r s"),
    ]
    docs_df = with_extra_columns(
        table(spark, "doc_id long, text string", rows), "class_id", "version"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, 2, 3, 4, 5]
    )


def test_handles_empty_input(spark):
    assert JaccardJoin(make_documents(spark, [])).classes().count() == 0


def test_corpus_clusters_match_brute_force(spark, medium_dir):
    texts = {doc["doc_id"]: doc["text"] for doc in read_table(medium_dir, "documents")}
    clusters_df = queries.similarity_classes(spark, str(medium_dir))
    assert sorted(map(tuple, clusters_df.collect())) == brute_force_clusters(texts)
