"""Test batch scoring of synthetic trees against a row-by-row reference traversal."""

import numpy as np
import pytest

from creditloom.models import trees


@pytest.mark.parametrize("depth", [0, 6, 9])
def test_batch_scoring_matches_reference_and_traverses_only_large_trees(
    depth, monkeypatch
):
    rng = np.random.default_rng(depth)
    tree_no, node_no = np.mgrid[:3, 1 : 2 ** (depth + 1)].reshape(2, -1)
    nodes = trees.create_nodes(
        tree_no=tree_no,
        node_no=node_no,
        input_no=np.where(
            node_no >> depth, trees.LEAF, rng.integers(8, size=len(node_no))
        ),
        threshold=rng.integers(1, 4, size=len(node_no)),
        value=rng.normal(size=len(node_no)),
    )[node_no % 13 > 0]
    inputs = rng.choice([0, 1, 2, 3, np.nan], size=(8, 1100))
    node_lookup = {node[:2]: node[2:5] for node in nodes.tolist()}

    def traverse(row, tree_id, node_id=1):
        input_no, threshold, value = node_lookup.get(
            (tree_id, node_id), (trees.LEAF, 0, 0)
        )
        return (
            value
            if input_no == trees.LEAF
            else traverse(row, tree_id, 2 * node_id + (not row[input_no] < threshold))
        )

    descend_calls = []
    original_descend = trees.descend
    monkeypatch.setattr(
        trees,
        "descend",
        lambda *args: descend_calls.append(1) or original_descend(*args),
    )
    expected = [
        traverse(row, 0) + traverse(row, 1) + traverse(row, 2) for row in inputs.T
    ]
    assert trees.sum_leaf_values(trees.link(nodes), inputs).tolist() == expected
    assert trees.sum_leaf_values(trees.link(nodes), inputs, [1]).tolist() == [
        traverse(row, 1) for row in inputs.T
    ]
    assert bool(descend_calls) == (depth > 6)
