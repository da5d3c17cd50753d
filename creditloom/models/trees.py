"""Decision trees stored as a flat node array, with vectorised traversal.

Node 1 is a tree's root. Node n branches to 2n if its input is below its threshold, and to 2n + 1 otherwise.
Input arrays have one row per model input and one column per applicant.
"""

import numpy as np

LEAF = -1

# Node numbers are 32-bit integers in both the model bank and MLlib.
MAX_TREE_DEPTH = 30

NODE_DTYPE = np.dtype(
    [
        ("tree_no", "i4"),
        ("node_no", "i4"),
        ("input_no", "i4"),
        ("threshold", "f8"),
        ("value", "f8"),
        ("children", "i4", (2,)),
    ]
)
EMPTY_NODES = np.empty(0, NODE_DTYPE)

_TRAVERSAL_BATCH_SIZE = 16_384

# For small trees and large batches, evaluating every split on all rows is much cheaper than per-row lookups.
_MOST_SWEPT_NODES, _FEWEST_SWEPT_ROWS = 128, 1024


def check_depth(max_depth: int) -> None:
    if not 0 <= max_depth <= MAX_TREE_DEPTH:
        raise ValueError(
            f"a tree can have 0 to {MAX_TREE_DEPTH} levels of splits, not {max_depth}"
        )


def create_nodes(**fields: np.ndarray) -> np.ndarray:
    """Create a node array from the given fields. Nodes default to leaves if ``input_no`` is omitted."""
    nodes = np.zeros(len(fields["node_no"]), NODE_DTYPE)
    for name, values in ({"input_no": LEAF} | fields).items():
        nodes[name] = values
    return nodes


def link(nodes: np.ndarray) -> np.ndarray:
    """Resolve each node's children to array indices. Missing children point to a zero-valued sentinel leaf."""
    tree_key = nodes["tree_no"].astype(np.int64) << 32
    node_no = nodes["node_no"].astype(np.int64)
    keys, order = np.unique(tree_key + node_no, return_index=True)
    child_keys = (tree_key + 2 * node_no)[order, None] + np.arange(2)
    child_indices = np.searchsorted(keys, child_keys).clip(max=len(keys) - 1)
    linked = nodes[order]
    linked["children"] = np.where(
        keys[child_indices] == child_keys, child_indices, len(keys)
    )
    return np.concatenate([linked, create_nodes(node_no=np.zeros(1))])


def descend(
    nodes: np.ndarray, inputs: np.ndarray, rows: np.ndarray, start: np.ndarray
) -> np.ndarray:
    """Return the index of the leaf that each of ``rows`` reaches from its node in ``start``."""
    input_no, threshold, (left, right) = (
        nodes["input_no"],
        nodes["threshold"],
        nodes["children"].T,
    )
    values = inputs.ravel()
    n_rows = np.intp(inputs.shape[1])
    leaf_indices, active, current = start.copy(), np.arange(len(start)), start
    while active.size:
        split_inputs = input_no[current]
        if split_inputs.min() == LEAF:
            leaf_indices[active] = current
            non_leaf = np.flatnonzero(split_inputs != LEAF)
            active, current, rows, split_inputs = (
                arr.take(non_leaf) for arr in (active, current, rows, split_inputs)
            )
        goes_left = values.take(split_inputs * n_rows + rows) < threshold[current]
        right_child = right[current]
        current = (right_child + (left[current] - right_child) * goes_left).astype(
            np.intp
        )
    return leaf_indices


def sum_leaf_values(
    nodes: np.ndarray, inputs: np.ndarray, trees: np.ndarray | None = None
) -> np.ndarray:
    """Sum each row's leaf values over ``trees`` (all by default), in a fixed order so equal rows get identical sums."""
    n_rows = inputs.shape[1]
    roots = np.flatnonzero(nodes["node_no"] == 1)
    all_trees_small = (
        np.diff(roots, append=len(nodes)).max(initial=0) <= _MOST_SWEPT_NODES
    )
    if trees is not None:
        roots = roots[np.isin(nodes["tree_no"][roots], trees)]
    total = np.zeros(n_rows)
    if all_trees_small and n_rows >= _FEWEST_SWEPT_ROWS:
        return sum((_evaluate_small_tree(nodes, inputs, root) for root in roots), total)
    trees_per_batch = 1 + _TRAVERSAL_BATCH_SIZE // (n_rows + 1)
    for offset in range(0, len(roots), trees_per_batch):
        batch_roots = roots[offset : offset + trees_per_batch]
        leaves = descend(
            nodes,
            inputs,
            np.tile(np.arange(n_rows), len(batch_roots)),
            batch_roots.repeat(n_rows),
        )
        for values in nodes["value"][leaves].reshape(len(batch_roots), n_rows):
            total += values
    return total


def _evaluate_small_tree(
    nodes: np.ndarray, inputs: np.ndarray, root: int
) -> np.ndarray:
    """Return each row's leaf value in a small tree by evaluating every split condition on all rows."""
    leaf_values = []

    def find_leaf_indices(node_index: int) -> np.ndarray:
        _, _, input_no, threshold, value, children = nodes.item(node_index)
        if input_no == LEAF:
            leaf_values.append(value)
            return np.uint8(len(leaf_values) - 1)
        left, right = map(find_leaf_indices, children.tolist())
        return right - (right - left) * (inputs[input_no] < threshold).view(np.uint8)

    leaf_indices = find_leaf_indices(root)
    return np.take(leaf_values, leaf_indices)
