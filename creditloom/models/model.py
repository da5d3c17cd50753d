"""A common representation of logistic, boosted and forest credit default models, including preprocessing."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from creditloom.models.trees import sum_leaf_values

BOOSTED, LEAFCAP, LOGISTIC, FOREST = MODEL_TYPES = (
    "boosted",
    "leafcap",
    "logistic",
    "forest",
)

# Link functions: the margin is either the log-odds of default or the default probability itself.
LOGIT, IDENTITY = "logit", "identity"


class ModelInput(NamedTuple):
    """Specification for encoding a feature as one model input, ``(x - center) / spread``.

    For a numeric feature, x is its value, or ``fill_value`` if null. For a categorical feature, x is 1 if
    the value equals ``category`` (null-safe) and 0 otherwise. For a missing feature column, x is 0.
    """

    feature: str
    category: str | None = None
    fill_value: float = 0.0
    center: float = 0.0
    spread: float = 1.0

    def scale(self, x: np.ndarray | float) -> np.ndarray | float:
        return (x - self.center) / (self.spread or 1.0)

    def encode(self, values: np.ndarray | None) -> np.ndarray | float:
        if values is None:
            return self.scale(0.0)
        if values.dtype == object:
            return self.scale(values == np.array(self.category, object))
        return self.scale(np.where(np.isnan(values), self.fill_value, values))


@dataclass(frozen=True, eq=False)
class Model:
    """An additive model whose margin is the sum of an intercept, weighted inputs and any tree outputs.

    ``gains`` holds each input's contribution to the impurity decrease of a newly trained forest.
    """

    name: str
    model_type: str
    inputs: Sequence[ModelInput]
    intercept: float
    weights: np.ndarray
    nodes: np.ndarray
    link: str = LOGIT
    gains: Sequence[float] = ()

    @property
    def has_trees(self) -> bool:
        return bool((self.nodes["node_no"] == 1).any())

    def encode(self, features: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        """Encode numeric (float, NaN for null) and categorical (object) features as an (n_inputs, n_rows) array."""
        encoded = np.empty((len(self.inputs), n_rows))
        for values, model_input in zip(encoded, self.inputs, strict=True):
            values[:] = model_input.encode(features.get(model_input.feature))
        return encoded

    def predict(self, encoded: np.ndarray) -> np.ndarray:
        """Return the probability of default for each encoded row."""
        margin = self.intercept + self._share_of_margin(
            encoded, np.arange(len(self.inputs))
        )
        with np.errstate(over="ignore"):
            return (
                margin.clip(0, 1)
                if self.link == IDENTITY
                else 1 / (1 + np.exp(-margin))
            )

    def effect(self, encoded: np.ndarray, feature: str) -> np.ndarray:
        """Return each row's margin minus its baseline margin with all of the feature's inputs at their centres."""
        input_nos = np.flatnonzero(
            [model_input.feature == feature for model_input in self.inputs]
        )
        trees = self.nodes["tree_no"][np.isin(self.nodes["input_no"], input_nos)]
        baseline = encoded.copy()
        baseline[input_nos] = 0
        return self._share_of_margin(encoded, input_nos, trees) - self._share_of_margin(
            baseline, input_nos, trees
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's fraction of the total gain, or all zeros if the model has no splits."""
        importances = dict.fromkeys(
            (model_input.feature for model_input in self.inputs), 0.0
        )
        total_gain = sum(self.gains) or 1.0
        for input_no, gain in enumerate(self.gains):
            importances[self.inputs[input_no].feature] += float(gain / total_gain)
        return importances

    def _share_of_margin(
        self, encoded: np.ndarray, inputs: np.ndarray, trees: np.ndarray | None = None
    ) -> np.ndarray:
        contribution = sum_leaf_values(self.nodes, encoded, trees)
        # Avoid a matrix product: its rounding depends on a row's position in the batch, and identical rows must tie.
        for input_no in inputs[self.weights[inputs] != 0]:
            contribution += self.weights[input_no] * encoded[input_no]
        return contribution
