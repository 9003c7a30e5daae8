"""A boosted-tree model as a table of nodes, and its evaluation on columns.

Written out as ``CASE`` expressions even sixty small trees exceed what the JVM compiles, and a
tuned model has hundreds. So inputs are encoded natively and the trees are walked on Arrow batches.
"""

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, lit
from pyspark.sql.types import ArrayType, DoubleType

from tidemark.errors import ModelNotFoundError
from tidemark.functions.risk import logistic
from tidemark.operators.tree_dumps import ImportedTrees

# Node number -> (input name, threshold), or (None, log-odds) at a leaf. The root is node 1; from
# node n a row goes to 2n if its input is below the threshold, else to 2n + 1.
Tree = Mapping[int, tuple[str | None, float]]
Node = tuple[int, int, str | None, float]


@dataclass(frozen=True)
class TreeModel:
    """Trees whose leaves add up to the log-odds of churn."""

    trees: Sequence[Tree]
    input_names: Sequence[str]
    metadata: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def of_nodes(cls, nodes: Iterable[Node]) -> "TreeModel":
        """From ``tree_no, node_no, input_name, node_value`` rows, in any order."""
        trees: dict[int, dict] = {}
        for tree_no, node_no, input_name, node_value in nodes:
            trees.setdefault(tree_no, {})[node_no] = (input_name, node_value)
        if not trees:
            raise ModelNotFoundError("The model has no trees")
        for tree_no, tree in trees.items():
            inner = [node for node, (name, _) in tree.items() if name is not None]
            if (
                not {1, *(2 * node + side for node in inner for side in (0, 1))}
                <= tree.keys()
            ):
                raise ModelNotFoundError(f"Tree {tree_no} of the model lacks nodes")
        names = {name for tree in trees.values() for name, _ in tree.values()} - {None}
        return cls([trees[tree_no] for tree_no in sorted(trees)], sorted(names))

    def nodes(self) -> Iterator[Node]:
        for tree_no, tree in enumerate(self.trees):
            for node_no, (input_name, node_value) in sorted(tree.items()):
                yield tree_no, node_no, input_name, node_value

    @property
    def depth(self) -> int:
        return max(max(tree) for tree in self.trees).bit_length() - 1

    def first(self, n_trees: int) -> "TreeModel":
        """The model as it was after so many trees."""
        return replace(self, trees=self.trees[:n_trees])

    def probability_of(self, values: Mapping[str, float]) -> float:
        """The churn probability of one customer, whose other inputs are 0."""
        log_odds = 0.0
        for tree in self.trees:
            node = 1
            while (name := tree[node][0]) is not None:
                node = 2 * node + (values.get(name, 0) >= tree[node][1])
            log_odds += tree[node][1]
        return 1 / (1 + math.exp(min(-log_odds, 700)))

    def probability(self, inputs: Mapping[str, str]) -> Column:
        """The churn probability, given SQL for each input that the trees test. A null input is below nothing."""
        trees = list(self.trees)
        names = _get_split_inputs(trees)

        def log_odds(*columns: pa.Array) -> pa.Array:
            values = {
                name: c.to_numpy(zero_copy_only=False)
                for name, c in zip(names, columns)
            }
            return pa.array(_sum_leaf_values(trees, values, len(columns[0])))

        columns = [expr(inputs[name]) for name in names] or [lit(0)]
        return logistic(arrow_udf(log_odds, DoubleType())(*columns))


# Either kind of trees gives a probability for inputs, as a column or for one customer.
Trees = TreeModel | ImportedTrees


def log_odds_per_model(
    models: Sequence[TreeModel], inputs: Mapping[str, str]
) -> Column:
    """An array with every model's log-odds, for which the inputs are computed and handed over once."""
    ensembles = [list(model.trees) for model in models]
    names = _get_split_inputs(tree for trees in ensembles for tree in trees)

    def log_odds(*columns: pa.Array) -> pa.Array:
        values = {
            name: c.to_numpy(zero_copy_only=False) for name, c in zip(names, columns)
        }
        n_rows = len(columns[0])
        sums = np.column_stack(
            [_sum_leaf_values(trees, values, n_rows) for trees in ensembles]
        )
        return pa.ListArray.from_arrays(
            np.arange(n_rows + 1) * len(ensembles), sums.ravel()
        )

    columns = [expr(inputs[name]) for name in names] or [lit(0)]
    return arrow_udf(log_odds, ArrayType(DoubleType()))(*columns)


def _get_split_inputs(trees: Iterable[Tree]) -> list[str]:
    return sorted({name for tree in trees for name, _ in tree.values()} - {None})


def _sum_leaf_values(
    trees: Sequence[Tree], values: Mapping[str, np.ndarray], n_rows: int
) -> np.ndarray:
    """Finds each row's leaf by arithmetic on narrow integers, which unlike branching vectorises."""
    tests = {test for tree in trees for test in tree.values() if test[0] is not None}
    goes_right = {
        (name, limit): (~(values[name] < limit)).view(np.uint8) for name, limit in tests
    }

    def leaf_number(
        tree: Tree, node: int, leaves: list[float], as_number: type
    ) -> np.ndarray:
        name, value = tree[node]
        if name is None:
            leaves.append(value)
            return as_number(len(leaves) - 1)
        left = leaf_number(tree, 2 * node, leaves, as_number)
        right = leaf_number(tree, 2 * node + 1, leaves, as_number)
        return left + goes_right[name, value] * (right - left)

    total = np.zeros(n_rows)
    for tree in trees:
        leaves: list[float] = []
        reached = leaf_number(tree, 1, leaves, np.min_scalar_type(len(tree)).type)
        total += np.take(leaves, reached)
    return total
