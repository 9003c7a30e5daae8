"""Import externally trained boosted trees from a JSON dump in XGBoost's format.

A dump is a list of nested trees. A leaf is ``{nodeid, leaf}``, and a split is ``{nodeid, split,
split_condition, yes, no, missing, children}``, where the three branches reference children by ID.
Values are compared as 32-bit floats, as they were in training.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr, lit
from pyspark.sql.types import DoubleType

from tidemark.errors import InputError
from tidemark.functions.risk import logistic

IMPORTED_TREES = "imported_trees"

_BRANCH_KEYS = ("yes", "no", "missing")


class LinkedNode(NamedTuple):
    """A split at threshold ``value`` with the indices of its children, or a leaf if ``input_name`` is None."""

    input_name: str | None
    value: float
    if_below: int | None = None
    otherwise: int | None = None
    if_missing: int | None = None


@dataclass(frozen=True)
class ImportedTrees:
    """Trees of any depth whose leaf values are added to the log-odds of the ``base_score`` in the metadata.

    Each tree lists its nodes from the root, parents before children. The scoring interface matches ``TreeModel``.
    """

    trees: Sequence[Sequence[LinkedNode]]
    input_names: Sequence[str]
    metadata: Mapping[str, Any]

    @classmethod
    def of_dump(
        cls, dump: str, input_names: Sequence[str], base_score: float = 0.5
    ) -> "ImportedTrees":
        """Parse and validate a dump. A split references its input by name, or by index as ``f0``, ``f1``, ..."""
        if not 0 < base_score < 1:
            raise InputError(
                f"The base score must lie between 0 and 1, which {base_score} doesn't"
            )
        if len(set(input_names)) < len(input_names):
            raise InputError("The input names must differ from each other")
        try:
            roots = json.loads(dump)
        except ValueError as exc:
            raise InputError(f"The dump is no JSON: {exc}") from exc
        if not roots or not isinstance(roots, list):
            raise InputError("The dump is no list of trees")
        input_lookup = {f"f{i}": name for i, name in enumerate(input_names)} | {
            name: name for name in input_names
        }
        trees = []
        for tree_no, root in enumerate(roots):
            try:
                trees.append(_flatten_tree(root, input_lookup, f"tree {tree_no}"))
            except (KeyError, TypeError, ValueError) as exc:
                raise InputError(
                    f"A node of tree {tree_no} is neither a leaf nor a split: {exc!r}"
                ) from exc
        return cls(
            trees,
            list(input_names),
            {"model_type": IMPORTED_TREES, "base_score": base_score},
        )

    @property
    def depth(self) -> int:
        def get_tree_depth(tree: Sequence[LinkedNode]) -> int:
            heights = [0] * len(tree)
            for index, (name, _, *children) in reversed(list(enumerate(tree))):
                heights[index] = (
                    0 if name is None else 1 + max(heights[child] for child in children)
                )
            return heights[0]

        return max(map(get_tree_depth, self.trees))

    def log_odds(self, values: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        """Compute log-odds from input arrays, treating NaN as missing. Each node splits only the rows that reach it."""
        base_score = self.metadata["base_score"]
        total = np.full(n_rows, math.log(base_score / (1 - base_score)))
        with np.errstate(over="ignore"):
            values = {
                name: np.asarray(column, np.float32) for name, column in values.items()
            }
            for tree in self.trees:
                stack = [(tree[0], np.arange(n_rows))]
                while stack:
                    node, row_indices = stack.pop()
                    if node.input_name is None:
                        total[row_indices] += node.value
                    elif len(row_indices):
                        input_values = values[node.input_name][row_indices]
                        next_nodes = np.where(
                            input_values < np.float32(node.value),
                            node.if_below,
                            node.otherwise,
                        )
                        next_nodes[np.isnan(input_values)] = node.if_missing
                        stack += [
                            (tree[child], row_indices[next_nodes == child])
                            for child in set(node[2:])
                        ]
        return total

    def probability_of(self, values: Mapping[str, float]) -> float:
        """Return the churn probability for one customer. Omitted inputs default to 0."""
        (log_odds,) = self.log_odds(
            {name: [values.get(name, 0)] for name in self.input_names}, 1
        )
        return 1 / (1 + math.exp(min(-log_odds, 700)))

    def probability(self, input_exprs: Mapping[str, str]) -> Column:
        """Return the churn probability, given a SQL expression for each split input. Nulls are treated as missing."""
        names = sorted(
            {node.input_name for tree in self.trees for node in tree} - {None}
        )

        def log_odds(*columns: pa.Array) -> pa.Array:
            values = {
                name: column.to_numpy(zero_copy_only=False)
                for name, column in zip(names, columns)
            }
            return pa.array(self.log_odds(values, len(columns[0])))

        columns = [expr(input_exprs[name]) for name in names] or [lit(0)]
        return logistic(arrow_udf(log_odds, DoubleType())(*columns))


def _flatten_tree(
    root: dict, input_lookup: Mapping[str, str], tree_label: str
) -> list[LinkedNode]:
    """Flatten a nested tree in breadth-first order. The queue is extended during iteration."""
    queue, tree = [root], []
    for node in queue:
        if "leaf" in node:
            tree.append(LinkedNode(None, float(node["leaf"])))
            continue
        node_label = f"Node {node['nodeid']} of {tree_label}"
        index_by_id = {
            child["nodeid"]: index
            for index, child in enumerate(node["children"], len(queue))
        }
        if node["split"] not in input_lookup:
            raise InputError(f"{node_label} names the unknown input {node['split']}")
        if unknown_ids := [
            node[branch] for branch in _BRANCH_KEYS if node[branch] not in index_by_id
        ]:
            raise InputError(f"{node_label} names the unknown child {unknown_ids[0]}")
        queue += node["children"]
        child_indices = (index_by_id[node[branch]] for branch in _BRANCH_KEYS)
        tree.append(
            LinkedNode(
                input_lookup[node["split"]],
                float(node["split_condition"]),
                *child_indices,
            )
        )
    return tree
