"""Save and load models.

A model directory contains ``model_metadata``, whose ``model_type`` identifies one of three storage
formats: a tree node table, an imported tree node table, or an MLlib pipeline. Metadata is written
last. A tree node table can also be loaded without metadata.
"""

from __future__ import annotations

from dataclasses import replace
from itertools import groupby
from operator import itemgetter

from pyspark.ml import PipelineModel
from pyspark.sql import Row, SparkSession

from tidemark.errors import InputError, ModelNotFoundError, TooLargeError
from tidemark.operators.pipelines import PIPELINE_KINDS, MarginModel
from tidemark.operators.tree_dumps import IMPORTED_TREES, ImportedTrees, LinkedNode
from tidemark.operators.trees import TreeModel, Trees
from tidemark.runtime import collect_bounded, create_single_partition_df
from tidemark.sources import files
from tidemark.sources.sinks import read_document, write_document, write_result
from tidemark.sources.tables import SCHEMAS

NODES_PATH = "model_nodes.parquet"
LINKED_NODES_PATH = "model_linked_nodes.parquet"
PIPELINE_PATH = "model_pipeline"
METADATA_PATH = "model_metadata"
MAX_MODEL_NODES = 1_000_000
MAX_DUMP_BYTES = 256 * MAX_MODEL_NODES

_LINKED_NODE_SCHEMA = (
    f"{SCHEMAS['model_nodes']}, if_below bigint, otherwise bigint, if_missing bigint"
)


def save_model(spark: SparkSession, model: Trees | MarginModel, model_dir: str) -> None:
    """Save the model, its ordered input names and its metadata, replacing any existing model in ``model_dir``."""
    if isinstance(model, MarginModel):
        model.pipeline.write().overwrite().save(f"{model_dir}/{PIPELINE_PATH}")
    elif isinstance(model, ImportedTrees):
        nodes = [
            (tree_id, node_id, *node)
            for tree_id, tree in enumerate(model.trees)
            for node_id, node in enumerate(tree)
        ]
        write_result(
            create_single_partition_df(spark, nodes, _LINKED_NODE_SCHEMA),
            model_dir,
            LINKED_NODES_PATH,
        )
    else:
        write_result(
            create_single_partition_df(
                spark, list(model.nodes()), SCHEMAS["model_nodes"]
            ),
            model_dir,
            NODES_PATH,
        )
    metadata = {
        **model.metadata,
        "n_inputs": len(model.input_names),
        "inputs": list(model.input_names),
    }
    write_document(spark, metadata, model_dir, METADATA_PATH)


def load_any_model(spark: SparkSession, model_dir: str) -> Trees | MarginModel:
    """Load a model of any type. Without metadata, its inputs are the trees' split features in code-point order."""
    if not files.exists(spark, f"{model_dir}/{METADATA_PATH}"):
        return TreeModel.of_nodes(
            _collect_nodes(spark, model_dir, NODES_PATH, SCHEMAS["model_nodes"])
        )
    metadata = read_document(spark, model_dir, METADATA_PATH)
    input_names = metadata.pop("inputs")
    _ = metadata.pop("n_inputs")
    model_type = metadata.get("model_type")
    if model_type in PIPELINE_KINDS:
        return MarginModel(
            PipelineModel.load(_get_artifact_path(spark, model_dir, PIPELINE_PATH)),
            input_names,
            metadata,
        )
    if model_type == IMPORTED_TREES:
        by_tree = groupby(
            sorted(
                _collect_nodes(spark, model_dir, LINKED_NODES_PATH, _LINKED_NODE_SCHEMA)
            ),
            itemgetter(0),
        )
        return ImportedTrees(
            [[LinkedNode(*row[2:]) for row in rows] for _, rows in by_tree],
            input_names,
            metadata,
        )
    tree_model = TreeModel.of_nodes(
        _collect_nodes(spark, model_dir, NODES_PATH, SCHEMAS["model_nodes"])
    )
    return replace(tree_model, input_names=input_names, metadata=metadata)


def load_tree_model(spark: SparkSession, model_dir: str) -> Trees:
    """Load a native or imported tree model with :func:`load_any_model`, rejecting other model types."""
    model = load_any_model(spark, model_dir)
    if isinstance(model, MarginModel):
        raise InputError(
            f"This job needs trees, but the model at {model_dir} is of type {model.metadata['model_type']}"
        )
    return model


def read_model_dump(spark: SparkSession, location: str) -> str:
    """Read a single-file model dump as text, checking its size first as the model must fit in each task's memory."""
    if not files.exists(spark, location):
        raise ModelNotFoundError(f"There is no model dump at {location}")
    scan_df = spark.read.load(location, "binaryFile")
    file_sizes = scan_df.select("length").take(2)
    if len(file_sizes) != 1:
        raise InputError(
            f"A model dump is one file that isn't empty, unlike {location}"
        )
    if file_sizes[0].length > MAX_DUMP_BYTES:
        raise TooLargeError(
            f"The model dump at {location} has more than {MAX_DUMP_BYTES:,} bytes"
        )
    return scan_df.first().content.decode("utf-8-sig", errors="replace")


def _get_artifact_path(spark: SparkSession, model_dir: str, name: str) -> str:
    if not files.exists(spark, location := f"{model_dir.rstrip('/')}/{name}"):
        raise ModelNotFoundError(f"There is no model at {model_dir}")
    return location


def _collect_nodes(
    spark: SparkSession, model_dir: str, name: str, schema: str
) -> list[Row]:
    nodes_df = spark.read.schema(schema).parquet(
        _get_artifact_path(spark, model_dir, name)
    )
    return collect_bounded(nodes_df, MAX_MODEL_NODES, f"The model at {model_dir}")
