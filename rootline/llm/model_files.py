"""Save and load trained models as Parquet tables, so they can be reused across scoring runs."""

from dataclasses import fields

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from rootline.llm.context_mixing import ContextModel
from rootline.llm.language import ContextTree, LanguageModels, StoredTrees
from rootline.llm.scratch import stored

_TREES_SCHEMA = pa.schema(
    {
        "lang": pa.string(),
        "order": pa.int32(),
        "grams": pa.list_(pa.int64()),
        "gram_bits": pa.list_(pa.float64()),
        "contexts": pa.list_(pa.int64()),
        "escape_bits": pa.list_(pa.float64()),
    }
)


def save_language_models(
    spark: SparkSession, models: LanguageModels, path: str
) -> None:
    """Write the context trees to a new path, one row per language."""
    trees_df = spark.createDataFrame(_TREES_SCHEMA.empty_table())
    for lang, tree in models.trees.items():
        row = pa.Table.from_pylist(
            [{"lang": lang, "order": models.order, **vars(tree)}], _TREES_SCHEMA
        )
        trees_df = trees_df.unionByName(
            stored(spark.createDataFrame(row), "language-tree")
        )
    trees_df.write.parquet(path, compression="zstd")


def load_language_models(spark: SparkSession, path: str) -> LanguageModels:
    """Load models written by ``save_language_models``. Trees are read lazily."""

    def build_tree(row: pa.Table) -> ContextTree:
        return ContextTree(
            *(row[field.name][0].values.to_numpy() for field in fields(ContextTree))
        )

    trees_df = spark.read.parquet(path)
    metadata = trees_df.select("lang", "order", F.size("grams")).collect()
    trees = StoredTrees(
        trees_df, {lang: size for lang, _, size in metadata}, build_tree
    )
    return LanguageModels(max((order for _, order, _ in metadata), default=0), trees)


def save_context_model(spark: SparkSession, model: ContextModel, path: str) -> None:
    """Write one row per context to a new path, plus a ``settings`` row with the remaining model parameters."""
    settings = {
        "orders": list(model.orders),
        "table_bits": model.table_bits,
        "weights": model.weights.tolist(),
        "gains": model.gains.tolist(),
        "n_contexts": model.table.count(),
    }
    settings_df = spark.createDataFrame(pa.table({"settings": [settings]}))
    model.table.unionByName(settings_df, allowMissingColumns=True).write.parquet(
        path, compression="zstd"
    )


def load_context_model(spark: SparkSession, path: str) -> ContextModel:
    """Load a model written by ``save_context_model``. Raises ``ValueError`` if it is incomplete."""
    model_df = spark.read.parquet(path)
    settings = model_df.where("settings IS NOT NULL").select("settings.*").first()
    contexts_df = model_df.where("context IS NOT NULL").drop("settings")
    if settings is None or contexts_df.count() != settings["n_contexts"]:
        raise ValueError(f"The model at {path} is incomplete")
    weights, gains = (
        np.array(settings[name], np.float32) for name in ("weights", "gains")
    )
    return ContextModel(
        tuple(settings["orders"]), contexts_df, settings["table_bits"], weights, gains
    )
