"""Persistence and batch scoring for duration models trained on all athletes.

They are stored in the same format as the per-athlete models, so each includes its scaler and takes
unscaled features. A forest that is too large for one row has its trees split across several rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from chainring.models.deep_forest import ForestTable
from chainring.models.features import DURATION_FEATURES, FOREST_MODEL_NAME
from chainring.models.forest import ForestModel, require_node_capacity
from chainring.models.linear import LinearModel
from chainring.operators.frames import union_all
from chainring.operators.reduction import Batches, arrow_to_matrix
from chainring.sources.tables import MODEL_SCHEMA
from chainring.workspace import ship_package

DurationModel = LinearModel | ForestModel

_SCHEMA = f"{MODEL_SCHEMA}, feature_names ARRAY<STRING>, first_tree BIGINT"
_ROW_NODES = 500_000


def model_to_record(model: LinearModel) -> dict:
    """Convert a linear model to a record in the saved model format."""
    return _scaler_to_record(model) | {
        "intercept": model.intercept,
        "weights": model.weights,
    }


def save_models(
    spark: SparkSession, models: Sequence[DurationModel | ForestTable], folder: str
) -> None:
    """Write the models, with their scalers and feature order, to ``folder/models``."""
    spark_schema = StructType.fromDDL(_SCHEMA)
    arrow_schema = to_arrow_schema(spark_schema)
    tables = [
        _model_to_arrow_row(model, arrow_schema)
        for model in models
        if not isinstance(model, ForestTable)
    ]
    local_df = spark.createDataFrame(
        pa.concat_tables([arrow_schema.empty_table(), *tables]).combine_chunks(),
        spark_schema,
    )
    forest_dfs = [
        _forest_to_df(model) for model in models if isinstance(model, ForestTable)
    ]
    # Parquet reads and writes rows in batches, and these rows are large, so write one row per file.
    union_all([local_df, *forest_dfs]).write.option("maxRecordsPerFile", 1).parquet(
        f"{folder}/models"
    )


def load_models(spark: SparkSession, folder: str) -> list[DurationModel]:
    """Load the models written by ``save_models``.

    Raises ``ValueError`` if the features or their order differ, or if the forest exceeds the node limit.
    """
    models_df = spark.read.schema(_SCHEMA).parquet(f"{folder}/models")
    n_nodes = (
        models_df.select(F.explode("trees").alias("tree"))
        .agg(F.sum(F.size("tree")))
        .first()[0]
    )
    require_node_capacity(spark, n_nodes or 0, f"The forest in {folder}")
    table = models_df.toArrow().sort_by(
        [("model", "ascending"), ("first_tree", "ascending")]
    )
    models = []
    for row in table.to_struct_array() if len(table) else []:
        name = row["model"].as_py()
        if tuple(row["feature_names"].as_py()) != DURATION_FEATURES:
            raise ValueError(
                f"The model {name} in {folder} was trained on other features. Train it again."
            )
        means = row["means"].values.to_numpy()
        scales = row["scales"].values.to_numpy()
        if name != FOREST_MODEL_NAME:
            models.append(
                LinearModel(
                    name,
                    means,
                    scales,
                    row["intercept"].as_py(),
                    row["weights"].values.to_numpy(),
                )
            )
        elif not row["first_tree"].as_py():
            models.append(
                ForestModel.from_trees(
                    means, scales, table["trees"].combine_chunks().flatten()
                )
            )
    return models


def score_with_models(df: DataFrame, models: Sequence[DurationModel]) -> DataFrame:
    """Score each row's ``features`` once per model, adding ``model`` and ``predicted_seconds`` columns."""
    ship_package(df.sparkSession)
    models_bc = df.sparkSession.sparkContext.broadcast(list(models))

    def score_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            features = arrow_to_matrix(batch["features"])
            for model in models_bc.value:
                model_batch = batch.append_column(
                    "model", pa.repeat(model.name, len(batch))
                )
                yield model_batch.append_column(
                    "predicted_seconds", pa.array(model.predict(features))
                )

    prediction_fields = [
        StructField("model", StringType()),
        StructField("predicted_seconds", DoubleType()),
    ]
    return df.mapInArrow(score_batches, StructType([*df.schema, *prediction_fields]))


def _scaler_to_record(model: DurationModel) -> dict:
    return {
        "model": model.name,
        "means": model.means,
        "scales": model.scales,
        "feature_names": DURATION_FEATURES,
    }


def _forest_to_df(forest: ForestTable) -> DataFrame:
    trees_per_row = max(
        _ROW_NODES // forest.trees.agg(F.max(F.size("nodes"))).first()[0], 1
    )
    first_tree = (F.col("tree") - F.col("tree") % trees_per_row).alias("first_tree")
    sorted_trees = F.array_sort(
        F.collect_list(F.struct("tree", "nodes")),
        lambda a, b: (a.tree - b.tree).cast("int"),
    )
    scaler = {"means": forest.means.tolist(), "scales": forest.scales.tolist()}
    metadata = {
        "model": forest.name,
        "feature_names": list(DURATION_FEATURES),
        **scaler,
    }
    trees_df = forest.trees.groupBy(first_tree).agg(sorted_trees.nodes.alias("trees"))
    return trees_df.withColumns(
        {name: F.lit(value) for name, value in metadata.items()}
    )


def _model_to_arrow_row(model: DurationModel, schema: pa.Schema) -> pa.Table:
    if isinstance(model, LinearModel):
        return pa.Table.from_pylist([model_to_record(model)], schema)
    trees = pa.ListArray.from_arrays([0, len(model.roots)], model.to_trees()).cast(
        schema.field("trees").type
    )
    row = pa.Table.from_pylist([_scaler_to_record(model)], schema)
    return row.set_column(schema.get_field_index("trees"), "trees", trees)
