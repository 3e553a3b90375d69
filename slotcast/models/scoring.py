"""Generate forecasts from a table of models. Forecasts are neither rounded nor clipped."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, expr, inline, pandas_udf
from pyspark.sql.types import ArrayType, StructType

from slotcast.frames import aggregate, cogroup, null_safe_join, select
from slotcast.models.params import BLOCK_ROWS
from slotcast.models.training import NODE_SCHEMA, SCALER_SCHEMA
from slotcast.settings import TARGETS, Keys
from slotcast.sources.schemas import (
    DOUBLE,
    EMPTY_KEY_SCHEMA,
    PARAMETERS_SCHEMA,
    STRING,
    schema,
)
from slotcast.sources.tables import read_table

# Broadcast the models if they have at most this many nodes in total (about 50 MB).
MAX_BROADCAST_NODES = 1_000_000

_FORECAST_COLUMNS = {target.name: f"{target.column}_pred_gbt" for target in TARGETS}
_FORECAST_SCHEMA = schema(**dict.fromkeys(_FORECAST_COLUMNS.values(), DOUBLE))


def load_models(
    spark: SparkSession, path: str, key_schema: StructType = EMPTY_KEY_SCHEMA
) -> DataFrame:
    """Read saved models. Each row is a complete model: parameters, feature order, scaler and trees."""
    model_id_schema = schema(period=STRING, target=STRING)
    table_schema = schema(
        key_schema,
        model_id_schema,
        PARAMETERS_SCHEMA,
        SCALER_SCHEMA,
        nodes=ArrayType(NODE_SCHEMA),
    )
    return read_table(spark, path, table_schema, "Train and save the models first.")


class Model(NamedTuple):
    """One row of a model table, as arrays."""

    target: str
    features: list[str]
    means: list[float]
    scales: list[float]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def all_in(cls, table: pa.Table) -> list["Model"]:
        """Deserialize all models in a table, preserving row order."""
        models = []
        for row, nodes in zip(table.drop_columns("nodes").to_pylist(), table["nodes"]):
            arrays = {
                name: nodes.values.field(name).to_numpy() for name in cls._fields[-4:]
            }
            roots = np.unique(nodes.values.field("tree_no"), return_index=True)[1]
            models.append(
                cls(
                    *(row[name] for name in ("target", *SCALER_SCHEMA.names)),
                    roots,
                    **arrays,
                )
            )
        return models

    def predict(self, rows) -> np.ndarray:
        """Return each row's sum of leaf values over all trees, or NaN if a feature is missing."""
        scaler = zip(self.features, self.means, self.scales)
        values = np.array(
            [
                (np.array(rows[name], float) - mean) / scale
                for name, mean, scale in scaler
            ]
        )
        row_indices = np.arange(values.shape[1])
        predictions = np.where(np.isnan(values).any(axis=0), np.nan, 0.0)
        for root in self.roots:
            previous = None
            node = np.full(len(row_indices), root)
            while not np.array_equal(previous, node):
                go_right = (
                    values[self.feature[node], row_indices] > self.threshold[node]
                )
                previous, node = node, self.left[node] + go_right
            predictions += self.value[node]
        return predictions


class Forecaster:
    """Add ``volume_pred_gbt`` and ``aht_pred_gbt`` to feature rows, using the models for their keys.

    A forecast is null if no model matches or a feature is missing. Models with at most
    ``broadcast_nodes`` nodes in total are broadcast to avoid shuffling the rows; otherwise they are
    joined to the rows. The node count is computed eagerly on construction.
    """

    def __init__(
        self,
        models: DataFrame,
        features: Sequence[str],
        keys: Keys = ("period",),
        broadcast_nodes: int = MAX_BROADCAST_NODES,
    ):
        self._features = list(features)
        self._keys = list(keys)
        self._name = f"string(struct({', '.join(keys)}))"
        self._models = select(models, *keys, "target", *SCALER_SCHEMA.names, "nodes")
        self._shared = None
        if (
            aggregate(models, (), nodes="sum(size(nodes))").first().nodes or 0
        ) <= broadcast_nodes:
            table = select(self._models, "*", name=self._name).toArrow()
            self._shared = models.sparkSession.sparkContext.broadcast(table)

    def __call__(self, rows: DataFrame) -> DataFrame:
        return self._by_join(rows) if self._shared is None else self._in_place(rows)

    def _in_place(self, rows: DataFrame) -> DataFrame:
        broadcast_models = self._shared

        @pandas_udf(_FORECAST_SCHEMA)
        def forecast(
            batches: Iterator[tuple[pd.Series, pd.DataFrame]],
        ) -> Iterator[pd.DataFrame]:
            models_by_key = defaultdict(list)
            for key, model in zip(
                broadcast_models.value["name"].to_pylist(),
                Model.all_in(broadcast_models.value),
            ):
                models_by_key[key].append(model)
            for row_keys, features in batches:
                group_forecasts = (
                    pd.DataFrame(
                        _forecasts(models_by_key[key], group), index=group.index
                    )
                    for key, group in features.groupby(row_keys)
                )
                yield pd.concat(group_forecasts).sort_index()

        # Expand the struct with a generator (inline) so downstream filters don't re-evaluate the UDF.
        forecast_struct = forecast(
            expr(self._name), expr(f"struct({', '.join(self._features)})")
        )
        return rows.select("*", inline(array(forecast_struct)))

    def _by_join(self, rows: DataFrame) -> DataFrame:
        """Split each key's rows into block-sized shards and replicate its models to every shard."""

        def forecast(table: pa.Table, models: pa.Table) -> pa.Table:
            for name, values in _forecasts(Model.all_in(models), table).items():
                table = table.append_column(name, pa.array(values, from_pandas=True))
            return table

        keys = self._keys
        shard_counts = aggregate(rows, keys, _shards=f"count(*) DIV {BLOCK_ROWS} + 1")
        # Don't hash doubles: their last bit may differ on recomputation, changing a row's shard.
        hash_columns = ", ".join(
            field.name for field in rows.schema if field.dataType != DOUBLE
        )
        shard_expr = f"pmod(xxhash64({hash_columns}), _shards)"
        all_shards_expr = "sequence(0L, _shards - 1)"
        sharded = select(
            null_safe_join(rows, shard_counts, keys), *rows.columns, _shard=shard_expr
        )
        replicated_models = select(
            null_safe_join(self._models, shard_counts, keys),
            "*",
            _shard=f"explode({all_shards_expr})",
        )
        groups = cogroup(sharded, replicated_models, [*keys, "_shard"])
        return groups.applyInArrow(
            forecast, schema(sharded.schema, _FORECAST_SCHEMA)
        ).drop("_shard")


def _forecasts(models: Iterable[Model], rows) -> dict[str, np.ndarray]:
    nan_defaults = {
        column: np.full(len(rows), np.nan) for column in _FORECAST_COLUMNS.values()
    }
    return nan_defaults | {
        _FORECAST_COLUMNS[model.target]: model.predict(rows) for model in models
    }
