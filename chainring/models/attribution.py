"""Shapley feature attributions for a power model's predictions.

Each feature's time series within the window is treated as a unit; an absent feature is held at its training
mean. Features are added one at a time in a random order and again in reverse (antithetic
sampling; Mitchell et al., 2022). One such pair is exact when feature interactions are at most pairwise, as
in the ridge regressor; more pairs refine the estimate for a neural network. Contributions always sum to
the prediction minus the baseline prediction for the mean window.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from chainring.models.features import POWER_FEATURES
from chainring.models.power import PowerModel
from chainring.operators.reduction import Batches
from chainring.operators.splits import SEED
from chainring.workspace import ship_package

CONTRIBUTION_SCHEMA = """activity_id BIGINT, seq BIGINT, feature STRING, contribution DOUBLE, base_power DOUBLE,
    predicted_power DOUBLE"""


def compute_shapley_values(
    predict: Callable[[np.ndarray], np.ndarray],
    sequences: np.ndarray,
    baseline: np.ndarray,
    n_pairs: int,
    seed: int = SEED,
) -> np.ndarray:
    """Estimate each feature's contribution to each window's prediction, relative to the ``baseline`` values."""
    rng = np.random.default_rng(seed)
    contributions = np.zeros((len(sequences), len(baseline)))
    for permutation in (rng.permutation(len(baseline)) for _ in range(n_pairs)):
        for order in (permutation, permutation[::-1]):
            masked_inputs = np.full_like(sequences, baseline)
            previous_preds = predict(masked_inputs[:1])
            for feature in order:
                masked_inputs[:, :, feature] = sequences[:, :, feature]
                preds = predict(masked_inputs)
                contributions[:, feature] += preds - previous_preds
                previous_preds = preds
    return contributions / (2 * n_pairs)


def explain_predictions(
    model: PowerModel, blocks_df: DataFrame, n_pairs: int = 1
) -> DataFrame:
    """Return one row per predicted ride sample in ``blocks_df`` and feature, with its ``contribution`` in watts."""
    baseline = model.feature_scaler.apply(np.array(model.feature_scaler.means)).astype(
        np.float32
    )
    base_power = model.watts(np.full((1, model.length, len(baseline)), baseline))[0]

    def explain_partition(batches: Batches) -> Batches:
        for chunk in (
            chunk for batch in batches for chunk in model.windows(batch).chunks()
        ):
            sequences = chunk.sequences()
            window_idx, feature_idx = np.divmod(
                np.arange(len(chunk) * len(baseline)), len(baseline)
            )
            yield pa.record_batch(
                {
                    "activity_id": chunk.keys[window_idx],
                    "seq": chunk.at_anchor("seq")[window_idx],
                    "feature": pa.array(POWER_FEATURES).take(feature_idx),
                    "contribution": compute_shapley_values(
                        model.watts, sequences, baseline, n_pairs
                    ).ravel(),
                    "base_power": np.full(len(window_idx), base_power),
                    "predicted_power": model.watts(sequences)[window_idx],
                }
            )

    ship_package(blocks_df.sparkSession)
    return blocks_df.mapInArrow(explain_partition, CONTRIBUTION_SCHEMA)
