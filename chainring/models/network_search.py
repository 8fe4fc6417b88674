"""Hyperparameter search for power networks, including architecture, dropout and learning rate."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import fields
from typing import Any

import numpy as np

from chainring.models.descent import Schedule, best_epoch, train_by_epochs
from chainring.models.network import Network
from chainring.models.power import PowerModel, TrainingSet
from chainring.models.study import draw_common_settings
from chainring.operators.splits import SEED

# Cumulative epoch budget for a trial at each rung.
_RUNG_EPOCHS = (2, 8, Schedule.max_epochs)
_LEARNING_RATE_EXPONENTS = (-4, -2)
_MAX_DROPOUT = 0.5
# Minimum sampled layer width, as a fraction of the maximum width.
_MIN_WIDTH_RATIO = 1 / 8


class NetworkSearch:
    """Search over networks with up to ``max_layers`` LSTM and dense layers of up to ``max_units`` units.

    Higher rungs train for more epochs, resuming from the trial's own checkpoints under ``checkpoint_path``.
    """

    n_rungs = len(_RUNG_EPOCHS)

    def __init__(
        self,
        data: TrainingSet,
        checkpoint_path: str,
        max_layers: int,
        max_units: int,
        seed: int = SEED,
    ):
        self.data = data
        self.checkpoint_path = checkpoint_path
        self.max_layers = max_layers
        self.max_units = max_units
        self.seed = seed
        self._models: dict[int, PowerModel] = {}

    def settings(self, trial_no: int) -> dict[str, Any]:
        """Sample a trial's common settings, learning rate, architecture and dropout rates.

        A network has a 50% chance of including two convolutional layers.
        """
        rng = np.random.default_rng([self.seed, trial_no])

        def sample_width() -> int:
            return int(
                rng.integers(
                    math.ceil(self.max_units * _MIN_WIDTH_RATIO),
                    self.max_units,
                    endpoint=True,
                )
            )

        def sample_depth() -> int:
            return int(rng.integers(1, self.max_layers, endpoint=True))

        return draw_common_settings(trial_no, rng) | {
            "learning_rate": float(10 ** rng.uniform(*_LEARNING_RATE_EXPONENTS)),
            "conv_filters": (
                [sample_width(), sample_width()] if rng.random() < 0.5 else []
            ),
            "lstm_units": [sample_width()] * sample_depth(),
            "dense_units": [sample_width()] * sample_depth(),
            **{
                f"{layer_type}_dropout": rng.uniform(0, _MAX_DROPOUT)
                for layer_type in ("conv", "lstm", "dense")
            },
        }

    def climb(self, trial_nos: Sequence[int], rung: int) -> list[float | None]:
        """Train the trials sequentially to ``rung``, each on the whole cluster, and return their validation MSEs."""
        return [self._train(trial_no, _RUNG_EPOCHS[rung]) for trial_no in trial_nos]

    def model(self, trial_no: int) -> PowerModel:
        """Return the model from the trial's best epoch."""
        return self._models[trial_no]

    def _train(self, trial_no: int, max_epochs: int) -> float | None:
        settings = self.settings(trial_no)
        network = Network(
            **{
                field.name: settings[field.name]
                for field in fields(Network)
                if field.name in settings
            }
        )
        initial_model = PowerModel.of(
            network.initialized(self.seed),
            self.data.scalers[settings["scaler"]],
            settings,
        )
        schedule = Schedule(
            settings["learning_rate"], max_epochs=max_epochs, seed=self.seed
        )
        model, history = train_by_epochs(
            self.data,
            initial_model,
            schedule,
            f"{self.checkpoint_path}/trial-{trial_no}",
        )
        if model is None:
            return None
        self._models[trial_no] = model
        mse = best_epoch(history).val_loss * model.target_scaler.spreads[0] ** 2
        return mse if math.isfinite(mse) else None
