"""Forecast models that a user brings: any object with feature names and a predict method."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Protocol

import numpy as np


class Predictor(Protocol):
    """Predicts ``log1p`` of the next hour's cost, one value per row.

    ``rows`` has one column per name in ``feature_names``, in that order.
    """

    feature_names: Sequence[str]

    def predict(self, rows: np.ndarray) -> np.ndarray: ...


def names_of(predictor: object) -> list[str]:
    """The feature names of a predictor, also where its library keeps them under another name."""
    for owner, attribute in ((predictor, "feature_names"), (predictor, "feature_names_in_")):
        names = getattr(owner, attribute, None)
        if names is not None:
            return [str(n) for n in names]
    booster = getattr(predictor, "get_booster", None)
    if booster is not None and booster().feature_names is not None:
        return [str(n) for n in booster().feature_names]
    raise TypeError("a predictor must name its features, as feature_names")


class LogModel:
    """A predictor in the form that the recursive forecast calls."""

    def __init__(self, predictor: object) -> None:
        self.predictor = predictor
        self.feature_names = names_of(predictor)

    def predict_log(self, rows: np.ndarray) -> np.ndarray:
        """One prediction per row; one that is not a number counts as a cost of 0."""
        found = np.asarray(self.predictor.predict(rows), dtype=float).reshape(len(rows))
        return np.where(np.isnan(found), 0.0, found)


class RecentCosts:
    """A model without training: a blend of the last hour, the hour a day earlier and the mean of the day before.

    Its last feature is unknown here and so always 0, as with models that were trained on more than this library knows.
    """

    feature_names = ("lag_cost_0h", "lag_cost_24h", "roll_mean_24h", "not_a_feature")

    def predict(self, rows: np.ndarray) -> np.ndarray:
        last, day_before, mean, unknown = rows.T
        return np.log1p(np.maximum(0.5 * last + 0.3 * day_before + 0.2 * mean, 0.0)) + unknown
