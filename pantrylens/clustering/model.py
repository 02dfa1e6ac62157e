"""Fitted scaler and k-means model parameters."""

import hashlib
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

import numpy as np

RECORD_FIELDS = ("input_cols", "means", "stds", "centres")


@dataclass(frozen=True, eq=False)
class Scaler:
    """A standard scaler: ordered input columns with their means and standard deviations."""

    inputs: tuple[str, ...]
    means: np.ndarray
    stds: np.ndarray

    def __post_init__(self) -> None:
        if not self.inputs or len(set(self.inputs)) < len(self.inputs):
            raise ValueError("a scaler needs one or more inputs, all different")
        if not self.means.shape == self.stds.shape == (len(self.inputs),):
            raise ValueError(
                "a scaler needs one mean and one standard deviation per input"
            )
        if not (np.isfinite([self.means, self.stds]).all() and (self.stds >= 0).all()):
            raise ValueError(
                "means must be finite, and deviations finite and not negative"
            )

    def standardize(self, values: np.ndarray) -> np.ndarray:
        """Return (value - mean) / std for each row of a matrix, or 0 where the std is 0."""
        require_valid_features(self.inputs, np.isnan(values).any(axis=0))
        is_constant = self.stds == 0
        points = values - self.means
        points /= np.where(is_constant, 1.0, self.stds)
        points[:, is_constant] = 0.0
        return points


@dataclass(frozen=True, eq=False)
class ClusterModel:
    """A scaler and standardized cluster centres. A centre's row index is its cluster ID."""

    scaler: Scaler
    centres: np.ndarray

    def __post_init__(self) -> None:
        if self.centres.shape[1:] != (len(self.inputs),) or len(self.centres) == 0:
            raise ValueError(
                "a model needs one or more centres, with one coordinate per input"
            )
        if not np.isfinite(self.centres).all():
            raise ValueError("the coordinates of centres must be finite")

    @property
    def inputs(self) -> tuple[str, ...]:
        """The input column names, in coordinate order."""
        return self.scaler.inputs

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.centres)

    @property
    def digest(self) -> str:
        """A short content hash of the model parameters."""
        return hashlib.sha256(json.dumps(self.to_record()).encode()).hexdigest()[:16]

    def to_record(self) -> dict[str, list]:
        """Serialize the model to plain lists, keyed by model registry column name."""
        arrays = (self.scaler.means, self.scaler.stds, self.centres)
        values = (list(self.inputs), *(array.tolist() for array in arrays))
        return dict(zip(RECORD_FIELDS, values, strict=True))

    @classmethod
    def from_record(cls, record: Mapping[str, Any]) -> "ClusterModel":
        """Deserialize a model from the output of `to_record`."""
        if missing_fields := [name for name in RECORD_FIELDS if name not in record]:
            raise ValueError(f"the model has no {', '.join(missing_fields)}")
        input_cols, *params = (record[name] for name in RECORD_FIELDS)
        means, stds, centres = (np.array(values, dtype=np.float64) for values in params)
        return cls(Scaler(tuple(input_cols), means, stds), centres)


def require_valid_features(features: Sequence[str], is_invalid: Sequence[bool]) -> None:
    """Raise `ValueError` listing any features flagged in `is_invalid`."""
    if np.any(is_invalid):
        names = ", ".join(features[position] for position in np.flatnonzero(is_invalid))
        raise ValueError(
            f"these features hold null, NaN, infinite or non-numeric values: {names}"
        )
