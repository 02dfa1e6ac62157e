"""Cache tokenizer output per word, since most words in a corpus are repeated."""

from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

Built = TypeVar("Built")

MAX_CACHE_BYTES = 48 << 20


class BoundedCache:
    """Memoizes an expensive function of strings, up to a memory limit.

    Frequent words tend to appear first, so a full cache stops growing instead of evicting entries.
    """

    def __init__(
        self, compute: Callable[[pa.Array], pa.Array], size: int = MAX_CACHE_BYTES
    ) -> None:
        self._compute, self._size = compute, size
        self._keys = pa.array([], pa.large_binary())
        self._values = compute(self._keys)

    def __call__(self, distinct_keys: pa.Array) -> pa.Array:
        """Return the value for each of `distinct_keys`, computing any cache misses."""
        matches = pc.index_in(self._keys, distinct_keys).fill_null(-1).to_numpy()
        hit_indices = np.flatnonzero(matches >= 0)
        value_indices = np.full(len(distinct_keys), -1)
        value_indices[matches[hit_indices]] = hit_indices
        is_miss = value_indices < 0
        value_indices[is_miss] = len(self._keys) + np.arange(is_miss.sum())
        new_keys = distinct_keys.filter(is_miss)
        values = pa.concat_arrays([self._values, self._compute(new_keys)])
        if self._keys.nbytes + new_keys.nbytes + values.nbytes <= self._size:
            self._keys, self._values = pa.concat_arrays([self._keys, new_keys]), values
        return values.take(value_indices)


def build_once_per_worker(
    broadcast_kwargs: Broadcast, factory: Callable[..., Built]
) -> Built:
    """Build an object from broadcast keyword arguments and cache it per Python worker."""
    state = broadcast_kwargs.value
    if "built" not in state:
        state["built"] = factory(**state)
    return state["built"]
