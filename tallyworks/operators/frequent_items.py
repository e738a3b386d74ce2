"""Find frequent strings (heavy hitters) with a mergeable Misra-Gries summary (Agarwal et al., 2012).

A summary keeps at most ``capacity`` counters. When there are more, the largest evicted count is subtracted from every
counter. That discards at least ``capacity + 1`` times as many occurrences as any one value loses, so over n values no
count is underestimated by more than ``n / (capacity + 1)``, regardless of partitioning or merge order.
"""

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyworks.operators.mergeable import Aggregation, Summary


@dataclass(frozen=True)
class FrequentItems(Aggregation):
    """Approximate aggregation that finds every value with at least ``min_share`` of the ``total``.

    False positives fall below ``min_share`` by at most ``1 / (capacity + 1)``. A value's true count lies between
    ``approx_count`` and ``approx_count + max_error``.
    """

    min_share: float = 0.005
    capacity: int = 2000

    columns = "value string, total bigint, approx_count bigint, max_error bigint"

    def __post_init__(self) -> None:
        if self.min_share * self.capacity < 1:
            raise ValueError(
                f"{self.capacity} counters cannot find a share of {self.min_share}"
            )

    def partial(self, values: pa.Array) -> Summary:
        distinct_values, counts = pc.value_counts(values).flatten()
        return self._trimmed(
            distinct_values.cast(pa.string()), counts.to_numpy(), len(values), 0
        )

    def merge(self, left: Summary, right: Summary) -> Summary:
        counts = Counter(left["counts"]) + Counter(right["counts"])
        total, error = (left[name] + right[name] for name in ("total", "error"))
        return self._trimmed(
            pa.array(list(counts), pa.string()),
            np.fromiter(counts.values(), np.int64),
            total,
            error,
        )

    def finish(self, summary: Summary) -> list[dict]:
        return [
            {
                "value": value,
                "total": summary["total"],
                "approx_count": count,
                "max_error": summary["error"],
            }
            for value, count in summary["counts"].items()
            if (count + summary["error"]) / summary["total"] >= self.min_share
        ]

    def _trimmed(
        self, values: pa.Array, counts: np.ndarray, total: int, error: int
    ) -> Summary:
        num_excess = len(counts) - self.capacity
        decrement = (
            int(np.partition(counts, num_excess - 1)[num_excess - 1])
            if num_excess > 0
            else 0
        )
        retained_indices = np.flatnonzero(counts > decrement)
        counters = dict(
            zip(
                values.take(retained_indices).to_pylist(),
                (counts[retained_indices] - decrement).tolist(),
            )
        )
        return {"total": total, "error": error + decrement, "counts": counters}


class TopShare(FrequentItems):
    """Percentage share of the most frequent value, underestimated by less than ``100 / capacity`` percentage points."""

    columns = "value double"

    def finish(self, summary: Summary) -> list[dict]:
        return [
            {
                "value": max(summary["counts"].values(), default=0)
                / summary["total"]
                * 100
            }
        ]


# Default custom aggregations available to KPI definitions alongside the built-in ones. Callers can override them.
EXTRA_AGGREGATIONS = {"top_share": TopShare()}
