"""Portfolio metrics that are updated incrementally per batch, with every version retained."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import struct

from bookgauge.operators.tables import append
from bookgauge.operators.totals import totals
from bookgauge.sources.batches import VersionedTable
from bookgauge.sources.warehouse import Warehouse


class RunningTotals:
    """Versioned `metrics`, grouped by the `by` columns and initialized from `initial_df`.

    Each version also stores the exact totals that its metrics are derived from. The next version
    adds one batch's deltas to those totals, so the full portfolio is aggregated only once.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        initial_df: DataFrame,
        by: Sequence[str],
        metrics: Sequence[Column],
    ) -> None:
        self._by, self._figures = by, metrics
        self._opening = totals(initial_df, by)
        self.editions = VersionedTable(
            warehouse, name, self._edition(self._opening).schema
        )

    def advance(self, batch_id: int, get_deltas: Callable[[], DataFrame]) -> None:
        """Publish the next version, unless one already exists for this batch.

        `get_deltas` returns the batch's signed delta rows, or their totals.
        """

        def build_next_version() -> DataFrame:
            previous_totals = self._opening
            if self.editions.finished:
                previous_totals = self.editions.latest().select(*self._by, "totals.*")
            return self._edition(
                append(previous_totals, totals(get_deltas(), self._by))
            )

        self.editions.write_once(batch_id, build_next_version)

    def current(self) -> DataFrame:
        """Return the latest version's metrics, or the initial metrics if none is published yet."""
        latest = (
            self.editions.latest()
            if self.editions.finished
            else self._edition(self._opening)
        )
        return latest.drop("totals")

    def _edition(self, partial_totals: DataFrame) -> DataFrame:
        group_totals = totals(partial_totals, self._by).where("row_count > 0")
        totals_struct = struct(*group_totals.drop(*self._by).columns).alias("totals")
        return group_totals.select(*self._by, *self._figures, totals_struct)
