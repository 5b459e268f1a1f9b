"""Exactly-once ingestion of a feed with at-least-once delivery."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.model.silver import clean
from tillhouse.sources.layers import Append, TableWrite, Layer, get_month_partitions
from tillhouse.sources.scratch import materialize

RECEIPT_COLUMNS = ("line_id", "received_at")


@dataclass(frozen=True)
class Ledger:
    """Tracks the ids of the feed lines already ingested into a target table.

    The ledger is committed atomically with that table, so a line is in both or in neither. A redelivered line keeps
    its original `received_at`, so only the ledger's month partitions covered by the feed are read.
    """

    name: str
    whole_lines: bool = False

    def new_lines(
        self, layer: Layer, feed: DataFrame, without: Sequence[str] = ()
    ) -> DataFrame:
        """Return the cleaned, deduplicated feed lines not yet in the ledger, with `line_id` and `received_at`.

        Columns listed in `without` are dropped before the shuffle.
        """
        lines = clean(feed, carry=RECEIPT_COLUMNS).drop(*without).distinct()
        if layer.write_count(self.name):
            lines = lines.join(
                layer.read(self.name, get_month_partitions(feed, "received_at")),
                "line_id",
                "left_anti",
            )
        return materialize(lines)

    def entry(self, lines: DataFrame) -> dict[str, TableWrite]:
        """Return the write that records `lines` as ingested."""
        return {
            self.name: Append(
                lines if self.whole_lines else lines.select(*RECEIPT_COLUMNS),
                by_month_of="received_at",
            )
        }
