"""A bucketed index for table keys that do not increase over time and so cannot be pruned by range."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillbook.sinks.buckets import BucketLayout
from tillbook.sinks.folders import ParquetDataset
from tillbook.sinks.generations import TableGenerations
from tillbook.sinks.intake import new_rows
from tillbook.sinks.wanted import LookupKeys

_INDEXED = "entered"


@dataclass(frozen=True)
class KeyIndex:
    """An index of ``columns`` for every row of ``source``. Uses the ``first_buckets`` layout until compacted."""

    source: ParquetDataset
    columns: tuple[str, ...]
    first_buckets: BucketLayout

    @property
    def buckets(self) -> BucketLayout:
        return self.first_buckets.of_generation(self._generations.in_force())

    def read(self, keys: LookupKeys | None = None) -> DataFrame:
        """Update the index and return its entries, optionally filtered to ``keys``."""
        self.update()
        return self._files(self.buckets, keys).read()

    def update(self) -> None:
        """Index any source files not yet indexed, regardless of which job wrote them. Adds one file per bucket."""
        self._fill(self.buckets)

    def compact(self) -> None:
        """Rebuild the index with one sorted file per bucket, adding buckets if a new index would have more."""
        if self.source.exists():
            self._fill(
                self.first_buckets.succeeding(self.buckets, self._generations.unused())
            )

    @property
    def _generations(self) -> TableGenerations:
        return TableGenerations(
            self.source.spark, self.first_buckets.table_path, _INDEXED
        )

    def _files(
        self, layout: BucketLayout, keys: LookupKeys | None = None
    ) -> ParquetDataset:
        schema = StructType([self.source.schema[name] for name in self.columns])
        return ParquetDataset(
            self.source.spark,
            f"{layout.table_path}/keys",
            schema,
            buckets=layout,
            wanted=keys,
        )

    def _fill(self, layout: BucketLayout) -> None:
        dataset = self._files(layout)
        with new_rows(self.source, f"{layout.table_path}/{_INDEXED}") as new_df:
            if new_df is not None:
                dataset.append(dataset.arranged(new_df))
