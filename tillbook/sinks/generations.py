"""Versioned table rewrites. Readers switch to a new generation once it is complete, and nothing is deleted."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from tillbook.files import exists, list_dir

GENERATION_PREFIX = "generation-"


@dataclass(frozen=True)
class TableGenerations:
    """The table at ``path`` and its numbered generations, each complete once ``written_last`` contains ``_SUCCESS``."""

    spark: SparkSession
    path: str
    written_last: str

    def in_force(self) -> str:
        return next(filter(self.is_complete, reversed(self._begun())), self.path)

    def is_complete(self, generation_path: str) -> bool:
        return exists(self.spark, f"{generation_path}/{self.written_last}/_SUCCESS")

    def unused(self) -> str:
        """Return the path for the next generation. Paths of incomplete generations are never reused."""
        next_number = (
            max((int(path.rpartition("-")[2]) for path in self._begun()), default=0) + 1
        )
        return f"{self.path}/{GENERATION_PREFIX}{next_number:06}"

    def _begun(self) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in list_dir(self.spark, self.path)
            if name.startswith(GENERATION_PREFIX)
        ]
