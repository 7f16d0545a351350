"""Look up a batch's keys in a much larger table while minimizing scans and shuffles."""

from __future__ import annotations

import heapq
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import pairwise
from operator import or_
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    conv,
    count,
    octet_length,
    regexp_extract,
    rpad,
    shiftright,
    substring,
)

from tillbook.sinks.buckets import BucketLayout

MAX_RANGES = 64
# Below this size, scanning the data is faster than finding the gaps between the keys.
MIN_SKIPPING_BYTES = 16 * 2**20

_BIN_HEX_DIGITS = 3
_MAX_LISTED_KEYS = 100
_MAX_BROADCAST_BYTES = 32 * 2**20
_BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@dataclass(frozen=True)
class LookupKeys:
    """The key values to look up for a batch, as a single-column DataFrame."""

    keys: DataFrame

    @cached_property
    def column(self) -> str:
        [name] = self.keys.columns
        return name

    @cached_property
    def extent(self) -> Row:
        size_bytes = F.sum(octet_length(col(self.column).cast("string")) + 16)
        return self.keys.agg(
            F.min(self.column), F.max(self.column), count(self.column), size_bytes
        ).first()

    @cached_property
    def ranges(self) -> list[tuple[object, object]]:
        """Up to ``MAX_RANGES`` inclusive ranges that cover all keys and exclude the widest gaps.

        Keys are grouped into a few thousand bins, and only each bin's min and max are collected. Uniformly
        distributed keys, such as hashes, produce a single range.
        """
        min_key, max_key, *_ = self.extent
        if min_key == max_key:
            return [(min_key, max_key)]
        bin_bounds = (
            self.keys.dropna()
            .groupBy(self._bin())
            .agg(F.min(self.column), F.max(self.column))
        )
        bins, bin_mins, bin_maxes = zip(*sorted(bin_bounds.collect()), strict=True)
        gaps = {
            index: next_bin - prev_bin - 1
            for index, (prev_bin, next_bin) in enumerate(pairwise(bins), 1)
        }
        splits = sorted(
            heapq.nlargest(MAX_RANGES - 1, filter(gaps.get, gaps), key=gaps.get)
        )
        if 2 * sum(map(gaps.get, splits)) < bins[-1] - bins[0]:
            return [(min_key, max_key)]
        return [
            (min(bin_mins[start:end]), max(bin_maxes[start:end]))
            for start, end in pairwise([0, *splits, len(bins)])
        ]

    def among(
        self, df: DataFrame, buckets: BucketLayout | None = None, file_bytes: int = 0
    ) -> DataFrame:
        """Filter ``df`` to the rows that match a lookup key.

        The key range is pushed down to the file scan, which skips most of the table when keys increase over time.
        Large scans, as measured by ``file_bytes``, use multiple ``ranges``, so that a late-arriving version of an old
        record requires reading only its own Parquet page rather than all subsequent ones.

        If the keys are small enough to broadcast, the table is not shuffled. A table bucketed by the key column is
        never shuffled: the keys are aligned to its ``buckets``, and small key sets also get bucket pruning.
        """
        key, (min_key, max_key, key_count, size_bytes) = col(self.column), self.extent
        is_bucket_key = buckets is not None and buckets.column == self.column
        if is_bucket_key and key_count <= _MAX_LISTED_KEYS:
            return df.filter(key.isin(self._listed))
        keys = self.keys.dropna()
        broadcast_disabled = df.sparkSession.conf.get(_BROADCAST_SETTING) == "-1"
        if (size_bytes or 0) <= _MAX_BROADCAST_BYTES and not broadcast_disabled:
            keys = broadcast(keys)
        else:
            keys = (
                buckets.aligned(keys.distinct()) if is_bucket_key else keys.distinct()
            )
        ranges = (
            self.ranges if file_bytes > MIN_SKIPPING_BYTES else [(min_key, max_key)]
        )
        in_range_df = df.filter(
            reduce(or_, (key.between(*bounds) for bounds in ranges))
        )
        return in_range_df.join(keys, self.column, "left_semi").select(df.columns)

    @cached_property
    def _listed(self) -> list[object]:
        return [value for (value,) in self.keys.dropna().collect()]

    def _bin(self) -> Column:
        """Bin keys by their most significant varying digits. Strings are parsed as hex up to the first non-hex character."""
        key, (min_key, max_key, *_) = col(self.column), self.extent
        if isinstance(min_key, int):
            return shiftright(
                key.cast("bigint"),
                max((max_key - min_key).bit_length() - 4 * _BIN_HEX_DIGITS, 0),
            )
        leading_chars = substring(
            key.cast("string"),
            len(commonprefix([str(min_key), str(max_key)])) + 1,
            _BIN_HEX_DIGITS,
        )
        return conv(
            rpad(
                regexp_extract(leading_chars, "^[0-9a-fA-F]*", 0), _BIN_HEX_DIGITS, "0"
            ),
            16,
            10,
        ).cast("int")
