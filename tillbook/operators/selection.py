"""Late materialization: select wide rows using a few columns, then read the full rows from their source files.

Only those columns and the row addresses are shuffled. The selection is applied to the scan as bitmaps, one bit per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    collect_set,
    conv,
    count,
    getbit,
    lit,
    shiftright,
    substring,
    xxhash64,
)

from tillbook.session import materialize

ROW_ADDRESS_COLUMNS = ("source_file", "source_row")

# Each Spark bitmap holds 2^15 bits, so this caps the broadcast bitmaps at 64 MB.
MAX_BROADCAST_BITMAPS = 16_384

_LOG_BITMAP_BITS = 15
_MAX_LISTED_FILES = 1_000


def with_row_address(df: DataFrame) -> DataFrame:
    """Add ``ROW_ADDRESS_COLUMNS`` to a Parquet scan: a hash of the file path and the row index within the file."""
    file_column, row_column = ROW_ADDRESS_COLUMNS
    return df.withColumns(
        {
            file_column: xxhash64("_metadata.file_path"),
            row_column: col("_metadata.row_index"),
        }
    )


@dataclass(frozen=True)
class RowSelection:
    """A set of row addresses stored as bitmaps. It is valid only until the source files are rewritten.

    ``in_files`` is a file-pruning predicate that keeps the files containing selected rows.
    """

    bitmaps: DataFrame
    in_files: Column

    @classmethod
    def of(cls, df: DataFrame) -> RowSelection:
        """Eagerly build a selection from the row addresses in ``df``."""
        file_hash, bucket, bit_position = _place()
        # Repartition before aggregating so that each task does not allocate a partial bitmap for every bucket.
        positions = df.select(
            file_hash.alias("_file"),
            bucket.alias("_stretch"),
            bit_position.alias("bit"),
        )
        grouped = positions.repartition("_file", "_stretch").groupBy(
            "_file", "_stretch"
        )
        bitmaps = materialize(grouped.agg(bitmap_construct_agg("bit").alias("_bitmap")))
        broadcast_enabled = (
            df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold") != "-1"
        )
        bitmap_count, file_hashes = bitmaps.agg(
            count("*"), F.slice(collect_set("_file"), 1, _MAX_LISTED_FILES + 1)
        ).first()
        return cls(
            (
                broadcast(bitmaps)
                if broadcast_enabled and bitmap_count <= MAX_BROADCAST_BITMAPS
                else bitmaps
            ),
            (
                file_hash.isin(file_hashes)
                if len(file_hashes) <= _MAX_LISTED_FILES
                else lit(True)
            ),
        )

    def among(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to the selected rows. Rows are shuffled only if the bitmaps cannot be broadcast.

        Files with no selected rows are pruned, unless the selection spans more than ``_MAX_LISTED_FILES`` files.
        """
        file_hash, bucket, bit_position = _place()
        byte = conv(
            F.hex(substring("_bitmap", shiftright(bit_position, 3) + 1, 1)), 16, 10
        ).cast("int")
        is_selected = (
            (file_hash == col("_file"))
            & (bucket == col("_stretch"))
            & (getbit(byte, bit_position % 8) == 1)
        )
        return df.filter(self.in_files).join(self.bitmaps, is_selected, "left_semi")


def _place() -> tuple[Column, Column, Column]:
    """Return a row's file hash, its bitmap bucket within the file and its bit position within the bucket."""
    file_hash, row_index = map(col, ROW_ADDRESS_COLUMNS)
    return (
        file_hash,
        shiftright(row_index, _LOG_BITMAP_BITS),
        (row_index % 2**_LOG_BITMAP_BITS).cast("int"),
    )
