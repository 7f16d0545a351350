"""Vectorized CRC-32C checksums for batches of messages.

The CRC register is linear in the message and unaffected by leading zeros. Messages are therefore left-padded to
whole blocks, and each block's register is the XOR of one table lookup per byte. A message's block registers
form a shorter message, which is reduced recursively until a single register remains.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache, reduce
from itertools import pairwise

import numpy as np

from tillbook.llm.ragged import lengths_to_offsets

# The Castagnoli polynomial in reflected form, and the prefix that takes a zero register to the all-ones initial value.
_POLYNOMIAL = 0x82F63B78
_PREAMBLE = bytes.fromhex("54641f64")

_BLOCK_BYTES, _REGISTER_BYTES = 64, 4
_BYTE_SHIFTS = np.arange(0, 32, 8, dtype="<u4")
_IDENTITY_TABLES = np.arange(256, dtype="<u4") << _BYTE_SHIFTS[:, None]


def crc32c(messages: Sequence[bytes]) -> np.ndarray:
    """Return each message's checksum as an unsigned 32-bit integer, or 0 for an empty message."""
    return ~_compute_registers([_PREAMBLE + message for message in messages], span=1)


def _compute_registers(messages: list[bytes], span: int) -> np.ndarray:
    """Reduce each message to one register. Input is raw bytes (``span`` 1) or registers covering ``span`` bytes each."""
    n_blocks = [-(-len(message) // _BLOCK_BYTES) for message in messages]
    padded = b"".join(
        message.rjust(n * _BLOCK_BYTES, b"\0")
        for message, n in zip(messages, n_blocks, strict=True)
    )
    registers = _xor_table_lookups(
        _block_tables(span), np.frombuffer(padded, np.uint8).reshape(-1, _BLOCK_BYTES).T
    )
    if len(registers) == len(messages):
        return registers
    reduced = [
        registers[start:end].tobytes()
        for start, end in pairwise(lengths_to_offsets(n_blocks).tolist())
    ]
    return _compute_registers(
        reduced, _BLOCK_BYTES if span == 1 else span * _BLOCK_BYTES // _REGISTER_BYTES
    )


def _xor_table_lookups(tables: np.ndarray, columns: Iterable[np.ndarray]) -> np.ndarray:
    return reduce(np.bitwise_xor, map(np.take, tables, columns))


@cache
def _block_tables(span: int) -> np.ndarray:
    """Build lookup tables that map each byte position and value to its contribution to the block's final register."""
    tables = [
        _advance_by_zeros(_IDENTITY_TABLES[:1], 1) if span == 1 else _IDENTITY_TABLES
    ]
    for _ in range(_BLOCK_BYTES // len(tables[0]) - 1):
        tables.append(_advance_by_zeros(tables[-1], span))
    return np.vstack(tables[::-1])


def _advance_by_zeros(registers: np.ndarray, n_bytes: int) -> np.ndarray:
    """Advance the registers by ``n_bytes`` zero bytes. ``n_bytes`` must be a power of two."""
    return _xor_table_lookups(
        _zero_tables(n_bytes), (registers >> shift & 0xFF for shift in _BYTE_SHIFTS)
    )


@cache
def _zero_tables(n_bytes: int) -> np.ndarray:
    if n_bytes > 1:
        return _advance_by_zeros(_zero_tables(n_bytes // 2), n_bytes // 2)
    registers = _IDENTITY_TABLES
    for _ in range(8):
        registers = registers >> 1 ^ (registers & 1) * _POLYNOMIAL
    return registers
