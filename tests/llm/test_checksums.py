"""Test CRC32C checksums against published test vectors and a bitwise reference implementation."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import bitwise_crc32c
from tillbook.llm.checksums import crc32c


def test_crc32c_matches_check_value_and_rfc_3720_vectors():
    messages = [b"123456789", bytes(32), b"\xff" * 32, bytes(range(32))]
    assert crc32c(messages).tolist() == [0xE3069283, 0x8A9136AA, 0x62A8AB43, 0x46DD794E]


@settings(deadline=None, database=None)
@given(st.lists(st.binary(max_size=200), max_size=6))
def test_crc32c_matches_reference_for_short_messages(messages):
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_crc32c_matches_reference_at_pass_boundary_lengths():
    messages = [
        random.Random(n).randbytes(n)
        for n in (0, 60, 61, 1020, 1021, 16_380, 16_381, 262_141)
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))
