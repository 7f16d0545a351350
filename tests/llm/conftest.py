from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from tillbook.llm.corpus import BYTE_BPE, SENTENCEPIECE_MODEL, get_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return get_tokenizer_path(BYTE_BPE)


@pytest.fixture(scope="session")
def tokenizer(tokenizer_file: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file)


@pytest.fixture(scope="session")
def model_file() -> str:
    return get_tokenizer_path(SENTENCEPIECE_MODEL)
