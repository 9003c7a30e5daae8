from __future__ import annotations

from collections.abc import Callable
from functools import cache

import pytest
from tokenizers import Tokenizer

from tidemark.llm.tokenizing import resolve_tokenizer_path


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str, str | None], list[int]]:
    """Return a reference encoder that maps a vocabulary name and a full text to token IDs using ``tokenizers``."""

    @cache
    def load_tokenizer(name: str) -> Tokenizer:
        tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
        tokenizer.encode_special_tokens = True
        return tokenizer

    return (
        lambda name, text: load_tokenizer(name)
        .encode(text or "", add_special_tokens=False)
        .ids
    )
