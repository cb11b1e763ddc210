import os
from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from claimgate.llm import linking, shuffles, simhash
from claimgate.llm.tokens import DEFAULT_VOCABULARY, Vocabulary
from tests.running import tiny_limits


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_scale(request, monkeypatch):
    """Run a test with default limits, then with limits low enough to exercise the hot-key and large-table paths."""
    if request.param == "usual limits":
        yield
        return
    monkeypatch.setattr(shuffles, "PART_ROWS", 4)
    monkeypatch.setattr(linking, "TILE_WORDS", 2_000)
    monkeypatch.setattr(simhash, "TILE_SIZE", 8)
    with tiny_limits():
        yield


@pytest.fixture(scope="session")
def vocabulary(spark) -> Vocabulary:
    return Vocabulary(spark)


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that calls the tokenizer directly and appends the EOS token ID."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
