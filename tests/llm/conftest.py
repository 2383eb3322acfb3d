import pytest
from tokenizers import Tokenizer

from quayside.llm.queries import RANK_FILE, TOKENIZER_FILE, tokenizer_path


@pytest.fixture(scope="session")
def rank_file():
    return tokenizer_path(RANK_FILE)


@pytest.fixture(scope="session")
def tokenizer_file():
    return tokenizer_path(TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids(tokenizer_file):
    """Reference encoder that returns the `tokenizers` library's token IDs for an unchunked text."""
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
