"""Reference tokenizer fixture for computing expected token ids."""

import pytest
from tokenizers import Tokenizer

from pairmill.llm.tokens import tokenizer_file


@pytest.fixture(scope="session")
def ids_of():
    tokenizer = Tokenizer.from_file(tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
