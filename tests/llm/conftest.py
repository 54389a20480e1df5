import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from millrace.llm.bpe import DEFAULT_FILE, BytePairCode


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip(f"Set TOKENIZER_DIR to the folder that holds {DEFAULT_FILE}")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def code(tokenizer_dir):
    return BytePairCode.load(str(tokenizer_dir / DEFAULT_FILE))


@pytest.fixture(scope="session")
def tokenizer(tokenizer_dir):
    return Tokenizer.from_file(str(tokenizer_dir / DEFAULT_FILE))
