"""Shared tokenizer fixture for the corpus tests."""

import os
from pathlib import Path

import pytest

from rollmark.llm.queries import TOKENIZER_FOLDER_VARIABLE, TOKENIZER_NAME


@pytest.fixture(scope="session")
def tokenizer_file():
    return str(Path(os.environ[TOKENIZER_FOLDER_VARIABLE], TOKENIZER_NAME))
