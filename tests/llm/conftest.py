import pytest

from flybyte.llm.queries import BYTE_BPE_FILE, PIECE_MODEL_FILE, tokenizer_path


@pytest.fixture(scope="session")
def byte_bpe_path() -> str:
    return tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="session")
def piece_model_path() -> str:
    return tokenizer_path(PIECE_MODEL_FILE)
