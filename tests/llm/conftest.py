import pytest

from barcast.llm.byte_pairs import Vocabulary, resolve_tokenizer_path
from barcast.llm.queries import ENCODING_RANKS_FILE, PACKING_TOKENIZER_FILE


@pytest.fixture(scope="session")
def ranked_vocabulary() -> Vocabulary:
    return Vocabulary.from_ranks(resolve_tokenizer_path(ENCODING_RANKS_FILE))


@pytest.fixture(scope="session")
def packing_vocabulary() -> Vocabulary:
    return Vocabulary.from_tokenizer_json(
        resolve_tokenizer_path(PACKING_TOKENIZER_FILE)
    )
