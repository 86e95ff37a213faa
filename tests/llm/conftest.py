import pytest

from cartcast.llm.vocabularies import BytePairs, SentencePieces


@pytest.fixture(scope="session")
def byte_pairs() -> BytePairs:
    return BytePairs.load()


@pytest.fixture(scope="session")
def sentence_pieces() -> SentencePieces:
    return SentencePieces.load()
