import pytest

from tallymill.llm.tables import load_sentencepiece_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return load_sentencepiece_vocabulary()
