import pytest

from millrace.llm.vocabulary import read_ranks


@pytest.fixture(scope="session")
def ranks():
    return read_ranks()
