import pytest

from cardpulse.llm.vocabulary import read_ranks


@pytest.fixture(scope="session")
def ranks() -> dict[bytes, int]:
    return read_ranks()
