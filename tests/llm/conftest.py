import pytest

from cloud_estate.llm.tokens import TextEncoder


@pytest.fixture(scope="session")
def encoder(spark) -> TextEncoder:
    return TextEncoder.load(spark)
