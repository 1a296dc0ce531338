import pytest

from mealmill.llm.queries import standard_vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return standard_vocabulary()
