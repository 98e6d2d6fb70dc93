import pytest

from tillhouse.llm.piece_model import PieceModel


@pytest.fixture(scope="session")
def model():
    return PieceModel.load()
