import pytest

from tests.llm.odd_corpus import write_corpus
from tests.support import get_data_dir


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("odd_corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), empty=True)


@pytest.fixture(params=["sample", "odd_corpus", "empty_corpus"])
def corpus_dir(request) -> str:
    return (
        get_data_dir("sf0.001")
        if request.param == "sample"
        else request.getfixturevalue(request.param)
    )
