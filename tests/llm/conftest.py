"""Corpus fixtures that every query is tested against."""

import pytest

from tests.llm import corpora


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory):
    return corpora.write_corpus(
        tmp_path_factory.mktemp("odd"),
        corpora.edge_case_rows(),
        corpora.benchmark_items(),
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return corpora.write_corpus(tmp_path_factory.mktemp("nothing"), [], [])


@pytest.fixture(
    params=[
        "odd_corpus",
        "empty_corpus",
        pytest.param("medium_dir", marks=pytest.mark.exhaustive),
    ]
)
def corpus(request):
    return request.getfixturevalue(request.param)
