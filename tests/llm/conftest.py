from __future__ import annotations

import pytest

from tests.llm.support import documents
from tests.support import load_rows


@pytest.fixture(scope="session")
def sample_texts(sample) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in load_rows(sample, "documents")]


@pytest.fixture(scope="session")
def no_documents(spark):
    return documents(spark, [])
