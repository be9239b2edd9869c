from __future__ import annotations

import pytest

from signalbox.llm import near_duplicates, words
from signalbox.llm.quality import score_quality
from signalbox.llm.queries import document_site
from tests.llm.support import documents, labels, make_numbered_words
from tests.support import assert_same_rows

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
NB_TEXTS, NB_WORDS = 200, 4000


@pytest.fixture
def near_copies(spark):
    """Return about 6 MB of synthetic near-duplicate documents in a single partition."""
    rows = [
        (doc_id, make_numbered_words(doc_id, doc_id + NB_WORDS, "word"))
        for doc_id in range(NB_TEXTS)
    ]
    return documents(spark, rows).coalesce(1)


@pytest.fixture
def largest_batch(monkeypatch, tmp_path):
    """Return a function that reports the size in bytes of the largest text batch any task has received."""
    utf8, rows_in = words.utf8, words.rows_in

    def record_batch_size(batch):
        (tmp_path / str(batch.get_total_buffer_size())).touch()
        return batch

    monkeypatch.setattr(words, "utf8", lambda texts: utf8(record_batch_size(texts)))
    monkeypatch.setattr(
        near_duplicates,
        "rows_in",
        lambda batches: rows_in(map(record_batch_size, batches)),
    )
    return lambda: max(int(marker_file.name) for marker_file in tmp_path.iterdir())


def test_find_near_duplicates_uses_small_batches(near_copies, largest_batch):
    expected = [(doc_id, NB_WORDS - 4, 0, doc_id == 0) for doc_id in range(NB_TEXTS)]
    assert_same_rows(near_duplicates.find_near_duplicates(near_copies), expected)
    assert largest_batch() < 2 * words.SLICE_BYTES


def test_score_quality_uses_small_batches(spark, near_copies, largest_batch):
    scored_df = score_quality(
        near_copies, labels(spark, "quality", []), *document_site()
    )
    assert_same_rows(
        scored_df.select("doc_id", "kept"),
        [(doc_id, True) for doc_id in range(NB_TEXTS)],
    )
    assert largest_batch() < 2 * words.SLICE_BYTES


def test_small_batches_restores_limit_on_exception(spark):
    original_limit = spark.conf.get(BATCH_BYTES)
    with pytest.raises(LookupError), words.small_batches(spark):
        assert spark.conf.get(BATCH_BYTES) != original_limit
        raise LookupError
    assert spark.conf.get(BATCH_BYTES) == original_limit


def test_small_batches_preserves_custom_session_limit(spark):
    session = spark.newSession()
    session.conf.set(BATCH_BYTES, "64k")
    with words.small_batches(session):
        assert session.conf.get(BATCH_BYTES) == "64k"
    assert session.conf.get(BATCH_BYTES) == "64k"
