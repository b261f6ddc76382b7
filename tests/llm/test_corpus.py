import pytest

from tallynet.llm.corpus import (
    ROW_KEY,
    bloom_anti_join,
    bloom_prefilter,
    bloom_join_distinct_texts,
    with_row_key,
)
from tallynet.workspace import BROADCAST_THRESHOLD_SETTING, materialize_with_metrics
from tests.events import EventLogReader
from tests.support import assert_rows_equal, settings


@pytest.fixture(scope="module")
def texts(spark):
    """Return 10,000 documents, each appearing twice, including null IDs and null texts."""
    return with_row_key(
        spark.range(20_000).selectExpr(
            "nullif(id DIV 2, 0) doc_id", "string(nullif(doc_id, 1)) text"
        )
    )


@pytest.fixture(scope="module")
def wanted(texts):
    return materialize_with_metrics(
        texts.where("coalesce(doc_id, 0) < 1000").select(ROW_KEY).distinct()
    )


@pytest.mark.parametrize("threshold", ["-1", "16", "8k", "10m"])
def test_bloom_join_deduplicates_matches_at_any_broadcast_threshold(
    spark, texts, wanted, threshold
):
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: threshold}):
        matched_df = bloom_join_distinct_texts(texts, wanted, ROW_KEY).select(
            "doc_id", "text"
        )
        assert_rows_equal(
            matched_df,
            [(None, None), (1, None), *((i, str(i)) for i in range(2, 1000))],
        )


def test_bloom_prefilter_has_few_false_positives_for_large_key_set(
    spark, texts, wanted
):
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "8k"}):
        assert not wanted.fits_broadcast
        assert 2000 <= bloom_prefilter(texts, wanted, ROW_KEY).count() < 2400


@pytest.mark.parametrize("threshold", ["-1", "16", "8k", "10m"])
def test_bloom_anti_join_preserves_unmatched_duplicates_at_any_broadcast_threshold(
    spark, texts, wanted, threshold
):
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: threshold}):
        unmatched_df = bloom_anti_join(texts, wanted, ROW_KEY)
        assert unmatched_df.columns == texts.columns
        assert_rows_equal(
            unmatched_df.select("doc_id", "text"),
            2 * [(i, str(i)) for i in range(1000, 10_000)],
        )


def test_bloom_anti_join_avoids_shuffling_most_unmatched_rows(spark, texts, wanted):
    with settings(spark, {BROADCAST_THRESHOLD_SETTING: "8k"}):
        events = EventLogReader(spark)
        assert len(bloom_anti_join(texts, wanted, ROW_KEY).collect()) == 18_000
    assert events.total("shuffle.write.recordsWritten") < 5000
