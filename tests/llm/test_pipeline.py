import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallynet.llm.jobs import SURROGATE_KEY_SETTING
from tests.llm.samples import (
    with_edge_cases,
    create_documents_df,
    replace_random_words,
    generate_text,
)
from tests.support import assert_rows_equal, settings


@pytest.fixture(autouse=True)
def surrogate_key(spark):
    with settings(spark, {SURROGATE_KEY_SETTING: "made up for the test"}):
        yield


def write_corpus(spark, data_dir, rows, labels, benchmark_texts):
    rows_with_lengths = [(doc_id, text, len(text or "")) for doc_id, text in rows]
    docs_df = create_documents_df(
        spark, rows_with_lengths, "doc_id LONG, text STRING, n_chars LONG"
    )
    docs_df.write.parquet(f"{data_dir}/documents.parquet")
    for name, schema, values in (
        ("labels", pa.schema({"doc_id": pa.int64(), "toxic": pa.int32()}), labels),
        (
            "benchmark",
            pa.schema({"item_id": pa.int64(), "text": pa.string()}),
            benchmark_texts,
        ),
    ):
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in enumerate(values)], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path, out):
    # The insults, person name and password are synthetic test data.
    texts = [
        generate_text(i, 100) + (" you stupid idiot" if i % 4 == 1 else "")
        for i in range(80)
    ]
    benchmark_text = generate_text("item", 12)
    texts += [
        f"{generate_text(80, 90)} you moron idiot",
        replace_random_words(texts[2], 0, 1),
        f"{generate_text(82, 50)} {benchmark_text}",
    ]
    texts += ["Ask Mrs. Li now", f"password=hunter2secret token={'0a' * 12}Z end"]
    rows = with_edge_cases(list(enumerate(texts)))
    write_corpus(
        spark, tmp_path, rows, [int(i % 4 == 1) for i in range(80)], [benchmark_text]
    )

    packed_df = corpus_pipeline.run(spark, str(tmp_path), out)
    stage_dfs = [
        spark.read.parquet(f"{out}/{name}") for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        stage_df.dtypes == spark.read.parquet(f"{tmp_path}/documents.parquet").dtypes
        for stage_df in stage_dfs
    )
    non_toxic = [row for row in rows if "idiot" not in (row[1] or "")]
    deduplicated = [row for row in dict.fromkeys(non_toxic) if row[0] != 81]
    decontaminated = [row for row in deduplicated if row[0] != 82]
    for stage_df, expected in zip(stage_dfs, (non_toxic, deduplicated, decontaminated)):
        assert_rows_equal(stage_df.select("doc_id", "text"), expected)
    pseudonymized, redacted = sorted(stage_dfs[3].exceptAll(stage_dfs[2]).collect())
    assert (
        pseudonymized.doc_id == 83
        and " Li " not in pseudonymized.text
        and pseudonymized.n_chars == len(pseudonymized.text)
    )
    assert (redacted.text, redacted.n_chars) == (
        "password=[REDACTED] token=[REDACTED] end",
        40,
    )
    assert_rows_equal(
        packed_df.where("piece = 0").select("doc_id"),
        [row[:1] for row in decontaminated],
    )


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [], [])
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
