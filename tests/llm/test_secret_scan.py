import hashlib
import re
from dataclasses import replace

import pyarrow as pa
import pyarrow.parquet as pq

from tallynet.llm.jobs import LEDGER_SETTING, secret_report
from tallynet.llm.secret_scan import read_ledger, scan_secrets
from tallynet.workspace import BROADCAST_THRESHOLD_SETTING
from tests.events import EventLogReader
from tests.llm.samples import with_edge_cases, create_documents_df, generate_text
from tests.support import assert_rows_equal, settings

# All credentials in this file are synthetic test data.
TRICKY_TEXTS = [
    '😀 é PassWord\' :  "abcdef" api_key=short apikey=token=abcdefgh',
    "token=token: abcdefgh toKen=abcdefgh ſecret=abcdefgh",
    f"secret = {'0a' * 12} {'0a' * 11}f token=AKIA{'Z' * 16} AKIA{'Z' * 15} AKIAAKIA{'1' * 24}",
]
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def find_base_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def count_scanned_pairs(spark, ledger_path):
    return sum(len(row.versions) for row in read_ledger(spark, ledger_path).collect())


def test_report_matches_reference_regexes(spark, corpus_texts, tmp_path):
    rows = [*corpus_texts, *enumerate(TRICKY_TEXTS, 2 * 10**6)]
    pq.write_table(
        pa.table(dict(zip(("doc_id", "text"), zip(*rows)))),
        tmp_path / "documents.parquet",
    )
    expected = []
    for doc_id, spans in ((doc_id, find_base_spans(text)) for doc_id, text in rows):
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = (sum(span[0] == kind for span in spans) for kind in PATTERNS)
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    assert_rows_equal(secret_report(spark, str(tmp_path)), expected)


def test_assignment_span_starts_at_keyword(spark):
    findings_df = scan_secrets(
        create_documents_df(spark, [(1, f"😀 Token = '{'0a' * 12}' password=short")])
    )
    assert_rows_equal(
        findings_df.select("findings"), [([("assign", 2, 35), ("hex", 11, 35)],)]
    )


def test_incremental_report_reuses_ledger_without_shuffling_text(spark, tmp_path, out):
    def run_and_check_report(n_docs):
        texts = [f"{generate_text(i, 1000)} token=abcdef{i}" for i in range(n_docs)]
        pq.write_table(
            pa.table({"doc_id": range(n_docs), "text": texts}),
            tmp_path / "documents.parquet",
        )
        assert [
            row.n_assign for row in secret_report(spark, str(tmp_path)).collect()
        ] == [1] * n_docs
        return sum(map(len, texts))

    with settings(spark, {LEDGER_SETTING: out, BROADCAST_THRESHOLD_SETTING: "200"}):
        run_and_check_report(1000)
        events = EventLogReader(spark)
        text_bytes = run_and_check_report(1010)
    assert events.total("shuffle.write.bytesWritten") < text_bytes / 20
    assert read_ledger(spark, out).count() == 1010


def test_detects_known_secret_formats_among_edge_cases(spark):
    text = f"ghp_{'aB3dE5gH7jK9' * 3} ghp_{'x' * 36} db://me:pass1@host -----BEGIN RSA PRIVATE KEY-----"
    rows = with_edge_cases([(1, text)])
    expected = [
        (doc_id, ["github", "url_password", "private_key"] if doc_text == text else [])
        for doc_id, doc_text in rows
    ]
    assert_rows_equal(
        scan_secrets(create_documents_df(spark, rows)).select(
            "doc_id", "findings.kind"
        ),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert not scan_secrets(create_documents_df(spark, [])).collect()
