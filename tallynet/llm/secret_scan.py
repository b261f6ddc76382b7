"""Incrementally scan every document version for secrets, skipping content that a rule has already scanned.

Each text is a content-addressed blob, identified by its SHA-256. The ledger is an append-only Parquet directory whose
rows record a ``blob``, the rule ``versions`` it was scanned with and the ``findings``. It stores offsets, never
secrets. Each row is self-contained, so the ledger stays valid after an interrupted or repeated run.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_set,
    flatten,
    inline,
    lit,
    lower,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    xxhash64,
)

from tallynet.llm.blocks import map_blocks, get_texts
from tallynet.llm.corpus import bloom_prefilter
from tallynet.llm.secret_rules import DEFAULT_RULES, Rule
from tallynet.sources.filesystem import Storage
from tallynet.workspace import checkpoint, materialize_with_metrics, resolve_output_dir

_FINDINGS_SCHEMA = "findings ARRAY<STRUCT<start: INT, version: LONG, end: INT>>"
_BLOCK_BYTES = 8 << 20
LEDGER_SCHEMA = f"blob BINARY, versions ARRAY<LONG>, {_FINDINGS_SCHEMA}"


def scan_secrets(
    docs: DataFrame,
    ledger_dir: str | None = None,
    rules: Sequence[Rule] = DEFAULT_RULES,
    path_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Update the ledger and return the ``path_columns``, ``blob`` (hex) and ``findings`` of each input row.

    If ``docs`` contains version history, set ``path_columns`` to the columns that identify a version, such as path and
    commit. Findings are ``(kind, start, end)`` with code point offsets, sorted by start and then by position in
    ``rules``. Findings from other rule versions stay in the ledger but are not returned. If ``ledger_dir`` is omitted,
    a new ledger is created in shared storage.

    Null text is treated as the empty blob, and texts are never truncated. Null paths and duplicate rows are preserved.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    if not rules:
        raise ValueError("a scan needs at least one rule")
    spark, rules = docs.sparkSession, list(dict.fromkeys(rules))
    ledger_dir = resolve_output_dir(spark, ledger_dir, "secret-ledger")
    blob_hash = unhex(sha2(coalesce("text", lit("")), 256)).alias("blob")
    contents = docs.select(struct(*path_columns).alias("path"), blob_hash, "text")
    paths = checkpoint(contents.drop("text"))
    _scan_new_blobs(contents, paths, ledger_dir, rules)

    versions = lit([rule.version for rule in rules])
    kinds = lit([rule.kind for rule in rules])
    active_findings = (
        read_ledger(spark, ledger_dir)
        .select("blob", inline("findings"))
        .withColumn("rule", array_position(versions, col("version")).cast("int") - 1)
        .where("rule >= 0")
    )
    sorted_findings = sort_array(collect_set(struct("start", "rule", "end")))
    findings_with_kind = transform(
        sorted_findings,
        lambda x: struct(
            kinds[x["rule"]].alias("kind"),
            x["start"].alias("start"),
            x["end"].alias("end"),
        ),
    )
    findings = materialize_with_metrics(
        active_findings.groupBy("blob").agg(findings_with_kind.alias("findings"))
    )
    return paths.join(findings.hinted, "blob", "left").select(
        "path.*",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """Read the ledger, returning an empty DataFrame if it does not exist yet."""
    paths = [ledger_dir] if Storage(spark).exists(ledger_dir) else []
    return spark.read.schema(LEDGER_SCHEMA).parquet(*paths)


def _scan_new_blobs(
    contents: DataFrame, paths: DataFrame, ledger_dir: str, rules: Sequence[Rule]
) -> None:
    """Scan the (blob, rule version) pairs missing from the ledger and append the results.

    Texts are scanned map-side; only hashes and findings are shuffled. One representative ``copy`` is chosen for each
    unscanned blob and selected with a Bloom filter. The few false positives never reach the ledger. Blobs missing the
    same rule versions are scanned in the same pass.
    """
    ledger = read_ledger(contents.sparkSession, ledger_dir)
    copy_hash = xxhash64("path", "blob").alias("copy")
    all_blobs = paths.select("blob", copy_hash).unionByName(
        ledger.select("blob", "versions"), allowMissingColumns=True
    )
    missing_versions = array_except(
        lit([rule.version for rule in rules]), flatten(collect_set("versions"))
    )
    scan_status = all_blobs.groupBy("blob").agg(
        F.min("copy").alias("copy"), missing_versions.alias("versions")
    )
    unscanned = materialize_with_metrics(
        scan_status.where("copy IS NOT NULL AND size(versions) > 0")
    )
    # Emit the hashes from a generator so they are computed once, however many times the filter references them.
    texts = contents.select(inline(array(struct("blob", copy_hash))), "text")
    for versions, blob_count in unscanned.frame.groupBy("versions").count().collect():
        pending = replace(
            unscanned.where(col("versions") == lit(versions)), rows=blob_count
        )
        scan_fn = partial(
            _scan_block, [rule for rule in rules if rule.version in versions]
        )
        scanned = map_blocks(
            bloom_prefilter(texts, pending, "copy"),
            scan_fn,
            _FINDINGS_SCHEMA,
            ["blob"],
            _BLOCK_BYTES,
        )
        entries = scanned.dropDuplicates(["blob"]).join(pending.hinted, "blob")
        entries.select(ledger.columns).write.mode("append").parquet(ledger_dir)


def find_secrets(
    rules: Sequence[Rule], texts: pa.Array
) -> Iterator[tuple[int, re.Match, Rule]]:
    """Yield the row index, match and rule for each secret found."""
    for rule in rules:
        # Prefilter with RE2, which skips clean texts much faster than Python's re but returns no match offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            yield from (
                (row, match, rule) for match in rule.matches(texts[row].as_py())
            )


def _scan_block(rules: Sequence[Rule], block: pa.RecordBatch) -> dict:
    findings = [[] for _ in range(block.num_rows)]
    versions = {rule: rule.version for rule in rules}
    for row, match, rule in find_secrets(rules, get_texts(block)):
        start, end = rule.reported_span(match)
        findings[row].append((start, versions[rule], end))
    return {"findings": findings}
