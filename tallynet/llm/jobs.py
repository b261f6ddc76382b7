"""Corpus-level report jobs. Each job reads the ``documents`` table from ``data_dir`` and applies one operator."""

import os
import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
)

from tallynet.llm.collocations import mine_collocations
from tallynet.llm.corpus import in_fold, read_corpus_table
from tallynet.llm.decontamination import find_contamination
from tallynet.llm.expressions import covered_length
from tallynet.llm.language import identify_language, train_language_model
from tallynet.llm.licenses import scan_licenses
from tallynet.llm.near_duplicates import similarity_join
from tallynet.llm.packing import pack_documents
from tallynet.llm.periodic_runs import collapse_runs, strongest_run
from tallynet.llm.privacy import replace_personal_data
from tallynet.llm.quality import evaluate_quality
from tallynet.llm.repeats import remove_repeats
from tallynet.llm.secret_rules import BASE_RULES
from tallynet.llm.secret_scan import scan_secrets
from tallynet.llm.substrings import remove_repeated_bytes
from tallynet.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity_model

SURROGATE_KEY_SETTING = "spark.tallynet.surrogateSecret"
LEDGER_SETTING = "spark.tallynet.scanLedger"
TOKENIZER_FILE = "byte_bpe_50k.json"


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are ``held_out`` from training for evaluation."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", in_fold(2, 4).alias("held_out"), "text", "lang"
    )
    model = train_language_model(docs.where("NOT held_out"))
    return identify_language(docs.drop("lang"), model, keep=["doc_id", "held_out"])


def contamination_report(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Count each document's words covered by a 10-gram from the ``benchmark`` table, and hash the matched item IDs.

    ``n_near_items`` counts additional items that only match when a gap of up to two words is allowed.
    """
    matches_df = find_contamination(
        _read_documents(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
        index_dir,
    )
    exact_matches = F.filter("matches", lambda match: match["exact"])
    item_ids = array_distinct(exact_matches["item_id"])
    return matches_df.select(
        "doc_id",
        "n_words",
        covered_length(exact_matches).alias("n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(sort_array(item_ids.cast("array<string>")), ","), 256).alias(
            "items_sha256"
        ),
        (size(exact_matches) > 0).alias("contaminated"),
        size(array_except("matches.item_id", item_ids))
        .cast("long")
        .alias("n_near_items"),
    )


def tokenizer_path(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level vocabulary path in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document chunk a position in a training sequence of at most 2048 tokens."""
    return pack_documents(
        _read_documents(spark, data_dir), tokenizer_path(tokenizer_dir)
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document.

    A document is marked ``kept`` if it passes the fixed rules and is not an outlier for its language and source.
    """
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def get_surrogate_key(spark: SparkSession) -> bytes:
    """Return the secret from the session config. If it is unset, warn and fall back to a public test key."""
    secret = spark.conf.get(SURROGATE_KEY_SETTING, None)
    if not secret:
        warnings.warn(
            f"{SURROGATE_KEY_SETTING} is not set, so anyone can test guesses against the surrogates"
        )
    return (secret or "for trials only").encode()


def anonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each text with surrogates, and report the replacement count and PII types."""
    anonymized_df = replace_personal_data(
        _read_documents(spark, data_dir).select("doc_id", "text"),
        get_surrogate_key(spark),
    )
    pii_kinds = array_join(sort_array(array_distinct("surrogates.kind")), ",").alias(
        "kinds"
    )
    return anonymized_df.select(
        "doc_id", "text", size("surrogates").cast("long").alias("n_replaced"), pii_kinds
    )


def _hash_words() -> Column:
    """Return the SHA-256 of ``text`` after trimming it and collapsing whitespace to single spaces."""
    return sha2(
        trim(regexp_replace(coalesce("text", lit("")), r"\s\s+|[\x09-\x0D]", " ")), 256
    )


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate passages of at least 35 words, and hash the remaining words."""
    deduplicated_df = remove_repeats(_read_documents(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "n_words", "n_removed", _hash_words().alias("kept_sha256")
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's best-matching license and all licenses detected in it."""
    scanned_df = scan_licenses(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return scanned_df.select(
        "doc_id",
        "license",
        "dice",
        array_join("matches.license", ",").alias("licenses"),
    )


def secret_report(
    spark: SparkSession, data_dir: str, ledger_dir: str | None = None
) -> DataFrame:
    """List the spans of secrets in each document, with counts and a hash of the base-rule findings.

    The ledger in ``ledger_dir`` (default: ``spark.tallynet.scanLedger``) is used to skip previously scanned content.
    """

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_findings(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(
        _read_documents(spark, data_dir),
        ledger_dir or spark.conf.get(LEDGER_SETTING, None),
    ).select(
        "doc_id",
        *(
            size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_findings(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_findings(col("findings")).alias("spans"),
    )


def toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train on the ``labels`` table, excluding the 20% that :func:`toxicity_report` marks as held out."""
    return train_toxicity_model(
        docs, read_corpus_table(spark, data_dir, "labels").where(~in_fold(0, 5))
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and its predicted label at a threshold of 0.5."""
    docs = _read_documents(spark, data_dir).select(
        "doc_id", in_fold(0, 5).alias("held_out"), "text"
    )
    scored_df = score_toxicity(
        docs, toxicity_model(spark, docs, data_dir), keep=["doc_id", "held_out"]
    )
    return scored_df.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count at a Jaccard threshold of 0.8 on 5-word shingles."""
    return similarity_join(_read_documents(spark, data_dir))


def collocation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the top 2000 collocations per language among phrases of 2 to 5 words that occur at least 100 times."""
    return mine_collocations(_read_documents(spark, data_dir))


def repeated_bytes_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in duplicate substrings of at least 200 bytes, and hash the remaining bytes."""
    deduplicated_df = remove_repeated_bytes(_read_documents(spark, data_dir))
    n_spans = size("spans").cast("long")
    digest = sha2(coalesce("kept", lit(b"")), 256)
    return deduplicated_df.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans.alias("n_spans"),
        digest.alias("kept_sha256"),
    )


def summarize_runs(docs: DataFrame) -> DataFrame:
    """Return each document's periodic run count, its strongest run, and hashes of the runs and the collapsed text."""
    run_lines = transform(
        "runs",
        lambda run: format_string(
            "%s,%s,%s\n", run["start"], run["length"], run["period"]
        ),
    )
    runs_df = collapse_runs(docs.select("doc_id", "text")).withColumn(
        "strongest", strongest_run(col("runs"))
    )
    return runs_df.select(
        "doc_id",
        size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        expr("1000 * strongest.length DIV strongest.period AS exponent_milli"),
        sha2(array_join(run_lines, ""), 256).alias("runs_sha256"),
        _hash_words().alias("collapsed_sha256"),
    )
