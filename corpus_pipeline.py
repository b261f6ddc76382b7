"""Pipeline that transforms raw documents into packed training sequences.

Every stage takes ``(spark, docs, data_dir)``, where ``data_dir`` contains the ``labels`` and ``benchmark`` tables.
All stages except the last preserve the input columns, even if their names collide with output or temporary columns;
the last stage ignores extra columns. Null, empty and very long texts are kept unless a stage's filter rejects them.
The second stage deduplicates repeated rows, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, when

from tallynet.llm.corpus import keeps_all_columns, read_corpus_table
from tallynet.llm.decontamination import drop_contaminated
from tallynet.llm.jobs import get_surrogate_key, tokenizer_path, toxicity_model
from tallynet.llm.near_duplicates import drop_near_duplicates
from tallynet.llm.packing import pack_documents
from tallynet.llm.privacy import replace_personal_data
from tallynet.llm.secret_rules import DEFAULT_RULES
from tallynet.llm.toxicity import drop_toxic
from tallynet.workspace import resolve_output_dir


def filter_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop any document with a probability above 0.5."""
    return drop_toxic(docs, toxicity_model(spark, docs, data_dir))


def deduplicate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest-ID document in each cluster of exact or near duplicates. Blank texts are not clustered."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def anonymize(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data with surrogates, redact secrets, and update ``n_chars`` where the text changed."""
    return _redact_personal_data(docs, get_surrogate_key(spark))


@keeps_all_columns
def _redact_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    spans_col = "_tallynet_surrogates"
    redacted_df = replace_personal_data(docs, key, spans_col, redact=DEFAULT_RULES)
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        redacted_df = redacted_df.withColumn(
            "n_chars", when(size(spans_col) > 0, length).otherwise(col("n_chars"))
        )
    return redacted_df.drop(spans_col)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence of at most 2048 tokens."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", filter_toxic),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", anonymize),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``. Each writes to a new directory named after it, which the next stage reads."""
    output_root = resolve_output_dir(spark, out_dir, "corpus")
    docs = read_corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        result_df = stage(spark, docs, data_dir)
        result_df.write.parquet(f"{output_root}/{name}")
        docs = spark.read.schema(result_df.schema).parquet(f"{output_root}/{name}")
    return docs
