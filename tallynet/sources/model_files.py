"""Read and write model files in JSON Lines format, with one line per node."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, left, lit, regexp_replace, xxhash64

# Maps each JSON key in a model file to its column name and data type.
FILE_FIELDS = {
    "_1": ("node_idx", "INT"),
    "_2": ("cardinality", "INT"),
    "_3": ("node_name", "STRING"),
    "_4": ("parents", "ARRAY<INT>"),
    "_5": ("scores", "ARRAY<DOUBLE>"),
}


def to_model_file_rows(nodes_df: DataFrame, key_cols: Sequence[str] = ()) -> DataFrame:
    """Convert nodes to the model file schema, preceded by the ``key_cols`` that identify each model."""
    field_exprs = (
        f"CAST({column} AS {data_type}) AS {key}"
        for key, (column, data_type) in FILE_FIELDS.items()
    )
    return nodes_df.selectExpr(*key_cols, *field_exprs)


def read_models(
    spark: SparkSession, path: str, key_schema: Sequence[str] = ()
) -> DataFrame:
    """Read nodes from a model file or folder. ``key_schema`` declares additional fields or partition columns.

    Fails on malformed lines. Use :mod:`tallynet.operators.uploads` for untrusted files.
    """
    schema = ", ".join(
        [
            *key_schema,
            *(f"{key} {data_type}" for key, (_, data_type) in FILE_FIELDS.items()),
        ]
    )
    raw_df = spark.read.json(path, schema, mode="FAILFAST")
    return raw_df.withColumnsRenamed(
        {key: column for key, (column, _) in FILE_FIELDS.items()}
    )


def save_model(nodes_df: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write one model to a folder as a single file and read its nodes back."""
    to_model_file_rows(nodes_df).repartition(1).sortWithinPartitions("_1").write.json(
        path, mode
    )
    return read_models(nodes_df.sparkSession, path)


def save_archive(nodes_df: DataFrame, path: str) -> DataFrame:
    """Overwrite a folder with multiple models, storing ``model_id`` on each line, and read the nodes back."""
    to_model_file_rows(nodes_df, ["model_id"]).write.json(path, mode="overwrite")
    return read_models(nodes_df.sparkSession, path, ["model_id BIGINT"])


def save_partitioned_models(
    nodes_df: DataFrame, path: str, partition_col: str
) -> DataFrame:
    """Overwrite a folder with one model file per ``<partition_col>=<value>`` partition and read the nodes back."""
    output_df = (
        to_model_file_rows(nodes_df, [partition_col])
        .repartition(partition_col)
        .sortWithinPartitions(partition_col, "_1")
    )
    output_df.write.partitionBy(partition_col).json(path, mode="overwrite")
    return read_models(nodes_df.sparkSession, path, [f"{partition_col} STRING"])


def save_named_models(nodes_df: DataFrame, path: str, key_col: str) -> None:
    """Overwrite a folder with one model file per value of ``key_col``, which may be any string.

    The key is stored on each line because folder names must be non-empty, have a length limit and may ignore case.
    """
    sanitized_key = regexp_replace(left(key_col, lit(40)), "[^A-Za-z0-9]", "_")
    output_df = to_model_file_rows(nodes_df, [key_col]).withColumn(
        "model", concat_ws("-", sanitized_key, F.hex(xxhash64(key_col)))
    )
    sorted_df = output_df.repartition("model").sortWithinPartitions("model", "_1")
    sorted_df.write.option("partitionOverwriteMode", "static").partitionBy(
        "model"
    ).json(path, mode="overwrite")
