"""Validate uploaded, possibly hand-edited model files, given as ``(file_id, line_no, json_line)`` rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_size,
    col,
    count,
    count_if,
    expr,
    format_string,
    from_json,
    get,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from tallynet.functions.text import is_blank
from tallynet.operators.graph import edges
from tallynet.operators.joins import join_lookup
from tallynet.operators.paths import cyclic_nodes
from tallynet.workspace import checkpoint

BLANK = "blank"
REPEATED_NODE = "repeated_node"

# Parse the node name as VARIANT because a STRING field would also accept a number or an object.
_LINE_SCHEMA = (
    "_1 INT, _2 INT, _3 VARIANT, _4 ARRAY<INT>, _5 ARRAY<DOUBLE>, _end BIGINT"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_NODE_FIELDS = ["cardinality", "node_name", "parents", "scores"]


@dataclass(frozen=True)
class ParsedUploads:
    """Parsed model files. Each input line is in either ``nodes`` or ``rejected``, which has a ``reason`` column."""

    nodes: DataFrame
    rejected: DataFrame


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into node fields and a rejection ``reason``, which is null for a single well-formed node."""
    # Spark's JSON parser ignores anything after the first value. To detect trailing content, wrap the line in
    # an array and append a sentinel, which is the second element only if the line is exactly one value.
    sentinel = xxhash64("json_line")
    wrapped_json = format_string('[%s,{"_end":%d}]', "json_line", sentinel)
    parsed_df = lines.withColumn(
        "values",
        from_json(wrapped_json, f"array<struct<{_LINE_SCHEMA}>>", _STRICT_JSON_OPTIONS),
    )
    is_single_value = (array_size("values") == 2) & (
        get("values", 1)["_end"] == sentinel
    )
    fields_df = parsed_df.withColumn(
        "node", when(is_single_value, get("values", 0))
    ).selectExpr(
        *lines.columns,
        "node IS NOT NULL AS parsed",
        "node._1 AS node_idx",
        "node._2 AS cardinality",
        "if(schema_of_variant(node._3) = 'STRING', string(node._3), NULL) AS node_name",
        "node._4 AS parents",
        "node._5 AS scores",
    )
    reason = (
        when(is_blank(col("json_line")), BLANK)
        .when(~col("parsed"), "unreadable")
        .when(
            expr(
                " OR ".join(f"{name} IS NULL" for name in ["node_idx", *_NODE_FIELDS])
            ),
            "bad_field",
        )
        .when(array_size("parents") != array_size("scores"), "unequal_lists")
        .when(
            expr("exists(parents, v -> v IS NULL) OR exists(scores, v -> v IS NULL)"),
            "null_in_list",
        )
    )
    return fields_df.withColumn("reason", reason).drop("parsed")


def read_uploads(lines: DataFrame) -> ParsedUploads:
    """Split lines into nodes and rejected rows. Deduplicate nodes within each file, keeping the first valid line."""
    parsed_df = checkpoint(parse_lines(lines))
    valid_df = parsed_df.where("reason IS NULL")
    first_record = min_by(struct("line_no", *_NODE_FIELDS), "line_no").alias("first")
    nodes = checkpoint(
        valid_df.groupBy("file_id", "node_idx")
        .agg(first_record)
        .select("file_id", "node_idx", "first.*")
    )
    duplicates = valid_df.join(nodes, ["file_id", "line_no"], "left_anti").withColumn(
        "reason", lit(REPEATED_NODE)
    )
    rejected_df = parsed_df.where("reason IS NOT NULL").unionByName(duplicates)
    return ParsedUploads(
        nodes, rejected_df.select("file_id", "line_no", "reason", "json_line")
    )


def audit_uploads(uploads: ParsedUploads) -> DataFrame:
    """Count nodes and validation errors per file, and flag whether each file is a ``usable`` graph."""
    nodes = uploads.nodes.withColumnRenamed("file_id", "model_id")
    known_nodes = nodes.selectExpr("model_id", "node_idx AS src", "true AS known")
    edges_df = checkpoint(
        join_lookup(
            edges(nodes).drop("score").distinct(),
            known_nodes,
            ["model_id", "src"],
            "left",
        )
    )
    errors_by_type = {
        "bad_lines": uploads.rejected.where(
            ~col("reason").isin(BLANK, REPEATED_NODE)
        ).select("file_id"),
        "repeated_nodes": uploads.rejected.where(col("reason") == REPEATED_NODE).select(
            "file_id"
        ),
        "bad_cardinalities": nodes.where("cardinality < 1").select("model_id"),
        "unknown_parents": edges_df.where("known IS NULL").select("model_id"),
        "cyclic_nodes": cyclic_nodes(edges_df.where("known")).select("model_id"),
    }
    # Blank lines are not errors, but a file with only blank lines must still appear in the output.
    findings = uploads.nodes.select("file_id", "node_idx").unionByName(
        uploads.rejected.select("file_id"), True
    )
    for error_type, file_ids in errors_by_type.items():
        findings = findings.unionByName(
            file_ids.toDF("file_id").withColumn("fault", lit(error_type)), True
        )
    return findings.groupBy("file_id").agg(
        count("node_idx").cast("int").alias("nodes"),
        *(
            count_if(col("fault") == error_type).cast("int").alias(error_type)
            for error_type in errors_by_type
        ),
        expr(
            "count(fault) = 0 AND min(node_idx) <=> 0 AND max(node_idx) <=> count(node_idx) - 1 AS usable"
        ),
    )
