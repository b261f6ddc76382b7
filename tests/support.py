"""Helpers for building test data and comparing results."""

import json
import math
import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallynet.operators.counts import count_assignments
from tallynet.plans.inputs_sql import SEARCHES_CTE, encoded_players_cte
from tallynet.workspace import BROADCAST_THRESHOLD_SETTING, MAX_GROUP_ROWS_SETTING

LARGE_DATA_SETTINGS = {BROADCAST_THRESHOLD_SETTING: "-1", MAX_GROUP_ROWS_SETTING: "8"}


def get_sample_data_dir(name):
    """Return the directory of a sample dataset, such as ``sf0.001``."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"], name)


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def frame(spark, rows, schema):
    """Create a small DataFrame via Arrow so that reading it does not start Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_counts_df(spark, rows, grouped=False):
    """Build a count table from encoded rows; if ``grouped``, each row starts with its group key ``g``."""
    variables = [f"v{i}" for i in range(len(rows[0]) - grouped)]
    group_cols = ["g"] if grouped else []
    return count_assignments(
        frame(spark, rows, ", ".join(f"{name} INT" for name in group_cols + variables)),
        variables,
        group_cols,
    )


def _sort_key(value):
    """Return a sort key with non-float fields first, so that floating-point noise cannot reorder rows."""
    if isinstance(value, (list, tuple)):
        exact_keys = [
            repr(_sort_key(item)) for item in value if not isinstance(item, float)
        ]
        return exact_keys, [f"{item:.6g}" for item in value if isinstance(item, float)]
    return value


def _values_match(left, right):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-300) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(actual, expected):
    """Assert that rows match in any order, comparing doubles with a relative tolerance of 1e-9."""
    actual = actual.collect() if isinstance(actual, DataFrame) else actual
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    mismatches = [pair for pair in zip(actual, expected) if not _values_match(*pair)]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ; the first as (actual, expected): {mismatches[:3]}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df, duck, sql):
    expected = duck.sql(sql)
    expected_rows = expected.fetchall()
    assert result_df.columns == list(
        expected.columns
    ), f"{result_df.columns} instead of {expected.columns}"
    assert_rows_equal(result_df, expected_rows)
    assert expected_rows, "both results are empty, which proves nothing"


def fetch_search_rows(duck, group_col=None):
    """Return the encoded complete observations as a list, or as a dict of lists keyed by ``group_col`` value."""
    groups = {}
    for group, codes in duck.sql(
        f"WITH {SEARCHES_CTE} SELECT {group_col or 'NULL'}, codes FROM searches"
    ).fetchall():
        groups.setdefault(group, []).append(tuple(codes))
    return groups if group_col else groups[None]


def fetch_player_rows(duck):
    sql = f"WITH {encoded_players_cte()} SELECT list_append(features, target) FROM coded WHERE target IS NOT NULL"
    return [tuple(codes) for (codes,) in duck.sql(sql).fetchall()]


def scalar(duck, sql):
    return duck.sql(sql).fetchall()[0][0]


def text(codes, separator=","):
    return separator.join(map(str, codes))


def write_model(path, parent_lists):
    """Write a model file from each node's list of parents, and return its path."""
    nodes = (
        {"_1": node_idx, "_2": 2, "_3": "v", "_4": parents, "_5": [9] * len(parents)}
        for node_idx, parents in enumerate(parent_lists)
    )
    Path(path).write_text("\n".join(map(json.dumps, nodes)))
    return str(path)


def get_file_mtimes(directory):
    """Map each file under a directory to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def stop(*_):
    """Raise ``InterruptedError`` to simulate the application being killed at the patched step."""
    raise InterruptedError("stopped by the test")
