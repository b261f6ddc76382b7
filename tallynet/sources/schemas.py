"""Source table schemas, and schema validation for stored stage data."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, FractionalType, IntegralType

_NODE_SCHEMA = (
    "cardinality INT, node_name STRING, parents ARRAY<INT>, scores ARRAY<DOUBLE>"
)

_PLAYER_TEXT_COLUMNS = """
    player season pts fgm fga fg_pct tpm tpa tp_pct ftm fta ft_pct oreb dreb reb ast stl blk tov pf eff ast_tov
    age college experience height pos team weight bmi mins birth_place birthdate remark
""".split()

TABLE_SCHEMAS = {
    "observations": (
        "obs_id BIGINT, dt STRING, dest STRING, hotel_id BIGINT, event_time TIMESTAMP_NTZ, "
        "loaded_at TIMESTAMP_NTZ, features ARRAY<INT>, target INT"
    ),
    "partner_clicks": (
        "click_id BIGINT, revision INT, partner STRING, hotel_id BIGINT, origin_code STRING, clickdate INT, "
        "checkin STRING, checkout STRING, default_dates BOOLEAN, device STRING, search_text STRING, "
        "outcome INT, received_at TIMESTAMP_NTZ"
    ),
    "hotels": "hotel_id BIGINT, hotel_name STRING, destination_code STRING, dest STRING, star_rating DOUBLE",
    "click_windows": "hotel_id BIGINT, origin_code STRING, clickdate INT, window_begin INT",
    "player_stats": ", ".join(
        ["row_id BIGINT", *(f"{name} STRING" for name in _PLAYER_TEXT_COLUMNS)]
    ),
    "live_model": f"node_idx BIGINT, {_NODE_SCHEMA}",
    "model_runs": "model_id BIGINT, series_id BIGINT, dt STRING, dest STRING, saved_at TIMESTAMP_NTZ",
    "model_nodes": f"model_id BIGINT, node_idx INT, {_NODE_SCHEMA}",
    "model_lines": "file_id BIGINT, line_no INT, json_line STRING",
    "edge_edits": "edit_id BIGINT, model_id BIGINT, src INT, dst INT, score DOUBLE",
    "stored_probabilities": "run_id BIGINT, dt STRING, dest STRING, features ARRAY<INT>, probability DOUBLE",
    "test_requests": "test_id BIGINT, x INT, set1 ARRAY<INT>, set2 ARRAY<INT>",
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def _require_column_type(
    frame: DataFrame,
    column: str,
    expected_type: type[DataType],
    type_description: str,
    listed: bool = False,
) -> None:
    if column not in frame.columns:
        raise SchemaError(f"the column {column!r} is missing; found {frame.columns}")
    actual_type = frame.schema[column].dataType
    if not isinstance(
        getattr(actual_type, "elementType", None) if listed else actual_type,
        expected_type,
    ):
        raise SchemaError(
            f"the column {column!r} must be {type_description}, not {actual_type.simpleString()}"
        )


def check_observations(frame: DataFrame) -> DataFrame:
    """Validate that ``features`` is an integer array and ``target`` is an integer, then return ``frame``."""
    _require_column_type(
        frame, "features", IntegralType, "a list of integers", listed=True
    )
    _require_column_type(frame, "target", IntegralType, "an integer")
    return frame


def check_probabilities(frame: DataFrame) -> DataFrame:
    """Validate that ``features`` is an integer array and ``probability`` has a fractional type, then return ``frame``."""
    _require_column_type(
        frame, "features", IntegralType, "a list of integers", listed=True
    )
    _require_column_type(
        frame, "probability", FractionalType, "a floating-point number"
    )
    return frame
