import random

from tallynet.operators.uploads import parse_lines
from tests.brute_force import parse_node
from tests.support import assert_rows_equal, frame

FIELDS = {"_1": "3", "_2": "2", "_3": '"stay"', "_4": "[0, 2]", "_5": "[6, 4.5]"}
VALUES = """
    0 -0 -1 1.0 1e2 01 +1 2147483647 2147483648 99999999999999999999 true null "" "7" "NaN" NaN {} {"_1":5} [] [1,2]
    [1,null] [1,"2"] [1.5,2] [[1],2] [{"_4":[]},1] ["",""] [1e400,-0.0] [99999999999999999999,1] "\\u00e9\\n" "\\x"
""".split()


def to_json_line(fields):
    return "{" + ", ".join(f'"{key}": {value}' for key, value in fields) + "}"


def generate_fuzzed_lines():
    """Yield JSON lines with each value in each field in shuffled order, then character mutations of a valid line."""
    rng = random.Random(6)
    for key in [*FIELDS, "note", "_end"]:
        for value in VALUES * 3:
            fields = list((FIELDS | {key: value}).items())
            rng.shuffle(fields)
            yield to_json_line(fields)
    valid_line = to_json_line(FIELDS.items())
    for position in range(len(valid_line) + 1):
        yield valid_line[:position]
        yield valid_line[:position] + valid_line[position + 1 :]
        yield from (
            valid_line[:position] + char + valid_line[position:]
            for char in '{}[],:" \t0/'
        )


def test_line_validation_matches_strict_json_parser(spark):
    lines = list(enumerate(generate_fuzzed_lines()))
    valid_df = parse_lines(frame(spark, lines, "line_no INT, json_line STRING")).where(
        "reason IS NULL"
    )
    expected = [
        (line_no, *node) for line_no, line in lines if (node := parse_node(line))
    ]
    assert_rows_equal(
        valid_df.select(
            "line_no", "node_idx", "cardinality", "node_name", "parents", "scores"
        ),
        expected,
    )
