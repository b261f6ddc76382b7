import bz2
import csv
import gzip
import io
import random
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from tallynet.operators.encoding import FeatureSpec
from tallynet.sources.csv_files import RawLayout, csv_writer, read_csv
from tallynet.sources.csv_records import group_by_line_ending, find_multiline_files
from tallynet.sources.schemas import SchemaError
from tallynet.workspace import MAX_PARTITION_BYTES_SETTING
from tests.events import EventLogReader
from tests.support import assert_rows_equal, frame, settings

SMALL_SPLIT_SETTINGS = {
    MAX_PARTITION_BYTES_SETTING: "4k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def to_csv_bytes(rows, line_ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_ending).writerows([("id", "note"), *rows])
    return buffer.getvalue().encode()


def test_default_layout_preserves_quoted_line_breaks(spark, tmp_path):
    (tmp_path / "with break.csv").write_text('AGE,NOTE,MINS\n31,"two\nlines",12\n')
    (tmp_path / "plain 100%.csv").write_text(
        'AGE,NOTE,MINS\n20,6\'5" tall,3\n21,"a ""b"", c",4\n'
    )
    # Both lines of this record have an even number of quotes.
    (tmp_path / "even.csv").write_text('AGE,NOTE,MINS\n5","one\nmore",7"\n')
    raw_df = RawLayout(FeatureSpec(("age",)), "mins").read(spark, str(tmp_path))
    expected = [
        ("31", "two\nlines", "12"),
        ("20", "6'5\" tall", "3"),
        ("21", 'a "b", c', "4"),
    ]
    assert_rows_equal(raw_df, [*expected, ('5"', "one\nmore", '7"')])
    assert find_multiline_files(spark, str(tmp_path)).count() == 2


def test_reads_mixed_csv_files_and_preserves_partition_values(
    spark, tmp_path, any_size
):
    rng = random.Random(1)
    notes = [
        "".join(rng.choices('ab,"\n\né', k=rng.randrange(1, 12))) for _ in range(900)
    ]
    notes[300], notes[600] = "a cell longer than two splits\n" * 400, '"\n' * 2000
    multiline_rows = list(enumerate(notes))
    single_line_rows = [(row_id, f"plain, {row_id}") for row_id in range(900)]
    files = {
        "large.csv": (multiline_rows, b"\n" + to_csv_bytes(multiline_rows) + b"\n\n"),
        "windows.csv": (
            multiline_rows,
            b"\xef\xbb\xbf"
            + to_csv_bytes(multiline_rows, "\r\n").removesuffix(b"\r\n"),
        ),
        "stray.csv": (
            [(-1, '5" x'), *multiline_rows],
            to_csv_bytes(multiline_rows).replace(b"note\n", b'note\n-1,5" x\n'),
        ),
        "packed.csv.gz": (
            multiline_rows,
            gzip.compress(to_csv_bytes(multiline_rows), 0),
        ),
        "small.csv": (multiline_rows[:20], to_csv_bytes(multiline_rows[:20])),
        "plain.csv": (single_line_rows, to_csv_bytes(single_line_rows)),
    }
    for partition, (name, (_, content)) in enumerate(files.items()):
        (tmp_path / f"part={partition}").mkdir()
        (tmp_path / f"part={partition}" / name).write_bytes(content)
    with settings(spark, SMALL_SPLIT_SETTINGS):
        result_df = read_csv(spark, str(tmp_path), "id INT, note STRING")
    assert_rows_equal(
        result_df,
        [
            (*row, partition)
            for partition, (rows, _) in enumerate(files.values())
            for row in rows
        ],
    )


@pytest.mark.parametrize("splits", [{}, SMALL_SPLIT_SETTINGS], ids=["whole", "split"])
def test_reads_all_line_endings_regardless_of_split_size(spark, tmp_path, splits):
    rng = random.Random(2)
    rows = [
        (row_id, "".join(rng.choices('ab,"\n\ré', k=rng.randrange(1, 12))))
        for row_id in range(1500)
    ]
    records = [
        b"id,note",
        *(
            f'{row_id},"{note.replace(chr(34), 2 * chr(34))}"'.encode()
            for row_id, note in rows
        ),
        b"",
    ]
    for name, line_ending in (("lf", b"\n"), ("crlf", b"\r\n"), ("cr 100%", b"\r")):
        (tmp_path / f"{name}.csv").write_bytes(line_ending.join(records))
    (tmp_path / "cr.csv.bz2").write_bytes(bz2.compress(b"\r".join(records)))
    expected = [
        (row_id, note.replace(line_ending, "\n"))
        for line_ending in ("\n", "\r\n", "\r", "\r")
        for row_id, note in rows
    ]
    with settings(spark, splits):
        assert_rows_equal(
            read_csv(spark, str(tmp_path), "id INT, note STRING"), expected
        )


def test_detects_line_ending_from_header_terminator(spark, tmp_path):
    contents_by_ending = {
        "\r": [
            b'"a\nb",c\r1',
            b'\xef\xbb\xbf"a\n""b"\r1',
            b"\r\ra\r1",
            b"wide," * 9000 + b"\r1",
        ],
        "\r\n": [b"a\r\n1", b"a" * 4095 + b"\r\n1"],
        "\n": [b'"a\rb",c\n1', b'"never closed\r1', b""],
    }
    files_by_ending = {line_ending: [] for line_ending in contents_by_ending}
    for line_ending, contents in contents_by_ending.items():
        for i, content in enumerate(contents):
            (path := tmp_path / f"{line_ending.encode().hex()}-{i}.csv").write_bytes(
                content
            )
            files_by_ending[line_ending].append(path.as_uri())
    assert (
        group_by_line_ending(spark, sum(files_by_ending.values(), []))
        == files_by_ending
    )


def test_split_file_round_trip_preserves_special_characters(spark, out):
    values = [
        "".join(chars)
        for length in range(4)
        for chars in product('a ,"\\\n\r\t#\0﻿', repeat=length)
    ]
    rows = [(value, row_id, value) for row_id, value in enumerate(values)]
    schema = "`a.b` STRING, `FG%` INT, last STRING"
    csv_writer(frame(spark, rows, schema).coalesce(1)).save(out)
    with settings(spark, SMALL_SPLIT_SETTINGS):
        result_df = read_csv(spark, out, schema)
    assert_rows_equal(
        result_df, [(value or None, row_id, value or None) for value, row_id, _ in rows]
    )


def test_reads_large_multiline_file_in_parallel_with_minimal_shuffle(spark, tmp_path):
    (tmp_path / "part.csv").write_bytes(
        to_csv_bytes(
            (row_id, f"line {row_id}\nand the next") for row_id in range(60_000)
        )
    )
    with settings(spark, {MAX_PARTITION_BYTES_SETTING: "200k"}):
        events = EventLogReader(spark)
        rows = (
            read_csv(spark, str(tmp_path))
            .select("id", "note", spark_partition_id())
            .collect()
        )
    assert sorted((int(row_id), note) for row_id, note, _ in rows) == [
        (row_id, f"line {row_id}\nand the next") for row_id in range(60_000)
    ]
    assert len({partition_id for *_, partition_id in rows}) > 3
    assert events.total("shuffle.write.recordsWritten") < 200


def test_rejects_split_file_with_mismatched_header(spark, tmp_path):
    (tmp_path / "part.csv").write_bytes(
        to_csv_bytes((row_id, "two\nlines") for row_id in range(1000))
    )
    with settings(spark, SMALL_SPLIT_SETTINGS), pytest.raises(
        SchemaError, match="part.csv"
    ):
        read_csv(spark, str(tmp_path), "note STRING, id INT")
