"""Read and write RFC 4180 CSV with a header row, preserving commas, quotes, whitespace and line breaks in fields."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, col, from_csv, inline, lit, lower
from pyspark.sql.types import StringType, StructField, StructType

from tallynet.operators.encoding import FeatureSpec
from tallynet.sources.csv_records import (
    FILE_PATH_COLUMN,
    Paths,
    group_by_line_ending,
    find_multiline_files,
    read_records,
)
from tallynet.sources.filesystem import Storage
from tallynet.sources.schemas import SchemaError
from tallynet.workspace import get_max_partition_bytes

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    # With the default value, the parser drops NUL characters from fields that contain quotes.
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def get_read_options(multiline: bool) -> dict[str, str | bool]:
    """Return reader options that fail on a header mismatch instead of loading data into the wrong columns."""
    return {**_CSV_OPTIONS, "multiLine": multiline, "enforceSchema": False}


def csv_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a CSV writer in overwrite mode that includes a header row."""
    return frame.write.format("csv").mode("overwrite").options(**_CSV_OPTIONS)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: str | None = None,
    multiline: bool | None = None,
) -> DataFrame | None:
    """Read CSV with ``schema``, or with all columns as strings if omitted; return ``None`` if the path does not exist.

    A pre-scan detects files with multiline fields; all other files are split across tasks as usual. A multiline file
    is read unsplit if it would occupy one task anyway, and otherwise in chunks (:mod:`tallynet.sources.csv_records`).
    Setting ``multiline`` skips the pre-scan: ``True`` reads every file unsplit, ``False`` assumes no multiline fields.
    Each file may use LF, CRLF or CR line endings; within a field, that ending is normalised to LF at any file size.
    """
    return (
        _read(spark, path, schema, multiline) if Storage(spark).exists(path) else None
    )


def read_csv_files(
    spark: SparkSession,
    file_sizes: Mapping[str, int],
    schema: str,
    multiline: bool | None = None,
) -> DataFrame:
    """Like :func:`read_csv`, but for the files in ``file_sizes``, a map of literal paths (not globs) to sizes in bytes.

    Files that fit in one partition are read directly without splitting, so only the large ones need the pre-scan.
    """
    small_files = []
    large_files = []
    max_bytes = get_max_partition_bytes(spark)
    for path, size in file_sizes.items():
        (large_files if size > max_bytes else small_files).append(
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
        )
    df = (
        _read(spark, small_files, schema, multiline is not False)
        if small_files
        else spark.createDataFrame([], schema)
    )
    return df.union(_read(spark, large_files, schema, multiline)) if large_files else df


def _read(
    spark: SparkSession, path: Paths, schema: str | None, multiline: bool | None
) -> DataFrame:
    source_df = spark.read.options(**get_read_options(multiline is not False)).csv(
        path, schema
    )
    if multiline is not None or not source_df.columns:
        return source_df

    # Collecting the file names is safe because the driver already holds the full file listing.
    unsplit_files = []
    chunked_files = []
    max_bytes = get_max_partition_bytes(spark)
    for file, size, splittable in find_multiline_files(spark, path).collect():
        (chunked_files if splittable and size > max_bytes else unsplit_files).append(
            file
        )
    df = spark.read.options(**get_read_options(False)).csv(path, source_df.schema)
    df = df.where(~col(FILE_PATH_COLUMN).isin(unsplit_files + chunked_files)).select(
        "*"
    )
    if unsplit_files:
        unsplit_df = source_df.where(col(FILE_PATH_COLUMN).isin(unsplit_files)).select(
            "*"
        )
        df = (
            unsplit_df
            if len(unsplit_files) == len(source_df.inputFiles())
            else df.union(unsplit_df)
        )
    for line_sep, files in group_by_line_ending(spark, chunked_files).items():
        df = df.union(_read_in_chunks(spark, path, files, line_sep, source_df.schema))
    return df


def _read_in_chunks(
    spark: SparkSession,
    path: Paths,
    files: list[str],
    line_sep: str,
    schema: StructType,
) -> DataFrame:
    partition_cols = spark.read.text(path).columns[1:]
    data_fields = [f for f in schema if f.name not in partition_cols]
    headers, records = read_records(spark, path, files, line_sep)

    def parse_record(fields: list[StructField]) -> Column:
        options = {
            name: str(value) for name, value in _CSV_OPTIONS.items() if name != "header"
        }
        return inline(array(from_csv("record", StructType(fields).toDDL(), options)))

    header_fields = [
        StructField(f"c{i}", StringType()) for i in range(len(data_fields) + 1)
    ]
    expected = array(*(lower(lit(f.name)) for f in data_fields), lit(None))
    actual = array(*(lower(f.name) for f in header_fields))
    for file, *header in (
        headers.select("file", parse_record(header_fields))
        .where(actual != expected)
        .take(1)
    ):
        raise SchemaError(
            f"the header of {file} starts {header} instead of {[f.name for f in data_fields]}"
        )
    partition_values = (
        col("labels")[name].cast(schema[name].dataType) for name in partition_cols
    )
    return records.select(parse_record(data_fields), *partition_values)


@dataclass(frozen=True)
class RawLayout:
    """Column layout of a raw training CSV.

    Headers match column names case-insensitively, unless ``headers`` maps them to other columns. If several
    headers map to the same column, the first is used when writing.

    Fields may contain line breaks. Setting ``multiline`` only skips the pre-scan for them (see :func:`read_csv`).
    """

    features: FeatureSpec
    target: str
    headers: Mapping[str, str] = field(default_factory=dict)
    multiline: bool | None = None

    @property
    def variables(self) -> tuple[str, ...]:
        return (*self.features.columns, self.target)

    def with_headers(self, df: DataFrame) -> DataFrame:
        """Rename columns to their CSV headers for export."""
        column_to_header = {
            column: header for header, column in reversed(self.headers.items())
        }
        return df.toDF(
            *(column_to_header.get(column, column.upper()) for column in df.columns)
        )

    def with_columns(self, df: DataFrame) -> DataFrame:
        """Rename CSV headers to column names. Feature and target columns are required; extra columns are allowed."""
        header_to_column = {name.lower(): name for name in self.variables}
        header_to_column |= {
            header.lower(): column for header, column in self.headers.items()
        }
        columns = [
            header_to_column.get(header.lower(), header.lower())
            for header in df.columns
        ]
        if missing_cols := [name for name in self.variables if name not in columns]:
            raise SchemaError(f"the raw CSV lacks the columns {missing_cols}")
        return df.toDF(*columns)

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the raw CSV with all columns as strings."""
        return self.with_columns(
            read_csv(spark, Storage(spark).require(path), multiline=self.multiline)
        )
