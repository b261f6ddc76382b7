"""A stream that encodes incoming raw CSV files with a fitted encoder."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, posexplode

from tallynet.functions.constants import typed_literal
from tallynet.operators.encoding import (
    Encoder,
    encode,
    flag_missing_or_out_of_range,
    target_code,
)
from tallynet.sources.csv_files import RawLayout, read_csv_files
from tallynet.streaming.arrivals import (
    append_batch,
    stream_file_metadata,
    process_available_batches,
    read_batches,
)

_ENCODED_SCHEMA = "features ARRAY<INT>, flags ARRAY<STRUCT<missing BOOLEAN, outside BOOLEAN>>, target INT"


class FileEncodingStream:
    """Encode CSV files with the given ``headers``, storing ``passthrough_columns`` as strings alongside the codes."""

    def __init__(
        self,
        spark: SparkSession,
        out: str,
        layout: RawLayout,
        headers: Sequence[str],
        encoder: Encoder,
        passthrough_columns: Sequence[str],
    ):
        self.spark = spark
        self.out = out
        self.layout = layout
        self.headers = headers
        self.encoder = encoder
        self.carried = passthrough_columns

    def consume(self, input_dir: str) -> None:
        """Process the files that have arrived since the last call.

        Only file metadata is streamed, and each batch selects a reader per file. This allows a large file to be
        split across tasks even if it contains multiline fields.
        """
        process_available_batches(
            stream_file_metadata(self.spark, input_dir), self._apply_files, self.out
        )

    def _apply_files(self, files_df: DataFrame, batch_id: int) -> None:
        schema = ", ".join(f"`{header}` STRING" for header in self.headers)
        # Collecting to the driver is safe: the stream's metadata log already holds these file paths.
        raw_df = read_csv_files(
            self.spark, dict(files_df.collect()), schema, self.layout.multiline
        )
        self.apply(
            self.layout.with_columns(raw_df).select(
                *self.carried, *self.layout.variables
            ),
            batch_id,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = flag_missing_or_out_of_range(
            encode(batch_df, self.encoder), self.encoder
        )
        encoded_df = flagged_df.select(
            *self.carried,
            "features",
            "flags",
            target_code(self.layout.target).alias("target"),
        )
        append_batch(encoded_df, f"{self.out}/coded", batch_id)

    def current(self) -> DataFrame:
        """Return the rows encoded so far, with their per-feature ``flags``."""
        schema = ", ".join(
            [*(f"{name} STRING" for name in self.carried), _ENCODED_SCHEMA]
        )
        return read_batches(self.spark, f"{self.out}/coded", schema)

    def misfits(self, group_column: str) -> DataFrame:
        """Return ``(group_column, column_name, n, missing, outside)`` counts. Refit the encoder if ``outside`` rises."""
        column_name = typed_literal(self.encoder.spec.columns, "array<string>")[
            col("position")
        ]
        return (
            self.current()
            .select(group_column, posexplode("flags").alias("position", "flag"))
            .groupBy(group_column, "position")
            .agg(
                count("*").alias("n"),
                *(
                    count_if(f"flag.{name}").alias(name)
                    for name in ("missing", "outside")
                ),
            )
            .select(
                group_column,
                column_name.alias("column_name"),
                "n",
                "missing",
                "outside",
            )
        )
