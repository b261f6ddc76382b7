"""Observation sources for the period pipeline: an encoded table, or raw CSV files partitioned by period."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct

from tallynet.operators.encoding import Encoder, encode, fit_encoder, target_code
from tallynet.operators.observations import WidthMismatchError, mismatched_width
from tallynet.sources.csv_files import RawLayout
from tallynet.sources.encoders import load_encoder, save_encoder
from tallynet.sources.filesystem import Storage
from tallynet.sources.folders import filter_periods, get_period_path
from tallynet.sources.schemas import check_observations
from tallynet.sources.tables import FolderTableSource
from tallynet.workspace import checkpoint, delete_scratch_tables, scratch_table

ALL_REGIONS = "all"


@dataclass(frozen=True)
class EncodedSource:
    """Reads the encoded ``observations`` table in ``folder``. Rows are expected to have ``width`` variables."""

    spark: SparkSession
    folder: str
    width: int

    def versions(self, periods: Sequence[str]) -> dict[str, dict]:
        """Return a content ``checksum`` and any mismatched width (``other_width``) for each non-empty period."""
        observations_df = FolderTableSource(self.spark, self.folder).optional(
            "observations"
        )
        if observations_df is None:
            return {}
        checksum = expr(
            "concat_ws(':', count(*), sum(bigint(hash(dest, features, target)))) AS checksum"
        )
        version_col = struct(
            checksum, mismatched_width(self.width).alias("other_width")
        )
        version_rows = (
            filter_periods(check_observations(observations_df), periods)
            .groupBy("dt")
            .agg(version_col)
            .collect()
        )
        return {period: version.asDict() for period, version in version_rows}

    def observations(self, periods: Mapping[str, dict]) -> DataFrame:
        """Read the observations for ``periods``, which maps each period to its entry from :meth:`versions`."""
        if mismatches := {
            period: version["other_width"]
            for period, version in periods.items()
            if version["other_width"]
        }:
            raise WidthMismatchError(mismatches, self.width)
        return filter_periods(
            FolderTableSource(self.spark, self.folder).required("observations"),
            list(periods),
        )


@dataclass(frozen=True)
class CsvSource:
    """Reads and encodes the CSV files in ``<folder>/raw/dt=<period>``.

    Each period's encoder is saved to ``<encoders>/dt=<period>``. If a ``training`` period is set, all other periods
    reuse its encoder, so that their codes are consistent with its model.
    """

    spark: SparkSession
    folder: str
    layout: RawLayout
    encoders: str
    training: str | None

    def versions(self, periods: Sequence[str]) -> dict[str, str]:
        """Return a fingerprint for each non-empty period, covering its files and any reused training encoder."""
        storage = Storage(self.spark)

        def has_rows(folder: str) -> bool:
            return (
                any(name[0] not in "._" for name in storage.names(folder))
                and not self._read(folder).isEmpty()
            )

        def get_fingerprint(period: str) -> str:
            encoder_paths = (
                [f"{self._encoder(period)}/features"]
                if self.training not in (None, period)
                else []
            )
            return ":".join(
                str(storage.stamp(path)) for path in [self._raw(period), *encoder_paths]
            )

        return {
            period: get_fingerprint(period)
            for period in periods
            if has_rows(self._raw(period))
        }

    def observations(self, periods: Collection[str]) -> DataFrame:
        return reduce(DataFrame.union, map(self._coded, periods))

    def _raw(self, period: str) -> str:
        return get_period_path(f"{self.folder}/raw", period)

    def _read(self, folder: str) -> DataFrame:
        return self.layout.read(self.spark, folder)

    def _encoder(self, period: str) -> str:
        return get_period_path(self.encoders, self.training or period)

    def _fit_or_load(self, raw_df: DataFrame, period: str) -> Encoder:
        if self.training in (None, period):
            save_encoder(
                fit_encoder(raw_df, self.layout.features), self._encoder(period)
            )
        return load_encoder(
            self.spark, Storage(self.spark).require(self._encoder(period))
        )

    def _coded(self, period: str) -> DataFrame:
        raw_df = scratch_table(self._read(self._raw(period)))
        encoded_df = checkpoint(
            encode(raw_df, self._fit_or_load(raw_df, period)).select(
                lit(period).alias("dt"),
                (col("dest") if "dest" in raw_df.columns else lit(ALL_REGIONS)).alias(
                    "dest"
                ),
                "features",
                target_code(self.layout.target).alias("target"),
            )
        )
        delete_scratch_tables(raw_df)
        return encoded_df
