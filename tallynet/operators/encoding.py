"""Encode raw numeric and categorical columns as small integer codes.

Fitting scans the table once to build a histogram of each column's distinct values. Exact quantile splits and
frequency-ranked category codes are both derived from that histogram. For a continuous column the histogram would be
as large as the column, so a quantile sketch first brackets each split and only values inside the brackets are
counted individually.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
    when,
    zip_with,
)

from tallynet.functions.constants import typed_literal
from tallynet.functions.text import (
    fill_missing,
    finite,
    is_blank,
    is_empty,
    is_finite,
    parse_decimal,
    parse_whole_number,
)
from tallynet.operators.joins import join_lookup
from tallynet.operators.totals import with_running_totals, with_rank
from tallynet.workspace import Measured, materialize_with_metrics

NUM_BUCKETS = 10
MISSING_CODE = -1
QUANTILE_ACCURACY = 1000

# A bracket extends twice the sketch's rank error on each side, so a decile's bracket holds 0.2 percent of the rows.
BRACKET_ACCURACY = 2000

# Sample size for detecting continuous columns, in which at least 90 percent of this many values are distinct.
PROBE_ROWS = 4096


@dataclass(frozen=True)
class FeatureSpec:
    """The feature columns in encoding order. Columns not listed in ``categories`` are numeric.

    Numeric columns are bucketed at exact quantiles, which scans continuous columns twice. Set ``accuracy`` to use
    approximate quantiles instead, computed in a single pass.
    """

    columns: tuple[str, ...]
    categories: tuple[str, ...] = ()
    buckets: int = NUM_BUCKETS
    accuracy: int | None = None

    def __post_init__(self) -> None:
        if unknown := set(self.categories) - set(self.columns):
            raise ValueError(
                f"categories that are not among the features: {sorted(unknown)}"
            )

    @property
    def numeric(self) -> tuple[str, ...]:
        return tuple(column for column in self.columns if column not in self.categories)


@dataclass(frozen=True)
class Encoder:
    """A fitted encoder: splits per numeric column and a ``(column_name, category, code, n)`` lookup table."""

    spec: FeatureSpec
    splits: Mapping[str, Sequence[float]]
    categories: Measured


def _cells(columns: Sequence[str]) -> Column:
    casts_sql = ", ".join(f"CAST(`{column}` AS STRING)" for column in columns)
    return expr(f"CAST(array({casts_sql}) AS ARRAY<STRING>)")


def _column_name(columns: Sequence[str]) -> Column:
    return typed_literal(list(columns), "array<string>")[col("position")].alias(
        "column_name"
    )


def count_raw_values(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return value counts as ``(column_name, text, n)``, so each distinct value only needs to be parsed once."""
    cells = raw_df.select(posexplode(_cells(columns)).alias("position", "text"))
    return (
        cells.groupBy("position", "text")
        .agg(count("*").alias("n"))
        .select(_column_name(columns), "text", "n")
    )


def _with_parsed_number(cells: DataFrame) -> DataFrame:
    # Use two steps, because a single expression would parse the text again for each reference.
    parsed = cells.withColumn("number", parse_decimal(col("text")))
    return parsed.withColumn("number", finite(col("number")))


def _unpivot_numeric_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return _with_parsed_number(
        raw_df.select(posexplode(_cells(columns)).alias("position", "text"))
    )


def profile_numeric_columns(raw_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each column's counts of blank, numeric and unparseable values, and its numeric range."""
    # A zero-count placeholder gives each column a row even if the table is empty.
    placeholders = raw_df.sparkSession.range(1).select(
        explode(typed_literal(list(columns), "array<string>")),
        lit(None).cast("string"),
        lit(0),
    )
    value_counts = (
        _with_parsed_number(count_raw_values(raw_df, columns).union(placeholders))
        .groupBy("column_name", "number", is_blank(col("text")).alias("blank"))
        .agg(F.sum("n").alias("n"))
    )
    return value_counts.groupBy("column_name").agg(
        expr("sum(if(blank, n, 0)) AS blanks"),
        expr("sum(if(number IS NOT NULL, n, 0)) AS numbers"),
        expr("sum(if(number IS NULL AND NOT blank, n, 0)) AS unreadable"),
        count("number").alias("distinct_numbers"),
        F.min("number").alias("lowest"),
        F.max("number").alias("highest"),
    )


def approx_quantiles(
    raw_df: DataFrame,
    columns: Sequence[str],
    buckets: int = NUM_BUCKETS,
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Return quantiles as ``(column_name, k, split_value, is_new)``, with a rank error of at most ``1 / accuracy``.

    Only one sketch per column and task is shuffled. The minimum and maximum are exact.
    """
    numbers = _unpivot_numeric_columns(raw_df, columns)
    # Merging per-task sketches loses some precision, so build them with higher accuracy than requested.
    inner_quantiles = percentile_approx(
        "number", [k / buckets for k in range(1, buckets)], 4 * accuracy
    )
    quantiles = numbers.groupBy("position").agg(
        sort_array(
            concat(array(F.min("number")), inner_quantiles, array(F.max("number")))
        ).alias("quantiles")
    )
    return quantiles.select(
        "*", posexplode("quantiles").alias("k", "split_value")
    ).select(
        _column_name(columns),
        "k",
        "split_value",
        expr("k = 0 OR split_value > get(quantiles, k - 1) AS is_new"),
    )


def compute_exact_splits(
    cells: Measured, buckets: int = NUM_BUCKETS
) -> dict[str, list[float]]:
    """Return the distinct values at ranks ``max(1, ceil(k * n / buckets))`` for each column in a histogram.

    At most ``buckets + 1`` values per column are collected to the driver. Columns without numbers are omitted.
    """
    numbers = cells.where("number IS NOT NULL").select("column_name", "number", "n")
    ranked = with_running_totals(numbers, ["column_name"], ["number"], {"n": col("n")})
    rank = f"greatest(1, (k * n_total + {buckets - 1}) div {buckets})"
    quantiles = ranked.where(
        f"exists(sequence(0, {buckets}), k -> {rank} BETWEEN n_running - n + 1 AND n_running)"
    )
    return _collect_splits(quantiles, "number")


def fit_splits(
    raw_df: DataFrame,
    numeric_columns: Sequence[str],
    buckets: int = NUM_BUCKETS,
    categories: Sequence[str] = (),
    continuous: Sequence[str] | None = None,
) -> tuple[dict[str, list[float]], Measured]:
    """Return the exact splits of ``numeric_columns`` and the histogram ``(column_name, text, n, number)``.

    Splits come from :func:`compute_exact_splits`. The histogram also covers ``categories``. In a ``continuous``
    column, values between two brackets are collapsed to that interval's lower bound, which preserves the ranks inside
    the brackets and each value's bucket. By default continuous columns are detected from a small sample. That choice
    never changes the splits.
    """
    continuous = (
        _detect_continuous_columns(raw_df, numeric_columns)
        if continuous is None
        else continuous
    )
    discrete = [
        column for column in (*numeric_columns, *categories) if column not in continuous
    ]
    histograms = (
        [_with_parsed_number(count_raw_values(raw_df, discrete))]
        if discrete or not continuous
        else []
    )
    brackets = _brackets(raw_df, continuous, buckets) if continuous else {}
    if continuous:
        histograms.append(_count_by_bracket(raw_df, continuous, brackets))
    cells = materialize_with_metrics(reduce(DataFrame.unionByName, histograms))
    splits = compute_exact_splits(
        cells.where(~col("column_name").isin(*categories)), buckets
    )
    # The sketch's error bound rules out a split outside its bracket, but exactness should not depend on that.
    if missed := {
        column
        for column, bounds in brackets.items()
        if set(bounds["beyond"]) & set(splits[column])
    }:
        return fit_splits(
            raw_df,
            numeric_columns,
            buckets,
            categories,
            [c for c in continuous if c not in missed],
        )
    return splits, cells


def _detect_continuous_columns(raw_df: DataFrame, columns: Sequence[str]) -> list[str]:
    if not columns:
        return []
    sample = (
        raw_df.selectExpr(*(f"xxhash64(`{column}`)" for column in columns))
        .limit(PROBE_ROWS)
        .toArrow()
    )
    return [
        name
        for name, hashes in zip(columns, sample.columns)
        if len(pc.unique(hashes)) >= 0.9 * PROBE_ROWS
    ]


def _brackets(
    raw_df: DataFrame, columns: Sequence[str], buckets: int
) -> dict[str, dict[str, list[float]]]:
    """Return the bounds ``[lowest, beyond)`` of each split's bracket, for each column that has numbers."""
    ranks = [
        k / buckets + sign * 2 / BRACKET_ACCURACY
        for sign in (-1, 1)
        for k in range(buckets + 1)
    ]
    sketch = percentile_approx(
        "number", [min(max(rank, 0.0), 1.0) for rank in ranks], BRACKET_ACCURACY
    )
    bounds_df = (
        _unpivot_numeric_columns(raw_df, columns)
        .groupBy("position")
        .agg(sketch.alias("ends"))
        .where("ends IS NOT NULL")
    )
    return {
        columns[position]: {
            "lowest": bounds[: buckets + 1],
            "beyond": [
                math.nextafter(bound, math.inf) for bound in bounds[buckets + 1 :]
            ],
        }
        for position, bounds in bounds_df.collect()
    }


def _count_by_bracket(
    raw_df: DataFrame, columns: Sequence[str], brackets: Mapping[str, Mapping]
) -> DataFrame:
    ordered_brackets = [brackets.get(column) for column in columns]
    bounds = typed_literal(
        ordered_brackets, "array<struct<lowest: array<double>, beyond: array<double>>>"
    )[col("position")]
    number = col("number")
    upper_bound = get(bounds["beyond"], bucketize(number, bounds["lowest"]) - 1)
    clipped = when(number > upper_bound, upper_bound).otherwise(number).alias("number")
    counts = (
        _unpivot_numeric_columns(raw_df, columns)
        .groupBy("position", clipped)
        .agg(count("*").alias("n"))
    )
    return counts.select(
        _column_name(columns), lit(None).cast("string").alias("text"), "n", "number"
    )


def _collect_splits(quantiles: DataFrame, value_column: str) -> dict[str, list[float]]:
    splits: dict[str, set[float]] = {}
    for column, split in quantiles.select("column_name", value_column).collect():
        splits.setdefault(column, set()).add(split)
    return {column: sorted(values) for column, values in splits.items()}


def fit_category_codes(cells: DataFrame) -> DataFrame:
    """Return ``(column_name, category, code, n)``, coded from 0 by descending frequency, ties in code point order."""
    categories = cells.groupBy(
        "column_name", fill_missing(col("text")).alias("category")
    ).agg(F.sum("n").alias("n"))
    ranked = with_rank(categories, ["column_name"], [desc("n"), "category"])
    return ranked.selectExpr(
        "column_name", "category", "CAST(rank - 1 AS INT) AS code", "n"
    )


def bucket_starts(splits: Sequence[float]) -> list[float]:
    """Return the lower bound of every bucket except the first.

    The outer splits are dropped, so out-of-range values fall into the first or last bucket. With exactly two
    splits, the minimum is separated from everything above it.
    """
    return (
        [math.nextafter(splits[0], math.inf)]
        if len(splits) == 2
        else list(splits[1:-1])
    )


def bucketize(number: Column, starts: Column) -> Column:
    """Return the bucket index given :func:`bucket_starts`, or -1 for null inputs and non-finite numbers."""
    bucket_index = array_size(F.filter(starts, lambda start: start <= number))
    return coalesce(when(is_finite(number), bucket_index), lit(MISSING_CODE))


def compute_bucket_sizes(
    raw_df: DataFrame, columns: Sequence[str], buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Return ``(column_name, code, lower_bound, upper_bound, n)`` for exact quantile buckets fitted on ``raw_df``."""
    fitted_splits, cells = fit_splits(raw_df, columns, buckets)
    splits, starts = (
        typed_literal(per_column, "map<string, array<double>>")[col("column_name")]
        for per_column in (
            fitted_splits,
            {column: bucket_starts(values) for column, values in fitted_splits.items()},
        )
    )
    code = bucketize(col("number"), starts).alias("code")
    sizes = cells.frame.groupBy("column_name", code).agg(F.sum("n").alias("n"))
    return sizes.withColumn(
        "splits", when(col("code") != MISSING_CODE, splits)
    ).selectExpr(
        "column_name",
        "code",
        "if(array_size(splits) < 3, array_min(splits), get(splits, code)) AS lower_bound",
        "if(array_size(splits) < 3, array_max(splits), get(splits, code + 1)) AS upper_bound",
        "n",
    )


def fit_encoder(raw_df: DataFrame, spec: FeatureSpec) -> Encoder:
    """Fit quantile splits and category codes. Exact splits share one scan of ``raw_df`` with the categories."""
    if spec.accuracy is None:
        splits, cells = fit_splits(raw_df, spec.numeric, spec.buckets, spec.categories)
        categories = cells.frame.where(col("column_name").isin(*spec.categories))
    else:
        quantiles = approx_quantiles(raw_df, spec.numeric, spec.buckets, spec.accuracy)
        splits = _collect_splits(quantiles, "split_value")
        categories = count_raw_values(raw_df, spec.categories)
    return Encoder(
        spec, splits, materialize_with_metrics(fit_category_codes(categories))
    )


def _numbers(encoder: Encoder) -> Column:
    """Parse all numeric features as one array. Per-column codegen for a wide table would be too large for the JIT."""
    return F.transform(_cells(encoder.spec.numeric), parse_decimal)


def _build_splits_literal(
    encoder: Encoder, transform: Callable[[Sequence[float]], list[float]]
) -> Column:
    splits = map(encoder.splits.get, encoder.spec.numeric)
    return typed_literal(
        [transform(values) if values else None for values in splits],
        "array<array<double>>",
    )


def _reorder_features(spec: FeatureSpec, array_column: str) -> Column:
    """Reorder an array of numeric features followed by categorical features to match ``spec.columns``."""
    input_order = [*spec.numeric, *spec.categories]
    return expr(
        f"array({', '.join(f'{array_column}[{input_order.index(column)}]' for column in spec.columns)})"
    )


def encode(raw_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add a ``features`` array of codes. Missing numbers and categories unseen during fitting are encoded as -1."""
    spec = encoder.spec
    encoded_df = raw_df
    code_columns = []
    for position, column in enumerate(spec.categories):
        name = f"_code{position}"
        codes = encoder.categories.where(col("column_name") == column).select(
            col("category").alias("_category"), col("code").alias(name)
        )
        category = fill_missing(col(f"`{column}`").cast("string"))
        # If the combined lookup table is too large to broadcast, measure each column's codes separately.
        lookup = codes if codes.fits_broadcast else codes.frame
        encoded_df = join_lookup(
            encoded_df.withColumn("_category", category), lookup, ["_category"], "left"
        )
        code_columns.append(name)

    buckets = zip_with(
        _numbers(encoder), _build_splits_literal(encoder, bucket_starts), bucketize
    )
    category_codes = array(
        *(coalesce(name, lit(MISSING_CODE)) for name in code_columns)
    )
    return (
        encoded_df.withColumn("_codes", concat(buckets, category_codes))
        .withColumn("features", _reorder_features(spec, "_codes"))
        .drop("_codes", "_category", *code_columns)
    )


def target_code(column: str) -> Column:
    """Parse the target as a number truncated toward zero, or null. The target is not bucketed."""
    return parse_whole_number(col(f"`{column}`").cast("string"))


def encode_table(raw_df: DataFrame, spec: FeatureSpec, target: str) -> DataFrame:
    """Fit an encoder on all rows and return those with a valid target, adding ``features`` and ``target``."""
    labelled = raw_df.where(target_code(target).isNotNull())
    return encode(labelled, fit_encoder(raw_df, spec)).withColumn(
        "target", target_code(target)
    )


def flag_missing_or_out_of_range(encoded_df: DataFrame, encoder: Encoder) -> DataFrame:
    """Add ``flags`` to the result of :func:`encode`, marking whether each feature is ``missing`` or ``outside``.

    A value is ``outside`` if it is a number out of the fitted range or a category unseen during fitting.
    """
    spec = encoder.spec

    def flag_number(number: Column, bounds: Column) -> Column:
        is_present = is_finite(number).eqNullSafe(True)
        is_out_of_range = bounds.isNull() | ~number.between(bounds[0], bounds[1])
        return struct(
            (~is_present).alias("missing"),
            (is_present & is_out_of_range).alias("outside"),
        )

    def flag_category(column: str) -> Column:
        is_unseen = col("features")[spec.columns.index(column)] == MISSING_CODE
        return struct(
            is_empty(col(f"`{column}`").cast("string")).alias("missing"),
            is_unseen.alias("outside"),
        )

    fitted_ranges = _build_splits_literal(
        encoder, lambda splits: [splits[0], splits[-1]]
    )
    numeric_flags = zip_with(_numbers(encoder), fitted_ranges, flag_number)
    flagged = encoded_df.withColumn(
        "_flags", concat(numeric_flags, array(*map(flag_category, spec.categories)))
    )
    return flagged.withColumn("flags", _reorder_features(spec, "_flags")).drop("_flags")
