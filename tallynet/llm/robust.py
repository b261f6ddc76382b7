"""Minimum covariance determinant (MCD) estimation for any number of groups, using only Spark built-ins.

The search follows Rousseeuw and Van Driessen (1999): a concentration step (C-step) refits on the fraction of points
closest to the current estimate, which never increases the determinant. Each step is one aggregation over all groups.
Moments are summed map-side into narrow distance bins, and each group's bins are then accumulated in order of distance.
No task has to sort or hold a whole group, and the estimates stay in a table.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    expr,
    lit,
    log,
    min_by,
    sequence,
    struct,
    when,
)

from tallynet.operators.joins import join_lookup
from tallynet.workspace import (
    Measured,
    materialize_with_metrics,
    delete_scratch_tables,
    scratch_table,
)

_BINS_PER_LOG_UNIT = 16
_REWEIGHTING_QUANTILE = 0.975
_CONVERGENCE_TOLERANCE = 0.02
_ESTIMATES_PER_FILE = 5000


@dataclass(frozen=True)
class RobustFit:
    """MCD estimator for feature columns ``x0, x1, ...``, one per entry in ``floors``, grouped by ``keys``.

    The square of each floor is added to that feature's variance. This sets the scale below which differences are
    negligible, and keeps the covariance matrix invertible when a feature is nearly constant.
    """

    keys: Sequence[str]
    floors: Sequence[float]
    support: float = 0.75

    def estimates(self, points: DataFrame, prior_points: float = 0) -> Measured:
        """Return the keys, ``points`` count, means ``m<i>`` and Cholesky factor ``l<i>_<j>`` of each group.

        Each group's :meth:`least_determinant` estimate is refitted on the points inside its 97.5% ellipsoid. With
        ``prior_points``, the keys form a hierarchy: every key prefix, including the empty one, is also fitted, and each
        estimate is shrunk toward its parent. The weights are the squares of its ``points`` and of ``prior_points``;
        otherwise a single outlier in a small group could inflate the covariance enough to mask itself.
        """
        if not prior_points:
            return materialize_with_metrics(self._factorised(self._reweighted(points)))
        # As in a rollup, keys that a level does not group by are set to null.
        level = explode(sequence(lit(0), lit(len(self.keys)))).alias("level")
        rollup_keys = {
            key: when(col("level") > i, col(key)) for i, key in enumerate(self.keys)
        }
        rollup_points = scratch_table(
            points.select("*", level).withColumns(rollup_keys).distinct()
        )
        fitted = materialize_with_metrics(
            replace(self, keys=[*self.keys, "level"])._reweighted(rollup_points)
        )
        delete_scratch_tables(rollup_points)

        estimate_cols = [
            name
            for name in fitted.frame.columns
            if name not in (*self.keys, "level", "points")
        ]
        shrunk = fitted.frame.where("level = 0")
        weight = 1 / (1 + F.pow(prior_points / col("points"), 2))
        for level in range(len(self.keys)):
            join_keys = ["level", *self.keys[:level]]
            parents = shrunk.withColumn("level", col("level") + 1).select(
                *join_keys, struct(*estimate_cols).alias("above")
            )
            children = join_lookup(
                fitted.frame, replace(fitted, frame=parents), join_keys
            )
            weighted_averages = {
                name: weight * col(name) + (1 - weight) * col("above")[name]
                for name in estimate_cols
            }
            shrunk = children.withColumns(weighted_averages).drop("above")
        return materialize_with_metrics(self._factorised(shrunk.drop("level")))

    def least_determinant(self, points: DataFrame) -> DataFrame:
        """Return each group's raw MCD estimate, fitted on the ``support`` fraction of points with the least scatter.

        C-steps run from two initial estimates, the sample moments and the quartiles, until the determinant decreases by
        less than 2%. The floors bound it from below, which guarantees convergence. The result with the smaller
        determinant is returned.
        """
        group_cols = [*self.keys, "start"]
        is_improving = col("earlier") - col("log_det") >= _CONVERGENCE_TOLERANCE
        active = materialize_with_metrics(
            self._starts(points).withColumn("log_det", lit(math.inf)), scratch_table
        )
        num_files = 1 + active.rows // _ESTIMATES_PER_FILE
        converged = []
        while not converged or active.metrics["falling"]:
            refitted = self._concentrated(points, active, group_cols).coalesce(
                num_files
            )
            step = materialize_with_metrics(
                refitted, scratch_table, falling=count_if(is_improving)
            )
            converged.append(step.frame.where(~is_improving))
            active = step.where(is_improving)
        estimate_cols = [name for name in active.frame.columns if name not in self.keys]
        best_estimate = min_by(
            struct(*estimate_cols), struct(F.round("log_det", 9), "start")
        ).alias("best")
        return (
            reduce(DataFrame.union, converged)
            .groupBy(*self.keys)
            .agg(best_estimate)
            .select(*self.keys, "best.*")
        )

    def _reweighted(self, points: DataFrame) -> DataFrame:
        points_with_estimates = join_lookup(
            points, self.least_determinant(points), self.keys
        )
        inliers = points_with_estimates.where(
            self.squared_distance() <= self.radius(_REWEIGHTING_QUANTILE)
        )
        sums = inliers.groupBy(*self.keys, "points").agg(*self._sums())
        return self._centred(
            sums, self._consistency(_REWEIGHTING_QUANTILE), [*self.keys, "points"]
        )

    def squared_distance(self) -> Column:
        """Compute the squared Mahalanobis distance of a point joined to its estimate, using forward substitution."""
        whitened = []
        for i in range(len(self.floors)):
            solved_terms = "".join(f" - l{i}_{j} * {whitened[j]}" for j in range(i))
            whitened.append(f"((x{i} - m{i}{solved_terms}) / l{i}_{i})")
        return expr(" + ".join(f"pow({term}, 2)" for term in whitened))

    def radius(self, probability: float) -> float:
        """Return the squared distance that encloses ``probability`` of a normal distribution (chi-square quantile)."""
        low, high = 0.0, 1000.0
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (
                (middle, high)
                if _chi_square_cdf(middle, len(self.floors)) < probability
                else (low, middle)
            )
        return high

    def _consistency(self, fraction: float) -> float:
        """Return the factor that corrects the covariance of a normal distribution truncated to its central ``fraction``."""
        return fraction / _chi_square_cdf(self.radius(fraction), len(self.floors) + 2)

    def _cells(self) -> list[tuple[int, int]]:
        return [(i, j) for i in range(len(self.floors)) for j in range(i + 1)]

    def _moments(self) -> dict[str, str]:
        first_moments = {f"s{i}": f"x{i}" for i in range(len(self.floors))}
        return (
            {"n": "1D"}
            | first_moments
            | {f"s{i}_{j}": f"x{i} * x{j}" for i, j in self._cells()}
        )

    def _sums(self) -> list[Column]:
        return [
            expr(f"sum({term}) AS {name}") for name, term in self._moments().items()
        ]

    def _starts(self, points: DataFrame) -> DataFrame:
        # Round to a tenth of the floor to bound the size of the histogram Spark builds for exact quartiles.
        quartiles = [
            expr(
                f"percentile(rint(x{i} / {floor / 10}D) * {floor / 10}D, array(0.25, 0.5, 0.75)) AS q{i}"
            )
            for i, floor in enumerate(self.floors)
        ]
        group_stats = points.groupBy(*self.keys).agg(*self._sums(), *quartiles)
        quartile_moments = {"n": "1D"} | {
            f"s{i}": f"q{i}[1]" for i in range(len(self.floors))
        }
        for i, j in self._cells():
            quartile_moments[f"s{i}_{j}"] = f"q{i}[1] * q{j}[1]" + (
                f" + pow((q{i}[2] - q{i}[0]) / 1.349, 2)" if i == j else ""
            )
        sample_sql = ", ".join(quartile_moments)
        quartile_sql = ", ".join(
            f"{value} AS {name}" for name, value in quartile_moments.items()
        )
        initial_sql = f"inline(array(struct(0 AS start, {sample_sql}), struct(1 AS start, {quartile_sql})))"
        initial_moments = group_stats.selectExpr(*self.keys, "n AS points", initial_sql)
        return self._factorised(
            self._centred(initial_moments, 1.0, [*self.keys, "start", "points"])
        )

    def _concentrated(
        self, points: DataFrame, current_estimates: Measured, group_cols: list[str]
    ) -> DataFrame:
        distance_bin = F.floor(
            log(self.squared_distance() + 1e-3) * _BINS_PER_LOG_UNIT
        ).alias("ring")
        passthrough_aggs = [
            F.max("points").alias("points"),
            F.max("log_det").alias("log_det"),
        ]
        bins = (
            join_lookup(points, current_estimates, self.keys)
            .groupBy(*group_cols, distance_bin)
            .agg(*passthrough_aggs, *self._sums())
        )
        preceding_count = (
            f"sum(n) OVER (PARTITION BY {', '.join(group_cols)} ORDER BY ring) - n"
        )
        weighted = bins.selectExpr(
            "*",
            f"greatest(0, least(1, ({self.support} * points - ({preceding_count})) / n)) AS weight",
        )
        sums = weighted.groupBy(*group_cols).agg(
            *passthrough_aggs,
            *(expr(f"sum(weight * {s}) AS {s}") for s in self._moments()),
        )
        sums = sums.withColumnRenamed("log_det", "earlier")
        return self._factorised(
            self._centred(
                sums,
                self._consistency(self.support),
                [*group_cols, "points", "earlier"],
            )
        )

    def _centred(
        self, sums: DataFrame, scale: float, passthrough_cols: list[str]
    ) -> DataFrame:
        """Convert moment sums to means ``m<i>`` and scaled covariances ``c<i>_<j>``."""
        means = (f"s{i} / n AS m{i}" for i in range(len(self.floors)))
        covariances = (
            f"{scale}D * (s{i}_{j} / n - s{i} / n * (s{j} / n)) AS c{i}_{j}"
            for i, j in self._cells()
        )
        return sums.selectExpr(*passthrough_cols, *means, *covariances)

    def _factorised(self, df: DataFrame) -> DataFrame:
        """Replace the covariances with their Cholesky factor, computed column by column, and their log determinant."""
        num_features = len(self.floors)
        for j, floor in enumerate(self.floors):
            residuals = [
                f"c{i}_{j}" + "".join(f" - l{i}_{k} * l{j}_{k}" for k in range(j))
                for i in range(j, num_features)
            ]
            pivot = f"sqrt({residuals[0]} + {floor**2}D)"
            below_diagonal = (
                f"({value}) / {pivot} AS l{i}_{j}"
                for i, value in enumerate(residuals[1:], j + 1)
            )
            df = df.selectExpr("*", f"{pivot} AS l{j}_{j}", *below_diagonal)
        log_det = " + ".join(f"2 * ln(l{i}_{i})" for i in range(num_features))
        return df.selectExpr("*", f"{log_det} AS log_det").drop(
            *(f"c{i}_{j}" for i, j in self._cells())
        )


def _chi_square_cdf(value: float, degrees_of_freedom: int) -> float:
    """Evaluate the chi-square CDF using the power series of the incomplete gamma function."""
    half_value = value / 2
    shapes = (degrees_of_freedom / 2 + k for k in range(int(value) + 100))
    return sum(
        math.exp(shape * math.log(half_value) - half_value - math.lgamma(shape + 1))
        for shape in shapes
    )
