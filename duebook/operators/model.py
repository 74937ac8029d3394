"""The repayment model: logistic regression, fitted by MLlib and applied as a column expression."""

from __future__ import annotations

import json
import logging
import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.errors import UnsupportedOperationException
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    greatest,
    isnull,
    lit,
    log1p,
    lower,
    stddev_pop,
    struct,
    trim,
    try_element_at,
    when,
    zeroifnull,
)

from duebook.errors import NoModelError
from duebook.functions.logic import all_not_null
from duebook.operators.frames import constant_table, unpivot_cases

log = logging.getLogger(__name__)

LABEL_COLUMN = "outcome_repaid"
INTERCEPT = "intercept"
MAX_ITERATIONS = 100
# L2 penalty for fits with categorical features, equivalent to a zero-mean normal prior with this precision.
RIDGE_PENALTY = 1.0
TOLERANCE = 1e-8
# Further digits depend on task completion order. Rounding them off makes the fit reproducible.
SIGNIFICANT_DIGITS = 11
# Dropping a larger fraction of the rows usually means that an entire history source is missing a feature.
TOLERATED_LOSS = 0.1

COEFFICIENT_SCHEMA = "term string, estimate double, std_error double, z_value double, p_value double, rows_used bigint"


@dataclass(frozen=True)
class Feature:
    """A numeric column or, with ``level``, an indicator for that categorical value, ignoring case and padding.

    ``fill`` is used to impute missing values. Without it, a row missing the feature gets a null probability.
    """

    column: str
    level: str | None = None
    fill: float | None = None

    @property
    def name(self) -> str:
        return self.column if self.level is None else f"{self.column}={self.level}"

    def value(self) -> Column:
        """Return the value of a numeric feature, imputed with ``fill`` if set."""
        value = col(self.column).cast("double")
        return value if self.fill is None else coalesce(value, lit(self.fill))


BASE_FEATURES = (Feature("balance_amount"), Feature("debt_ratio"))
# Only loan histories have the two extra features, so fitting on them drops the rows from every other source.
EXTENDED_FEATURES = (*BASE_FEATURES, Feature("days_past_due"), Feature("risk_flag"))


@dataclass(frozen=True)
class LogisticModel:
    """An intercept and one coefficient per feature. ``converged`` is false if the fit hit the iteration limit."""

    intercept: float
    features: tuple[Feature, ...]
    coefficients: tuple[float, ...]
    converged: bool = True

    def log_odds(self) -> Column:
        terms, level_weights = [], defaultdict(dict)
        for feature, weight in zip(self.features, self.coefficients, strict=True):
            if feature.level is None:
                terms.append(weight * feature.value())
            else:
                level_weights[feature.column][feature] = weight
        return sum(
            [*terms, *(_category_effect(*item) for item in level_weights.items())],
            lit(float(self.intercept)),
        )

    def probability(self) -> Column:
        """Return the probability of repayment; null where a feature is missing."""
        return 1 / (1 + exp(-self.log_odds()))

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=2)

    @classmethod
    def from_json(cls, text: str) -> LogisticModel:
        payload = json.loads(text)
        features = tuple(Feature(**fields) for fields in payload["features"])
        return cls(
            payload["intercept"],
            features,
            tuple(payload["coefficients"]),
            payload.get("converged", True),
        )


# Default model for scoring jobs that are not given a trained one.
STANDARD_MODEL = LogisticModel(1.2, BASE_FEATURES, (-0.00015, -1.5))


@dataclass(frozen=True)
class FitResult:
    """A fitted model and its training statistics. ``estimates`` and ``std_errors`` omit constant features."""

    model: LogisticModel
    estimates: dict[str, float]
    std_errors: dict[str, float]
    rows_used: int
    rows_dropped: int
    rows_repaid: int

    def coefficient_rows(self) -> list[tuple]:
        """Return one ``COEFFICIENT_SCHEMA`` row per term, with Wald statistics; all null for a constant feature."""
        rows = []
        for term in (INTERCEPT, *(feature.name for feature in self.model.features)):
            estimate = self.estimates.get(term)
            std_error = self.std_errors.get(term)
            z_value = estimate / std_error if std_error else None
            p_value = math.erfc(abs(z_value) / math.sqrt(2)) if std_error else None
            rows.append((term, estimate, std_error, z_value, p_value, self.rows_used))
        return rows

    def coefficient_table(self, spark: SparkSession) -> DataFrame:
        return constant_table(spark, self.coefficient_rows(), COEFFICIENT_SCHEMA)

    @property
    def null_deviance(self) -> float:
        """-2 times the log-likelihood of the intercept-only model."""
        class_counts = (self.rows_repaid, self.rows_used - self.rows_repaid)
        return -2 * sum(
            count * math.log(count / self.rows_used) for count in class_counts
        )


def fit_repayment_model(
    df: DataFrame,
    features: Sequence[Feature] = BASE_FEATURES,
    fill_missing: bool = False,
    categorical_cols: Sequence[str] = (),
    max_iterations: int = MAX_ITERATIONS,
) -> FitResult:
    """Fit the complete labelled rows by maximum likelihood. Raises ``NoModelError`` unless both classes are present.

    Constant features are excluded from the fit and get zero weight. Every level of ``categorical_cols``, however
    rare, gets its own coefficient; a ridge penalty then keeps those finite, and there are no standard errors. With
    ``fill_missing``, the model imputes missing values with the training mean when scoring.
    """
    feature_cols = [f"x{index}" for index in range(len(features))]
    values = (
        feature.value().alias(name) for feature, name in zip(features, feature_cols)
    )
    label = col(LABEL_COLUMN).cast("double").alias("label")
    train_df = (
        df.select(label, *values, *categorical_cols)
        .where(all_not_null("label"))
        .persist()
    )
    try:
        stats = _compute_feature_stats(train_df, feature_cols)
        if not 0 < stats.repaid < stats.used:
            raise NoModelError(
                f"a model needs both outcomes, but {stats.repaid} of {stats.used} complete rows are repaid",
                rows_used=stats.used,
                rows_dropped=stats.dropped,
            )
        varying_terms = {
            name: feature.name
            for name, feature in zip(feature_cols, features)
            if stats[name].varies
        }
        level_counts = _count_levels(train_df.dropna(), categorical_cols)
        estimates, std_errors, converged = _estimate_coefficients(
            train_df.dropna(), varying_terms, list(level_counts), stats, max_iterations
        )
    finally:
        train_df.unpersist()
    if not converged:
        log.warning(
            "the fit did not converge; a feature may separate the two outcomes completely"
        )

    means = [
        *(stats[name].mean for name in feature_cols),
        *(count / stats.used for count in level_counts.values()),
    ]
    features = [*features, *level_counts]
    if fill_missing:
        features = [
            replace(feature, fill=_round_significant(mean))
            for feature, mean in zip(features, means)
        ]
    weights = tuple(estimates.get(feature.name, 0.0) for feature in features)
    model = LogisticModel(estimates[INTERCEPT], tuple(features), weights, converged)
    fit = FitResult(
        model, estimates, std_errors, stats.used, stats.dropped, stats.repaid
    )
    too_many_dropped = stats.dropped > TOLERATED_LOSS * (stats.used + stats.dropped)
    log_level = logging.WARNING if too_many_dropped else logging.INFO
    log.log(
        log_level,
        "fitted %d rows; dropped %d as incomplete",
        fit.rows_used,
        fit.rows_dropped,
    )
    for row in fit.coefficient_rows():
        log.info("%s: estimate %s, standard error %s, z %s, p %s", *row[:5])
    return fit


def compare_fits(
    df: DataFrame, feature_sets: dict[str, Sequence[Feature]]
) -> DataFrame:
    """Fit each named feature set to its complete rows and report its deviances, AIC and dropped row count."""

    def compute_fit_stats(features: Sequence[Feature]) -> tuple:
        try:
            fit = fit_repayment_model(df, features)
        except NoModelError as error:
            return (error.rows_used, error.rows_dropped, None, None, None, None)
        num_rows = fit.rows_used
        deviance = residual_deviance(df, fit.model)
        num_terms = len(fit.estimates)
        return (
            num_rows,
            fit.rows_dropped,
            fit.null_deviance,
            deviance,
            num_rows - num_terms,
            deviance + 2 * num_terms,
        )

    return constant_table(
        df.sparkSession,
        [
            (name, *compute_fit_stats(features))
            for name, features in feature_sets.items()
        ],
        "model_name string, rows_used bigint, rows_dropped bigint, null_deviance double, residual_deviance double, "
        "df_residual bigint, aic double",
    )


def residual_deviance(df: DataFrame, model: LogisticModel) -> float:
    """Return -2 times the log-likelihood of the complete rows, in a numerically stable form that cannot overflow."""
    log_odds_against_outcome = (1 - 2 * col(LABEL_COLUMN)) * model.log_odds()
    loss = greatest(log_odds_against_outcome, lit(0.0)) + log1p(
        exp(-F.abs(log_odds_against_outcome))
    )
    return 2 * df.agg(F.sum(loss)).first()[0]


def _count_levels(df: DataFrame, categorical_cols: Sequence[str]) -> dict[Feature, int]:
    """Count the rows for each level of the categorical columns. Returns one entry per coefficient to be fitted."""
    if not categorical_cols:
        return {}
    levels_df = unpivot_cases(
        df,
        "category",
        {name: {"level": _normalize_category(name)} for name in categorical_cols},
    )
    return {
        Feature(*key): count
        for *key, count in sorted(
            levels_df.groupBy("category", "level").count().collect()
        )
    }


def _category_effect(column: str, weights: dict[Feature, float]) -> Column:
    """Return a categorical column's log-odds contribution using a single map lookup. Unseen levels contribute zero."""
    weights_json = json.dumps(
        {feature.level: weight for feature, weight in weights.items()}
    )
    weight_map = F.from_json(lit(weights_json), "map<string, double>")
    can_impute = all(feature.fill is not None for feature in weights)
    imputed = (
        sum(weight * feature.fill for feature, weight in weights.items())
        if can_impute
        else None
    )
    return when(isnull(column), imputed).otherwise(
        zeroifnull(try_element_at(weight_map, _normalize_category(column)))
    )


def _round_significant(value: float) -> float:
    return float(f"{value:.{SIGNIFICANT_DIGITS}g}")


def _normalize_category(column: str) -> Column:
    return lower(trim(column))


def _compute_feature_stats(train_df: DataFrame, feature_cols: Sequence[str]) -> Row:
    """Compute row counts and each feature's mean and standard deviation over the complete rows."""
    is_complete = all_not_null(*train_df.columns)

    def summarise_feature(name: str) -> Column:
        value = when(is_complete, col(name))
        varies = (F.min(value) < F.max(value)).alias("varies")
        return struct(
            varies, avg(value).alias("mean"), stddev_pop(value).alias("deviation")
        ).alias(name)

    return train_df.agg(
        count_if(is_complete).alias("used"),
        count_if(~is_complete).alias("dropped"),
        count_if(is_complete & (col("label") == 1)).alias("repaid"),
        *map(summarise_feature, feature_cols),
    ).first()


def _estimate_coefficients(
    train_df: DataFrame,
    terms: dict[str, str],
    levels: Sequence[Feature],
    stats: Row,
    max_iterations: int,
) -> tuple[dict, dict, bool]:
    """Return estimates and standard errors by term, and a convergence flag. ``terms`` maps columns to term names."""
    if not terms and not levels:
        unpaid = stats.used - stats.repaid
        return (
            {INTERCEPT: math.log(stats.repaid / unpaid)},
            {INTERCEPT: math.sqrt(1 / stats.repaid + 1 / unpaid)},
            True,
        )

    # Scale features: MLlib stops once no coefficient changes by the tolerance, which is too early for large values.
    scales = {term: stats[column].deviation for column, term in terms.items()}
    scaled = array(
        *(col(column) / scales[term] for column, term in terms.items())
    ).cast("array<double>")
    features_df = train_df.withColumn("features", array_to_vector(scaled))
    scales |= dict.fromkeys([*(level.name for level in levels), INTERCEPT], 1.0)

    def unscale(values: Sequence[float]) -> dict[str, float]:
        return {
            term: _round_significant(value / scale)
            for (term, scale), value in zip(scales.items(), values, strict=True)
        }

    if levels:
        ridge = LogisticRegression(
            regParam=RIDGE_PENALTY / stats.used, standardization=False, tol=TOLERANCE
        )
        fitted = ridge.setMaxIter(max_iterations).fit(
            _with_indicators(features_df, levels)
        )
        converged = fitted.summary.totalIterations < max_iterations
        return (
            unscale([*fitted.coefficients.toArray(), fitted.intercept]),
            {},
            converged,
        )

    fitted = GeneralizedLinearRegression(
        family="binomial", maxIter=max_iterations, tol=TOLERANCE
    ).fit(features_df)
    estimates = unscale([*fitted.coefficients.toArray(), fitted.intercept])
    converged = fitted.summary.numIterations < max_iterations
    try:
        return estimates, unscale(fitted.summary.coefficientStandardErrors), converged
    except UnsupportedOperationException:
        log.warning(
            "some features are linear combinations of others, so the fit has no standard errors"
        )
        return estimates, {}, converged


def _with_indicators(df: DataFrame, levels: Sequence[Feature]) -> DataFrame:
    """Append one-hot indicators to ``features``. They are sparse, so row size does not grow with the level count."""
    categorical_cols = dict.fromkeys(level.column for level in levels)
    tokens = array(
        *(
            concat(lit(f"{name}="), _normalize_category(name))
            for name in categorical_cols
        )
    )
    encoder = CountVectorizerModel.from_vocabulary(
        [level.name for level in levels], "held", "indicators"
    )
    encoded = encoder.transform(
        df.select("label", col("features").alias("numbers"), tokens.alias("held"))
    )
    return VectorAssembler(
        inputCols=["numbers", "indicators"], outputCol="features"
    ).transform(encoded)
