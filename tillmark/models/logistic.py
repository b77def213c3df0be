"""Logistic regression models that are fitted with MLlib, stored as a table and scored in SQL."""

import math
from collections.abc import Mapping
from dataclasses import asdict, dataclass
from typing import Self

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

# Task completion order affects the last digits of a fit. Rounding makes reruns reproducible.
_DECIMALS = 6

# Minimal regularisation to keep the fit finite under collinearity or perfect separation.
_L2_PENALTY = 1e-4


@dataclass(frozen=True)
class Term:
    """A feature's name, SQL expression, training mean and log-odds coefficient."""

    name: str
    formula: str
    mean: float
    coefficient: float

    @property
    def effect(self) -> str:
        """SQL for the feature's contribution to a row's log-odds, relative to the average row."""
        return f"{self.coefficient}D * (({self.formula}) - ({self.mean}D))"


@dataclass(frozen=True)
class LogisticModel:
    """Baseline log-odds at the feature means, feature terms, and used and excluded row counts."""

    baseline: float
    terms: tuple[Term, ...]
    examples: int
    left_out: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        features: Mapping[str, str],
        label_expr: str,
        filter_expr: str = "true",
    ) -> Self:
        """Fit a model on materialised `examples`, using named SQL `features` and a label in [0, 1].

        Rows that fail `filter_expr` are excluded and counted. If the remaining rows all have the
        same label, the result is a smoothed intercept-only model.
        """
        feature_exprs = [f"double({expr}) AS {name}" for name, expr in features.items()]
        train_df = examples.where(filter_expr).selectExpr(
            f"double({label_expr}) AS label", *feature_exprs
        )
        [(count, label_sum, label_varies, *means)] = train_df.selectExpr(
            "count(*)",
            "coalesce(sum(label), 0)",
            "min(label) < max(label)",
            *[f"coalesce(avg({name}), 0)" for name in features],
        ).collect()
        if label_varies:
            vectors = train_df.select(
                "label", array_to_vector(array(*features)).alias("features")
            )
            model = GeneralizedLinearRegression(
                family="binomial", regParam=_L2_PENALTY
            ).fit(vectors)
            coefficients = model.coefficients.toArray().tolist()
            baseline = model.intercept + float(model.coefficients.dot(means))
        else:
            coefficients = [0.0] * len(features)
            baseline = math.log((label_sum + 0.5) / (count - label_sum + 0.5))
        terms = [
            Term(name, expr, round(mean, _DECIMALS), round(coefficient, _DECIMALS))
            for (name, expr), mean, coefficient in zip(
                features.items(), means, coefficients
            )
        ]
        return cls(
            round(baseline, _DECIMALS), tuple(terms), count, examples.count() - count
        )

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model from a DataFrame produced by `as_table`."""
        [row] = table.collect()
        return cls(
            **row.asDict()
            | {"terms": tuple(Term(**term.asDict()) for term in row.terms)}
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single-row DataFrame."""
        return spark.createDataFrame(pa.Table.from_pylist([asdict(self)]))

    @property
    def probability(self) -> str:
        """SQL for the predicted probability."""
        log_odds = " + ".join(
            [f"{self.baseline}D", *(term.effect for term in self.terms)]
        )
        return f"(1 / (1 + exp(-({log_odds}))))"
