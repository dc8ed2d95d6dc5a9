"""Risk of death of hospitalised COVID-19 cases, learned with logistic regression.

Features are the case's age band (two indicators, elderly as reference), the ten
comorbidity flags and intensive care; the label is death from the disease. The
model is fitted with Spark ML, whose optimiser sums gradients with a tree
aggregate over the partitions, so training scales with the cluster; scoring is a
projection. Cases without a known outcome are scored but not used for fitting.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.plans import preset as P
from caselens.plans import reports as R

FEATURES = ("band_pediatrico", "band_adulto", *P.COMORBIDITIES, "icu")


def design(cases: DataFrame) -> DataFrame:
    """COVID-19 cases with their feature columns (doubles), label and group labels."""
    covid = R.covid_cases(cases)
    band = R.risk_group()
    cols = [F.col(P.KEY), band.alias("grupo_risco"), R.comorbidity_bucket().alias("n_comorbidades"),
            R.icu().alias("uti"),
            F.when(F.col("evolucao").isNull(), F.lit(None)).otherwise(R.died()).alias("died"),
            (band == "pediatrico").cast("double").alias("band_pediatrico"),
            (band == "adulto").cast("double").alias("band_adulto")]
    cols += [F.coalesce(F.col(c), F.lit(False)).cast("double").alias(c) for c in P.COMORBIDITIES]
    cols.append(R.icu().cast("double").alias("icu"))
    return covid.select(*cols)


@dataclass(frozen=True)
class RiskModel:
    model: LogisticRegressionModel

    def coefficients(self) -> dict[str, float]:
        out = dict(zip(FEATURES, self.model.coefficients.toArray().tolist()))
        out["intercept"] = float(self.model.intercept)
        return out

    def score(self, table: DataFrame) -> DataFrame:
        """Add ``risk_of_death`` (probability) to a design table."""
        assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(table)
        scored = self.model.transform(assembled)
        return scored.withColumn("risk_of_death", vector_to_array("probability")[1]).drop(
            "features", "rawPrediction", "probability", "prediction")


def fit(table: DataFrame, reg_param: float = 1e-4, max_iter: int = 100) -> RiskModel:
    """Fit on cases with a known outcome."""
    labelled = table.filter(F.col("died").isNotNull()).withColumn("label", F.col("died").cast("double"))
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(labelled)
    lr = LogisticRegression(featuresCol="features", labelCol="label", regParam=reg_param,
                            maxIter=max_iter, standardization=False)
    return RiskModel(lr.fit(assembled))


def death_risk(cases: DataFrame, reg_param: float = 1e-4) -> DataFrame:
    """Every COVID-19 case with its modelled risk of death."""
    table = design(cases)
    model = fit(table, reg_param)  # the optimiser caches its own training instances
    out = model.score(table).select(P.KEY, "grupo_risco", "n_comorbidades", "uti", "died", "risk_of_death")
    return out
