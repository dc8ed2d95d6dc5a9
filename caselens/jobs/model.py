"""Risk-of-death model over the hospitalised COVID-19 cases of the current feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from caselens.jobs.common import raw
from caselens.plans import preset as P
from caselens.plans.cases import case_frame
from caselens.plans.risk import death_risk

MODEL_COLUMNS = ("classi_fin", "nu_idade_n", "tp_idade", "uti", "evolucao", *P.COMORBIDITIES)


def death_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the model on cases with a known outcome and score every case."""
    return death_risk(case_frame(raw(spark, data_dir), MODEL_COLUMNS))
