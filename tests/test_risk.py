"""The risk model recovers a known signal on held-out made-up cases."""

import random

from pyspark.sql import functions as F

from caselens.plans import preset as P
from caselens.plans import risk


def synthetic_cases(spark, n, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        age = rng.randint(1, 95)
        icu = rng.random() < 0.3
        flags = [rng.random() < 0.15 for _ in P.COMORBIDITIES]
        logit = -3.0 + 2.0 * icu + 0.04 * (age - 50) + 0.5 * sum(flags)
        p = 1 / (1 + 2.718281828 ** (-logit))
        died = rng.random() < p
        rows.append((f"k{seed}-{i}", "SRAG por covid-19", age, "3", icu,
                     "Óbito" if died else "Cura", *flags))
    schema = ("nu_notific string, classi_fin string, nu_idade_n int, tp_idade string, uti boolean, "
              "evolucao string, " + ", ".join(f"{c} boolean" for c in P.COMORBIDITIES))
    return spark.createDataFrame(rows, schema)


def auc(scored):
    pairs = [(r.risk_of_death, r.died) for r in scored.select("risk_of_death", "died").collect()]
    pos = [s for s, d in pairs if d]
    neg = [s for s, d in pairs if not d]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_held_out_auc_beats_chance(spark):
    model = risk.fit(risk.design(synthetic_cases(spark, 3000, 1)))
    held_out = model.score(risk.design(synthetic_cases(spark, 800, 2)))
    assert auc(held_out) > 0.75
    coef = model.coefficients()
    assert coef["icu"] > 1.0 and all(coef[c] > 0 for c in P.COMORBIDITIES[:3])


def test_death_risk_scores_every_covid_case(spark):
    cases = synthetic_cases(spark, 500, 3).withColumn(
        "evolucao", F.when(F.col("nu_notific").endswith("7"), None).otherwise(F.col("evolucao")))
    out = risk.death_risk(cases)
    assert out.count() == 500
    assert out.filter("risk_of_death < 0 OR risk_of_death > 1 OR risk_of_death IS NULL").count() == 0
