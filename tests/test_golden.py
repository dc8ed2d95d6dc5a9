"""The fifteen-row golden feed: curation, both reports and the post-load checks."""

import pytest
from pyspark.sql import functions as F

from caselens.operators.dedup import deduplicate
from caselens.plans import curate as X
from caselens.plans import preset as P
from caselens.plans import reports as R

M = "261160"
# row_id, nu_notific, hospital, classi_fin, co_mun_res, tp_idade, nu_idade_n, uti, evolucao, flags set to '1'
GOLDEN = [
    (1, "A1", "1", "5", M, "3", "16", "1", "1", ()),
    (2, "A2", "1", "5", M, "2", "30", "2", "1", ("diabetes",)),
    (3, "A3", "1", "5", " 261160 ", "3", "17", "9", "2", ("diabetes", "renal")),
    (4, "A4", "1", "5", M, "3", "59", "1", "3", ()),
    (5, "A5", "1", "5", M, "3", "60", "1", "2", ("cardiopati", "diabetes", "renal")),
    (6, "A6", "1", "5", M, "3", "x", None, "9", ("cardiopati", "diabetes", "renal", "obesidade")),
    (7, "A7", "1", "5", M, None, "5", "2", "1", ("asma",)),
    (8, "A8", "1", "5", "999999", "3", "40", "1", "2", ("hepatica",)),
    (9, "A9", "1", "1", M, "3", "40", "1", "2", ()),
    (10, "B1", "2", "5", M, "3", "40", "2", "1", ()),
    (11, "B1", "1", "5", M, "3", "40", "2", "1", ()),
    (12, "B2", " 1", "5", M, "3", "40", "2", "1", ()),
    (13, "a9 ", "1", "4", M, "3", "40", "2", "1", ()),
    (14, None, "1", "4", M, "3", "40", "2", "1", ()),
    (15, None, "1", "4", M, "3", "40", "2", "1", ()),
]
OTHER_FLAGS = [f for f in P.FLAGS if f not in ("hospital", "uti")]


@pytest.fixture(scope="module")
def golden(spark):
    rows = []
    for row_id, key, hosp, cf, mun, unit, age, uti, evo, set_flags in GOLDEN:
        flags = ["1" if f in set_flags else "2" for f in OTHER_FLAGS]
        rows.append((row_id, key, hosp, cf, mun, unit, age, uti, evo, *flags, None, None, None, None))
    cols = (["ROW_ID long", "NU_NOTIFIC string", "HOSPITAL string", "CLASSI_FIN string", "CO_MUN_RES string",
             "TP_IDADE string", "NU_IDADE_N string", "UTI string", "EVOLUCAO string"]
            + [f"{f.upper()} string" for f in OTHER_FLAGS]
            + ["OBES_IMC string", "CS_SEXO string", "CS_RACA string", "CS_ESCOL_N string"])
    return spark.createDataFrame(rows, ", ".join(cols))


def first_row_id(df):
    return [F.col("row_id").asc()]


@pytest.fixture(scope="module")
def curated_rows(golden):
    spec = X.CurationSpec()
    df = X.curate_rows(golden, spec)
    return df


def test_dedup_then_filter_counts(golden):
    lowered = golden.toDF(*[c.lower() for c in golden.columns])
    assert deduplicate(lowered, ["nu_notific"], first_row_id(lowered)).count() == 13


def test_reports_on_golden(spark, golden):
    # Curate with the lowest row_id winning a key, as the golden table prescribes.
    df = golden.toDF(*[c.lower() for c in golden.columns])
    df = deduplicate(df, ["nu_notific"], [F.col("row_id").asc()]).drop("row_id")
    cases = X.curate_rows(df)
    assert cases.count() == 11
    r1 = {r.grupo_risco: (r.quantidade, r.taxa_uti, r.taxa_obito) for r in R.severity_by_age_band(cases).collect()}
    assert r1 == {"pediatrico": (2, 0.5, 0.0), "adulto": (2, 0.5, 0.5),
                  "idoso": (3, pytest.approx(1 / 3), pytest.approx(1 / 3))}
    r2 = [(r.n_comorbidades, r.total_casos, r.taxa_uti, r.taxa_letalidade)
          for r in R.severity_by_comorbidity(cases).collect()]
    assert r2 == [("0", 3, pytest.approx(2 / 3), 0.0), ("1", 2, 0.5, 0.5), ("2", 1, 0.0, 1.0),
                  ("3+", 2, 0.5, 0.5)]


def test_checks_on_golden(spark, golden):
    from caselens.jobs.etl import quality_checks
    df = golden.toDF(*[c.lower() for c in golden.columns])
    df = deduplicate(df, ["nu_notific"], [F.col("row_id").asc()]).drop("row_id")
    curated = X.curate(df).frame
    got = {r.check_name: r.violations for r in quality_checks(curated).collect()}
    assert got == {"unique_key": 1, "key_not_null": 1, "hospital_true": 0, "evolucao_values": 0,
                   "classi_fin_values": 0}
    # The sparse step drops the all-NULL columns but keeps protected flags.
    assert "obes_imc" not in curated.columns and "renal" in curated.columns


def test_curated_labels_keep_case(curated_rows):
    labels = {r.classi_fin for r in curated_rows.select("classi_fin").distinct().collect()}
    assert "SRAG por covid-19" in labels
