"""Jobs on where cases live and are treated: flows between health regions, municipalities known
only by a misspelt name, and a public release with places coarse enough."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.functions import is_code, plain_name, safe_rate, strip_ws
from caselens.jobs import sql as S
from caselens.jobs.common import CURRENT, MUNICIPALITIES, lowered, raw
from caselens.operators.names import nearest_names
from caselens.operators.release import coarsen_places
from caselens.plans import preset as P
from caselens.plans import reports as R
from caselens.plans.cases import case_frame, hospitalised
from caselens.sources.parquet import table_path
from caselens.sources.tables import read_table, replace_table
from caselens.sources.workspace import lasting_location

#: Edits of single characters after which a name may still mean a municipality.
MAX_EDITS = 2
#: Cases that must be alike in a released place, age band and sex.
LEAST_ALIKE = 5


def patient_flows_between_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases per health region of residence and of care, with their share of either region's cases
    and their death rate. Cases are counted per pair of municipalities before regions are looked up."""
    cases = hospitalised(raw(spark, data_dir), ("co_mun_res", "co_mun_not", "evolucao"))
    pairs = cases.groupBy(strip_ws("co_mun_res").alias("home"), strip_ws("co_mun_not").alias("care")).agg(
        F.count(F.lit(1)).alias("cases"), F.count_if(is_code("evolucao", P.DEATH_CODE)).alias("deaths"))
    regions = raw(spark, data_dir, MUNICIPALITIES)
    region_of = lambda code, name: regions.select(F.col("CO_MUNICIPIO").alias(code), F.col("CO_REGIONAL").alias(name))
    flows = pairs.join(region_of("home", "regional_res"), "home").join(region_of("care", "regional_atend"), "care").groupBy(
        "regional_res", "regional_atend").agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths"))
    share = lambda region: safe_rate("cases", F.sum("cases").over(Window.partitionBy(region)))
    return flows.select("regional_res", "regional_atend", "cases", share("regional_res").alias("share_of_residents"),
                        share("regional_atend").alias("share_of_treated"), safe_rate("deaths", "cases").alias("taxa_letalidade"))


def municipality_name_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a valid residence code but with a municipality's name: the municipality of
    their state that the name most probably means."""
    known = raw(spark, data_dir, MUNICIPALITIES)
    codes = known.select(F.col("CO_MUNICIPIO").alias("_code"))
    rows = lowered(spark, data_dir).select("nu_notific", "co_mun_res", "id_mn_resi", "sg_uf").filter(
        strip_ws("id_mn_resi") != "")
    nameless = rows.withColumns({"_uf": R.state_of_residence(), "_name": plain_name("id_mn_resi"),
                                 "_stored": strip_ws("co_mun_res")}).join(
        codes, F.col("_stored") == F.col("_code"), "left_anti")
    meant = nearest_names(nameless, known.select(
        F.col("SG_UF").alias("_uf"), plain_name("NO_MUNICIPIO").alias("_name"), F.col("CO_MUNICIPIO").alias("co_municipio")),
        "_uf", "_name", "co_municipio", MAX_EDITS)
    return nameless.join(meant, ["_uf", "_name"], "left").select(
        "nu_notific", "co_mun_res", "id_mn_resi", "co_municipio", "distance")


def deidentified_cases(cases: DataFrame, municipalities: DataFrame, least: int = LEAST_ALIKE) -> DataFrame:
    """Cases of known municipalities with a place in which ``least`` cases agree in age band and sex."""
    places = municipalities.select(F.col("CO_MUNICIPIO").alias("co_mun_res"), F.col("CO_REGIONAL").alias("regional"),
                                   F.col("SG_UF").alias("uf"))
    rows = cases.select("co_mun_res", R.risk_group().alias("grupo_risco"), "cs_sexo", "uti", "classi_fin", "evolucao")
    return coarsen_places(rows.join(places, "co_mun_res"), {"municipio": "co_mun_res", "regional": "regional", "uf": "uf"},
                          ["grupo_risco", "cs_sexo"], least, ("nivel", "lugar")).drop("co_mun_res", "regional", "uf")


def publish_deidentified_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the public release of hospitalised cases as a table of its own and read it."""
    target = lasting_location(spark, "public-cases", table_path(data_dir, CURRENT))
    cases = case_frame(raw(spark, data_dir), (
        "co_mun_res", "nu_idade_n", "tp_idade", "cs_sexo", "uti", "classi_fin", "evolucao"))
    replace_table(deidentified_cases(cases, raw(spark, data_dir, MUNICIPALITIES)), target)
    return read_table(spark, target)


PATIENT_FLOWS_SQL = f"""
WITH cases AS (
    SELECT h.CO_REGIONAL AS regional_res, c.CO_REGIONAL AS regional_atend, evolucao
    FROM ({S.hospitalised(("co_mun_res", "co_mun_not", "evolucao"))})
    JOIN municipalities h ON h.CO_MUNICIPIO = {S.strip('co_mun_res')}
    JOIN municipalities c ON c.CO_MUNICIPIO = {S.strip('co_mun_not')}
)
SELECT regional_res, regional_atend, count(*) AS cases,
       count(*) / sum(count(*)) OVER (PARTITION BY regional_res) AS share_of_residents,
       count(*) / sum(count(*)) OVER (PARTITION BY regional_atend) AS share_of_treated,
       count(*) FILTER (evolucao = '2') / count(*) AS taxa_letalidade
FROM cases GROUP BY regional_res, regional_atend
"""

_PLAIN = "regexp_replace(trim(strip_accents(upper({})), {}), {}, ' ', 'g')"
_plain = lambda c: _PLAIN.format(c, S.q(S.WS), S.q(f"[{S.WS}]+"))
MUNICIPALITY_NAME_REPAIR_SQL = f"""
WITH nameless AS (
    SELECT row_number() OVER () AS r, nu_notific AS nu_notific, co_mun_res AS co_mun_res, id_mn_resi AS id_mn_resi,
           {_plain('id_mn_resi')} AS name,
           upper({S.strip('sg_uf')}) AS uf
    FROM notifications
    WHERE {S.strip('id_mn_resi')} <> '' AND NOT EXISTS (SELECT 1 FROM municipalities WHERE CO_MUNICIPIO = {S.strip('co_mun_res')})
), near AS (
    SELECT r, CO_MUNICIPIO AS code, levenshtein(name, {_plain('NO_MUNICIPIO')}) AS distance
    FROM nameless JOIN municipalities ON SG_UF = uf
    WHERE levenshtein(name, {_plain('NO_MUNICIPIO')}) <= 2
), best AS (
    SELECT r, min(code) AS code, any_value(distance) AS distance
    FROM (SELECT * FROM near QUALIFY rank() OVER (PARTITION BY r ORDER BY distance) = 1) GROUP BY r HAVING count(*) = 1
)
SELECT nu_notific, co_mun_res, id_mn_resi, code AS co_municipio, CAST(distance AS INTEGER) AS distance
FROM nameless LEFT JOIN best USING (r)
"""
