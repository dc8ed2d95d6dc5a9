"""Values that describe the severe acute respiratory illness (SRAG) notification form.

Every operator in this package takes column names, code books and thresholds as
arguments; this module is the one place that fixes them for the notification feed.
Names are the lowercased column names of the feed.
"""

from __future__ import annotations

KEY = "nu_notific"

# Of the rows that share a key, the one typed in last counts. Rows typed in on one day are told
# apart by what a resent notification corrects.
LATEST_BY = ("dt_digita", "hospital", "uti", "evolucao")

# The 40 yes/no flag columns of the form, in the order the feed stores them.
# Code '1' means yes, '2' means no; anything else is unknown.
FLAGS = (
    "surto_sg", "nosocomial", "febre", "tosse", "garganta", "dispneia", "desc_resp",
    "saturacao", "diarreia", "vomito", "dor_abd", "fadiga", "perd_olft", "perd_pala",
    "outro_sin", "puerpera", "fator_risc", "cardiopati", "hematologi", "sind_down",
    "hepatica", "asma", "diabetes", "neurologic", "pneumopati", "imunodepre", "renal",
    "obesidade", "out_morbi", "vacina", "mae_vac", "antiviral", "hospital", "uti",
    "amostra", "co_detec", "vacina_cov", "trat_cov", "estrang", "pov_ct",
)
FLAG_TRUE = "1"
FLAG_FALSE = "2"

# The ten comorbidities counted by the comorbidity severity report (asma and
# puerpera are flags of the same section but are not counted).
COMORBIDITIES = (
    "cardiopati", "diabetes", "pneumopati", "renal", "obesidade",
    "imunodepre", "hepatica", "neurologic", "hematologi", "sind_down",
)

# Comorbidity section flags profiled by the prevalence report.
COMORBIDITY_SECTION = COMORBIDITIES + ("asma", "puerpera")

# Symptom flags of the form.
SYMPTOMS = (
    "febre", "tosse", "garganta", "dispneia", "desc_resp", "saturacao", "diarreia",
    "vomito", "dor_abd", "fadiga", "perd_olft", "perd_pala", "outro_sin",
)

# Flags that the sparse-column step never drops, however empty they are.
PROTECTED = ("puerpera", "hematologi", "sind_down", "hepatica", "renal", "obesidade")

# Null share (percent) above which an unprotected column is dropped.
NULL_THRESHOLD = 70.0

# Column-name prefixes of date columns and of categorical columns.
DATE_PREFIXES = ("dt_", "dose_", "dos_")
CATEGORY_PREFIXES = ("sg_", "fab_")

INTEGER_COLUMNS = ("nu_idade_n",)
FLOAT_COLUMNS = ("obes_imc",)

# Code books: raw code -> label. Codes not listed (including '9', unknown) decode to NULL.
CODE_BOOKS = {
    "cs_sexo": {"1": "masculino", "2": "feminino"},
    "cs_raca": {"1": "branca", "2": "preta", "3": "amarela", "4": "parda", "5": "indígena"},
    "cs_escol_n": {
        "0": "Sem escolaridade/Analfabeto",
        "1": "Fundamental 1º ciclo (1ª a 5ª série)",
        "2": "Fundamental 2º ciclo (6ª a 9ª série)",
        "3": "Médio (1º ao 3º ano)",
        "4": "Superior",
        "5": "Não se aplica",
    },
    "evolucao": {"1": "Cura", "2": "Óbito", "3": "Óbito por outras causas"},
    "classi_fin": {
        "1": "SRAG por influenza",
        "2": "SRAG por outro vírus respiratório",
        "3": "SRAG por outro agente etiológico",
        "4": "SRAG não especificado",
        "5": "SRAG por covid-19",
    },
}

# Raw codes each coded column may hold, as the data-quality checks accept them.
ACCEPTED_CODES = {
    "evolucao": ("1", "2", "3", "9"),
    "classi_fin": ("1", "2", "3", "4", "5"),
}

# Codes and labels the cohort reports select on.
COVID_CODE = "5"
COVID_LABEL = CODE_BOOKS["classi_fin"][COVID_CODE]
DEATH_CODE = "2"
DEATH_LABEL = CODE_BOOKS["evolucao"][DEATH_CODE]
ICU_CODE = "1"
HOSPITAL_CODE = "1"

# Municipality of residence of the city-level age-band report (Recife).
CITY_CODE = "261160"

# Age unit codes: '1' days, '2' months, '3' years.
AGE_UNIT_YEARS = "3"
AGE_UNITS_CHILD = ("1", "2")
ADULT_FROM_YEARS = 17
ELDERLY_FROM_YEARS = 60
AGE_BANDS = ("pediatrico", "adulto", "idoso")

COMORBIDITY_CAP = 3

# Feed years of the current and previous-year notification feeds.
CURRENT_YEAR = 2024
PRIOR_YEAR = 2023
