"""Reading the current and previous-year feeds as one table despite schema drift.

Names are matched ignoring case; each feed is read with its own stored schema and
its columns are reconciled to one type (text keys, dates, int ages, double BMI,
boolean hospital flag) before the union, so no feed forces a cast on the other.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caselens.functions import decode_flag, parse_date, read_double, read_int
from caselens.operators.cleaning import lowercase_columns
from caselens.plans import preset as P

HARMONISED = "feed_year int, nu_notific string, dt_notific date, nu_idade_n int, obes_imc double, " \
             "hospital boolean, classi_fin string, evolucao string"


def harmonise(feed: DataFrame, year: int) -> DataFrame:
    """One row per raw row in the common layout, typed from the feed's own schema."""
    df = lowercase_columns(feed)
    types = {f.name: f.dataType for f in df.schema.fields}

    def get(name, reader=None):
        if name not in types:
            return F.lit(None)
        return reader(F.col(name), types[name]) if reader else F.col(name)

    return df.select(
        F.lit(int(year)).alias("feed_year"),
        get(P.KEY).cast("string").alias(P.KEY),
        get("dt_notific", parse_date).cast("date").alias("dt_notific"),
        get("nu_idade_n", read_int).cast("int").alias("nu_idade_n"),
        get("obes_imc", read_double).cast("double").alias("obes_imc"),
        (decode_flag(F.col("hospital")) if "hospital" in types else F.lit(None)).cast("boolean").alias("hospital"),
        get("classi_fin").cast("string").alias("classi_fin"),
        get("evolucao").cast("string").alias("evolucao"),
    )


def combine_years(feeds: Mapping[int, DataFrame]) -> DataFrame:
    """Union of harmonised feeds, one row per raw row of each."""
    parts = [harmonise(df, year) for year, df in feeds.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
