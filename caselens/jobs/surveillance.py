"""Jobs that watch the course of an epidemic: expected final counts, outbreaks, linked
notifications and conditions written as free text."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from caselens.functions import decode, is_code, parse_date, strip_ws, week_start
from caselens.functions.text import WHITESPACE
from caselens.jobs.common import CURRENT, MUNICIPALITIES, PRIOR, lowered, raw
from caselens.operators.aggregates import severity
from caselens.operators.seasonal import seasonal_levels
from caselens.operators.sketches import add_to_sketches, trailing_distinct
from caselens.plans import preset as P
from caselens.plans.cases import hospitalised
from caselens.plans.reports import SEVERITY
from caselens.sources.tables import read_table
from caselens.sources.workspace import new_location

#: Day on which the nowcast looks at the feed, and how many onset weeks it covers.
AS_OF, WEEKS = date(2024, 12, 29), 52
#: Weeks before that give a municipality's expected cases, and cases an alert needs at least.
BASELINE_WEEKS, ALERT_CASES = 8, 5
#: A health unit that reported within so many weeks is expected to go on reporting.
REPORTING_WEEKS = 4
#: Days between onsets that still count as one illness.
EPISODE_DAYS = 14
TERM_ENDS = "[,;/+]| e "


def nowcast_weekly_cases(spark: SparkSession, data_dir: str, as_of: date = AS_OF) -> DataFrame:
    """Per onset week: cases typed in by ``as_of``, how many the week will probably end up
    with, and how many it did. Older weeks show by how much counts grow with each week of
    delay; those growths are applied to the weeks that have not yet had the time."""
    rows = lowered(spark, data_dir).filter(F.col("hospital") == P.HOSPITAL_CODE)
    cases = rows.groupBy(P.KEY).agg(F.min(parse_date("dt_sin_pri")).alias("onset"),
                                    F.min(parse_date("dt_digita")).alias("entry"))
    delay = F.greatest(F.datediff(week_start("entry"), week_start("onset")) / 7, F.lit(0))
    per_week = cases.filter("onset IS NOT NULL AND entry IS NOT NULL").select(
        week_start("onset").alias("onset_week"), delay.alias("delay")).groupBy("onset_week").agg(
        F.count(F.lit(1)).alias("all"), *(F.count_if(F.col("delay") <= d).alias(f"by_{d}") for d in range(WEEKS)))
    last = as_of - timedelta(days=as_of.weekday())
    weeks = spark.range(WEEKS).select(F.col("id").cast("int").alias("age"),
                                      F.date_sub(F.lit(last), (7 * F.col("id")).cast("int")).alias("week_start"))
    seen = weeks.join(per_week, F.col("week_start") == F.col("onset_week"), "left").na.fill(0)

    def held(by: int, age: int) -> Column:
        """Cases with a delay up to ``by`` in all weeks, one row each, of ``age`` or more."""
        return F.sum(F.when(F.col("age") >= age, F.col(f"by_{by}")).otherwise(0)).over(Window.partitionBy())

    growth = F.array(*(F.coalesce(F.try_divide(held(d, d), held(d - 1, d)), F.lit(1.0)) for d in range(1, WEEKS)))
    reported = F.element_at(F.array(*(f"by_{d}" for d in range(WEEKS))), F.col("age") + 1)
    still_to_come = F.slice("growth", F.col("age") + 1, F.lit(WEEKS - 1) - F.col("age"))
    return seen.select("week_start", "age", reported.alias("reported"), "all", growth.alias("growth")).select(
        "week_start", "reported", F.aggregate(still_to_come, F.col("reported").cast("double"), lambda n, g: n * g).alias(
            "estimated"), F.col("all").alias("final_cases"))


def municipality_outbreak_alerts(spark: SparkSession, data_dir: str, year: int = P.CURRENT_YEAR) -> DataFrame:
    """Weeks of ``year`` with cases per municipality, the mean of the eight weeks before, and
    whether the week lies more than three standard deviations above it."""
    feeds = [hospitalised(raw(spark, data_dir, name), ("co_mun_res", "dt_sin_pri")).select(
        strip_ws("co_mun_res").alias("co_mun_res"), week_start(parse_date("dt_sin_pri")).alias("week_start"))
        for name in (CURRENT, PRIOR)]
    counts = feeds[0].union(feeds[1]).dropna().groupBy("co_mun_res", "week_start").agg(F.count(F.lit(1)).alias("cases"))
    before = Window.partitionBy("co_mun_res").orderBy(F.unix_date("week_start")).rangeBetween(-7 * BASELINE_WEEKS, -1)
    total = F.coalesce(F.sum("cases").over(before), F.lit(0))
    squares = F.coalesce(F.sum(F.col("cases") * F.col("cases")).over(before), F.lit(0))
    spread = F.sqrt(BASELINE_WEEKS * squares - total * total) / BASELINE_WEEKS
    weeks = counts.select("*", (total / BASELINE_WEEKS).alias("expected"), spread.alias("spread"))
    alert = (F.col("cases") >= ALERT_CASES) & (F.col("cases") > F.col("expected") + 3 * F.col("spread"))
    return weeks.filter(F.year("week_start") == year).select(
        "co_mun_res", "week_start", "cases", "expected", alert.alias("alert"))


def excess_cases_by_week(spark: SparkSession, data_dir: str, first_year: int = P.PRIOR_YEAR,
                         last_year: int = P.CURRENT_YEAR) -> DataFrame:
    """Hospitalised cases per state of residence and week of onset beside the level that trend and
    season suggest, how many lie above it, and whether that is unusual. Covers the whole weeks
    of both feeds' years, also those without cases."""
    feeds = []
    for name in (CURRENT, PRIOR):
        df = hospitalised(raw(spark, data_dir, name), ("sg_uf", "dt_sin_pri"))
        onset = parse_date("dt_sin_pri", df.schema["dt_sin_pri"].dataType)
        feeds.append(df.select(F.nullif(F.upper(strip_ws("sg_uf")), F.lit("")).alias("sg_uf"), week_start(onset).alias("week_start")))
    first, last = date(first_year, 1, 1), date(last_year, 12, 31)
    first += timedelta(days=-first.weekday() % 7)
    last -= timedelta(days=6 + (last.weekday() + 1) % 7)
    counts = feeds[0].union(feeds[1]).filter(F.col("sg_uf").isNotNull() & F.col("week_start").between(first, last)).groupBy(
        "sg_uf", "week_start").agg(F.count(F.lit(1)).alias("cases"))
    weeks = F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 7 DAYS"))
    # A state's counts fit in one row, as there is one per week; from it, weeks without cases are filled in.
    seen = counts.groupBy("sg_uf").agg(F.map_from_entries(F.collect_list(F.struct("week_start", "cases"))).alias("seen"))
    complete = seen.select("sg_uf", "seen", F.explode(weeks).alias("week_start")).select(
        "sg_uf", "week_start", F.coalesce(F.try_element_at("seen", "week_start"), F.lit(0)).alias("cases"))
    return seasonal_levels(complete, "sg_uf", "week_start", "cases").select(
        "sg_uf", "week_start", "cases", F.col("level").alias("expected"), (F.col("cases") - F.col("level")).alias("excess"), "unusual")


def linked_illness_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Notifications under different numbers with the same birth date, sex and municipality
    and onsets close together. Days are grouped before they are put in order, so repeated
    rows of one person don't add up."""
    person = ["dt_nasc", "cs_sexo", "co_mun_res"]
    rows = lowered(spark, data_dir).select(
        parse_date("dt_nasc").alias("dt_nasc"), decode("cs_sexo", P.CODE_BOOKS["cs_sexo"]).alias("cs_sexo"),
        strip_ws("co_mun_res").alias("co_mun_res"), parse_date("dt_sin_pri").alias("onset"),
        strip_ws(P.KEY).alias("number")).dropna().filter("number != ''")
    known = raw(spark, data_dir, MUNICIPALITIES).select(F.col("CO_MUNICIPIO").alias("co_mun_res"))
    days = rows.join(known, "co_mun_res", "left_semi").groupBy(*person, "onset").agg(F.collect_set("number").alias("numbers"))
    in_order = Window.partitionBy(*person).orderBy("onset")
    begins = F.coalesce(F.datediff("onset", F.lag("onset").over(in_order)) > EPISODE_DAYS, F.lit(True))
    episodes = days.withColumn("begins", begins.cast("int")).withColumn("episode", F.sum("begins").over(in_order))
    return episodes.groupBy(*person, "episode").agg(
        F.min("onset").alias("first_onset"), F.max("onset").alias("last_onset"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("numbers")))).alias("nu_notifics")).filter(
        F.size("nu_notifics") > 1).drop("episode")


def named_conditions(text: str) -> Column:
    """The distinct conditions that a free text lists; none for NULL."""
    terms = F.transform(F.split(F.lower(text), TERM_ENDS), lambda t: F.btrim(t, F.lit(WHITESPACE + "\u200b")))
    return F.coalesce(F.array_remove(F.array_distinct(terms), ""), F.array().cast("array<string>"))


def free_text_comorbidities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases, ICU rate and death rate of COVID-19 cases per condition named in the free text
    on other morbidities."""
    cases = hospitalised(raw(spark, data_dir), ("classi_fin", "uti", "evolucao", "morb_desc")).filter(
        F.col("classi_fin") == P.COVID_CODE)
    named = cases.select("uti", "evolucao", F.explode(named_conditions("morb_desc")).alias("termo"))
    return severity(named, [F.col("termo")], is_code("uti", P.ICU_CODE), is_code("evolucao", P.DEATH_CODE), SEVERITY)


def silent_reporting_units(spark: SparkSession, data_dir: str, sketches: str | None = None) -> DataFrame:
    """Per notifying state and week: about how many health units reported, and how many did in
    the weeks before but not in this one. Many silent units mean missing notifications rather than
    fewer cases. ``sketches`` is where an earlier run kept its counts, to add these feeds to."""
    target = sketches or new_location(spark, "reporting-units")
    for feed in (PRIOR, CURRENT):
        df = lowered(spark, data_dir, feed)
        notified = parse_date("dt_notific", df.schema["dt_notific"].dataType)
        add_to_sketches(df.select(F.upper(strip_ws("sg_uf_not")).alias("sg_uf_not"), week_start(notified).alias("week_start"),
                                  F.nullif(strip_ws("co_uni_not"), F.lit("")).alias("unit")),
                        target, "sg_uf_not", "week_start", "unit")
    found = trailing_distinct(read_table(spark, target), "sg_uf_not", "week_start", REPORTING_WEEKS)
    return found.select("sg_uf_not", "week_start", F.col("in_week").alias("reporting_units"),
                        F.greatest(F.col("in_period") - F.col("in_week"), F.lit(0)).alias("silent_units"))
