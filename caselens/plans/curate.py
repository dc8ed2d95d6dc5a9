"""Curation of a raw notification feed and the load job that stores it.

Curation runs in a fixed order, because the order changes results:

1. lowercase names (fail on a collision or a missing required column);
2. type: dates, integers, doubles;
3. decode: yes/no flags to booleans, categorical columns tagged, code books to labels;
4. keep the row typed in last per raw key (before trimming, so ' a9' and 'a9' are two keys);
5. normalise text: strip Unicode whitespace and lowercase all but categorical columns;
6. keep hospitalised rows (after deduplication: a key whose kept row is not
   hospitalised leaves the table);
7. drop columns over the null threshold unless protected (profiled last, so failed
   parses count as NULL and filtered rows do not count).

Steps 1-6 are one Spark plan. Its deduplication shuffles a hash of every key, but whole
rows only where keys may repeat. Step 7 needs the null profile of that result before the
final projection is known, so the load job
stages the step-6 result once as a Parquet table in the shared workspace; the profile
and the final write both read the staged table instead of repeating the shuffle, and
both therefore see the very same rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.operators import cleaning as C
from caselens.operators.dedup import deduplicate, default_order, split_repeated
from caselens.operators.profiling import SparseResult, drop_sparse_columns
from caselens.plans import preset as P
from caselens.sources.tables import (
    built_from, load_audit, read_table, record_source, remove_own, replace_table, source_fingerprint, write_version)
from caselens.sources.workspace import new_location

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CurationSpec:
    """What curation does to a feed; defaults describe the notification form."""

    key: str = P.KEY
    latest_by: tuple[str, ...] = P.LATEST_BY
    flags: tuple[str, ...] = P.FLAGS
    code_books: Mapping[str, Mapping[str, str]] = field(default_factory=lambda: P.CODE_BOOKS)
    date_prefixes: tuple[str, ...] = P.DATE_PREFIXES
    category_prefixes: tuple[str, ...] = P.CATEGORY_PREFIXES
    integers: tuple[str, ...] = P.INTEGER_COLUMNS
    floats: tuple[str, ...] = P.FLOAT_COLUMNS
    keep_flag: str = "hospital"
    null_threshold: float = P.NULL_THRESHOLD
    protected: tuple[str, ...] = P.PROTECTED
    one_row_per_key: bool = False   # the feed holds each key once already

    def required(self) -> list[str]:
        return [self.key, *self.flags, *self.code_books, *self.integers, *self.floats]


PRESET = CurationSpec()


def _typed(df: DataFrame, spec: CurationSpec) -> DataFrame:
    """Type and decode (dates, integers, doubles, flags, categories, code books) in
    one projection; the steps touch disjoint columns, so fusing keeps their order."""
    return C.typing_plan(df, date_prefixes=spec.date_prefixes, integers=spec.integers, floats=spec.floats,
                         flags=spec.flags, category_prefixes=spec.category_prefixes,
                         code_books=spec.code_books)


def curate_rows(raw: DataFrame, spec: CurationSpec = PRESET) -> DataFrame:
    """Steps 1-6: typed, decoded, one row per key, normalised, hospitalised rows."""
    df = C.lowercase_columns(raw)
    C.require_columns(df, spec.required())
    if spec.one_row_per_key:
        df = _typed(df, spec)
    else:
        # Rows are wide and few keys repeat: only rows that may share a key are compared.
        single, repeated = (_typed(part, spec) for part in split_repeated(df, [spec.key]))
        latest = [F.col(c).desc_nulls_last() for c in spec.latest_by if c in df.columns]
        df = single.union(deduplicate(repeated, [spec.key], [*latest, *default_order(repeated, [spec.key])]))
    return C.filter_flag(C.normalize_text(df), spec.keep_flag)


def curate(raw: DataFrame, spec: CurationSpec = PRESET) -> SparseResult:
    """All seven steps. The rows are staged once, for the null profile and for the result."""
    rows, _ = stage(curate_rows(raw, spec), "curated-rows")
    return drop_sparse_columns(rows, spec.null_threshold, spec.protected)


@dataclass(frozen=True)
class LoadResult:
    audit: DataFrame          # rows, columns, bytes of the stored table
    sparse: DataFrame         # per curated column: null share and kept/dropped
    dropped: tuple[tuple[str, float | None], ...]
    table_path: str


def stage(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` once as Parquet in the shared workspace and read it back, cutting
    the lineage so later jobs neither recompute nor re-choose its rows. Returns the
    staged frame and its folder, which the caller removes when done."""
    spark = df.sparkSession
    path = new_location(spark, name)
    df.write.parquet(path)
    return spark.read.parquet(path), path


def load(raw: DataFrame, target: str, spec: CurationSpec = PRESET,
         check: Callable[[DataFrame], None] | None = None) -> LoadResult:
    """Curate ``raw``, replace the stored table at ``target`` whole and audit it. ``check``
    sees the new rows before they are published and raises if they must not be.

    Any error propagates: a failed run never reports success, and the previous
    table stays current until the new one is committed.
    """
    spark = raw.sparkSession
    staged, staged_path = stage(curate_rows(raw, spec), "curated-stage")
    try:
        result = drop_sparse_columns(staged, spec.null_threshold, spec.protected)
        for name, pct in result.dropped:
            log.warning("dropped sparse column %s (%.1f%% NULL)", name,
                        pct if pct is not None else float("nan"))
        if check is not None:
            check(result.frame)
        written = replace_table(result.frame, target)
    finally:
        remove_own(spark, staged_path)
    return LoadResult(load_audit(spark, written), result.report, result.dropped, written)


def run_etl(spark: SparkSession, source: str, target: str, spec: CurationSpec = PRESET) -> LoadResult:
    """Read the raw feed at ``source`` with its own schema, curate, store (replacing
    any earlier table), audit, and record which source files the table was built from."""
    # Taken first: a source that changes during the load must not pass for the one loaded.
    fingerprint = source_fingerprint(spark, source)
    result = load(spark.read.parquet(source), target, spec)
    record_source(spark, target, result.table_path, fingerprint)
    return result


def ensure_loaded(spark: SparkSession, source: str, target: str, spec: CurationSpec = PRESET) -> str:
    """The stored table at ``target`` if its current version was built from the
    source files as they are now; otherwise run the load first. Returns ``target``."""
    if not built_from(spark, target, source_fingerprint(spark, source)):
        run_etl(spark, source, target, spec)
    return target


def load_years(feeds: Mapping[int, DataFrame], target: str, spec: CurationSpec = PRESET) -> DataFrame:
    """Store all curated feeds as one table partitioned by ``feed_year``, replacing
    any earlier one, and return rows per year read back from the stored table."""
    spark = next(iter(feeds.values())).sparkSession
    staged = {y: stage(curate_rows(raw, spec), f"curated-stage-{y}") for y, raw in feeds.items()}
    try:
        parts = []
        # A column stays in every year if any year keeps it, so that no year loses values.
        wanted = {c for df, _ in staged.values()
                  for c in drop_sparse_columns(df, spec.null_threshold, spec.protected).kept}
        for year, (df, _) in staged.items():
            kept = df.select(*(F.col(f"`{c}`") for c in df.columns if c in wanted))
            kept = kept.withColumn(spec.key, F.col(spec.key).cast("string"))
            parts.append(kept.withColumn("feed_year", F.lit(int(year))))
        union = parts[0]
        for part in parts[1:]:
            union = union.unionByName(part, allowMissingColumns=True)
        # Each year goes to its own folder. One partitioned write would sort every task's whole rows by year.
        write_version({f"feed_year={int(year)}": union.filter(F.col("feed_year") == int(year)).drop("feed_year")
                       for year in staged}, target)
    finally:
        for _, path in staged.values():
            remove_own(spark, path)
    stored = read_table(spark, target)
    return stored.groupBy(F.col("feed_year").cast("int").alias("feed_year")).agg(
        F.count(F.lit(1)).alias("rows"))


def sparse_report(rows: DataFrame, spec: CurationSpec = PRESET) -> DataFrame:
    """Per curated column: position, null count and share, and whether it is kept."""
    return drop_sparse_columns(rows, spec.null_threshold, spec.protected).report
