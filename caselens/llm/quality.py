"""Quality rules for documents, applied as a short-circuit cascade.

All measures of a document are functions of one view of its text that computes each part
when first asked for. Two base rules always apply. The others are timed and counted on a
bounded sample, then ordered by how much they reject for what they cost; a document leaves
at the first rule that rejects it, and the rules after it are never computed. Since a
document is kept only if no rule rejects it, the order changes the cost, not the verdict.

A null text has no words and fails; a null id is returned as it is.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
BLANKS = b" \t\n\x0b\x0c\r"
WINDOW = 5
SAMPLE_ROWS = 2_000


class TextView:
    """Measures of one UTF-8 text. Words are runs of anything but space and U+0009-000D."""

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(self.text.decode()) - sum(self.text.count(b) for b in BLANKS)

    @cached_property
    def n_symbols(self) -> int:
        return sum(self.text.count(b) for b in SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        lines = [line for line in self.text.split(b"\n") if line and not line.isspace()]
        return len(lines) - len(set(lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words in windows of five words that stand in the text twice or more."""
        n = self.n_words - WINDOW + 1
        if n < 2:
            return 0
        number: dict[bytes, int] = {}
        ids = np.fromiter((number.setdefault(w, len(number)) for w in self.words), np.int64, self.n_words)
        windows = ids[:n]
        for k in range(1, WINDOW):
            # Numbers below n stand for distinct prefixes, so these products never clash.
            pairs = windows * len(number) + ids[k:k + n]
            distinct, windows = np.unique(pairs, return_inverse=True)
            if len(distinct) == n:
                return 0
        twice = np.bincount(windows)[windows] > 1
        edges = np.zeros(self.n_words + 1, np.int64)
        edges[:n] += twice
        edges[WINDOW:] -= twice
        return int(np.count_nonzero(np.cumsum(edges)))

    @cached_property
    def n_capitals(self) -> int:
        """Words of two letters or more that are all in capitals."""
        return sum(w.isupper() and len(w) > 1 for w in self.words)

    @cached_property
    def n_bars(self) -> int:
        """Words that are a lone column separator."""
        return self.words.count(b"|")


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextView], bool]


BASE = (
    Rule("few_words", lambda t: t.n_words < 10),
    Rule("repeated_words", lambda t: 100 * t.n_repeat_words > 20 * t.n_words),
)
RULES = (
    Rule("symbols", lambda t: 2 * t.n_symbols > t.n_words),
    Rule("capitals", lambda t: 2 * t.n_capitals > t.n_words),
    Rule("table_cells", lambda t: 10 * t.n_bars > 3 * t.n_words),
    Rule("long_words", lambda t: t.word_chars > 25 * t.n_words),
    Rule("duplicate_lines", lambda t: 2 * t.n_dup_lines > t.text.count(b"\n") + 1),
)
RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, rejected_by string")


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))


def cascade_order(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of ``rules``, those that reject most for their cost first. Each rule is timed
    alone on about ``sample_rows`` documents, chosen by a hash of their id."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spent, rejected = dict.fromkeys((r.name for r in rules), 0), dict.fromkeys((r.name for r in rules), 0)
        for batch in batches:
            for text in batch.column("text").to_pylist():
                for rule in rules:
                    view = TextView(text)
                    began = time.perf_counter_ns()
                    rejected[rule.name] += rule.rejects(view)
                    spent[rule.name] += time.perf_counter_ns() - began
        yield pa.RecordBatch.from_arrays([pa.array(list(spent)), pa.array(spent.values(), pa.int64()),
                                          pa.array(rejected.values(), pa.int64())], ["rule", "spent", "rejected"])

    rows = docs.count()
    share = min(1.0, sample_rows / max(rows, 1))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)) + (share == 1.0))
    costs = _texts(chosen).mapInArrow(measure, "rule string, spent long, rejected long").groupBy("rule").agg(
        F.sum("spent").alias("spent"), F.sum("rejected").alias("rejected")).collect()
    worth = {c.rule: c.rejected / max(c.spent, 1) for c in costs}
    return sorted((r.name for r in rules), key=lambda name: -worth.get(name, 0.0))


def first_rejection(view: TextView, rules: list[Rule]) -> str | None:
    return next((r.name for r in rules if r.rejects(view)), None)


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """Measures and verdict of every document, with the first rule that rejected it."""
    by_name = {r.name: r for r in rules}
    ordered = [by_name[name] for name in cascade_order(docs, rules, sample_rows)]

    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                view = TextView(text.as_py())
                base = first_rejection(view, BASE)
                found = base or first_rejection(view, ordered)
                rows.append((view.n_words, view.word_chars, view.n_symbols, view.n_dup_lines, view.n_repeat_words,
                             base is not None, found is None, found))
            columns = list(zip(*rows)) or [()] * 8
            types = [pa.int64()] * 5 + [pa.bool_()] * 2 + [pa.string()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(c, t) for c, t in zip(columns, types))],
                [x.split()[0] for x in RESULT.split(", ")])

    return _texts(docs).mapInArrow(verdicts, RESULT)


def keep_good(docs: DataFrame, rules: tuple[Rule, ...] = RULES, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """The documents that no rule rejects, with all their columns, in one pass."""
    by_name = {r.name: r for r in rules}
    ordered = [*BASE, *(by_name[name] for name in cascade_order(docs, rules, sample_rows))]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(batch.schema.get_field_index("text")).cast(pa.binary())
            good = [first_rejection(TextView(t.as_py()), ordered) is None for t in texts]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
