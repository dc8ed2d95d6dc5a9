"""Secrets in texts: three patterns, and a character model for those without a pattern.

The model is a pair of Markov chains over character classes, one for random strings and one
for ordinary identifiers, trained from labelled samples. A long token is a secret if the
first explains it better than the second by a wide enough margin per character. Patterns,
training and scoring are built-in SQL functions. Spans count code points, end exclusive.

A null text has no secrets. Every row gets a result of its own, so ids may be null or repeat.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.llm.arrays import bound, sums_before

ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEX = r"[0-9a-f]{24,}"
LONG_TOKEN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}"
KINDS = ("assign", "access", "hex", "random")
SAMPLE_DOCS = 20_000
#: Log-likelihood ratio per character pair above which a token counts as random.
MARGIN = 0.4
#: Weight, in pairs, of single characters' rates in those of pairs.
PRIOR = 20
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"


def spans(text: Column, kind: str, pattern: str, group: int = 0,
          keep: Callable[[Column], Column] = lambda value: F.lit(True)) -> Column:
    """Places of all matches whose ``group`` passes ``keep``. The texts between matches and
    the matches' own lengths add up to where each one starts."""
    matches = F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length)
    gaps = F.transform(F.split(text, pattern, -1), F.char_length)

    def places(steps: Column) -> Column:
        return F.zip_with(steps, sums_before(F.transform(steps, lambda s: s["gap"] + s["length"])),
                          lambda s, before: F.struct((before + s["gap"]).alias("start"),
                                                     F.lit(KINDS.index(kind)).alias("kind"),
                                                     (before + s["gap"] + s["length"]).alias("end")))

    steps = bound(matches, lambda ms: F.zip_with(F.slice(gaps, 1, F.size(ms)), ms,
                                                 lambda g, m: F.struct(g.alias("gap"), m.alias("length"))))
    found = F.zip_with(bound(steps, places), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)),
                       lambda place, value: F.struct(place.alias("place"), keep(value).alias("kept")))
    kept = F.transform(F.filter(found, lambda f: f["kept"]), lambda f: f["place"])
    return F.when(text.rlike(pattern), kept).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))


def labelled_tokens(docs: DataFrame, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """(token, is_random) from about ``sample_docs`` documents: digests in base 64, of which
    each character is random, against the words of the texts."""
    rows = docs.count()
    share = min(1.0, sample_docs / max(rows, 1))
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= int(share * (1 << 30)))
    words = chosen.select(F.explode(F.split(F.coalesce("text", F.lit("")), r"[^A-Za-z0-9+/_-]+")).alias("token"))
    digests = chosen.select(F.explode(F.array(
        F.base64(F.unhex(F.sha2(F.col("doc_id").cast("string"), 256))),
        F.sha2(F.col("doc_id").cast("string"), 224))).alias("token"))
    return words.select("token", F.lit(False).alias("is_random")).union(
        digests.select("token", F.lit(True).alias("is_random")))


def pair_weights(tokens: DataFrame) -> dict[str, float]:
    """Log-likelihood ratio of each character given the one before it, random against
    ordinary. At most one row per pair of characters reaches the driver."""
    pairs = tokens.filter(F.char_length("token") > 1).select(
        "is_random", F.explode(F.transform(F.sequence(F.lit(1), F.char_length("token") - 1),
                                           lambda i: F.substring("token", i, F.lit(2)))).alias("pair"))
    counts: dict[bool, dict[str, int]] = {True: {}, False: {}}
    for r in pairs.groupBy("is_random", "pair").count().collect():
        counts[r.is_random][r.pair] = r["count"]

    def chain(seen: dict[str, int]) -> dict[str, float]:
        """Log probability of each character after another; pairs that are rare or new lean
        on how often the second character follows any."""
        first, second = Counter(), Counter()
        for pair, n in seen.items():
            first[pair[0]] += n
            second[pair[1]] += n
        total = sum(second.values())
        alone = {b: (second[b] + 0.5) / (total + 0.5 * len(ALPHABET)) for b in ALPHABET}
        return {a + b: math.log((seen.get(a + b, 0) + PRIOR * alone[b]) / (first[a] + PRIOR))
                for a in ALPHABET for b in ALPHABET}

    random, ordinary = chain(counts[True]), chain(counts[False])
    return {pair: random[pair] - ordinary[pair] for pair in random}


def log_ratio(token: Column, weights: dict[str, float]) -> Column:
    """Mean weight of a token's character pairs."""
    table = F.array(*(F.lit(float(weights[a + b])) for a in ALPHABET for b in ALPHABET))

    def place(i: Column) -> Column:
        return F.position(F.substring(token, i, F.lit(1)), F.lit(ALPHABET))

    pairs = F.char_length(token) - 1
    total = F.aggregate(F.sequence(F.lit(1), pairs), F.lit(0.0), lambda acc, i: acc + F.element_at(
        table, (place(i) - 1) * len(ALPHABET) + place(i + 1)))
    return total / pairs


def _listed(places: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(places), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_secrets(docs: DataFrame, sample_docs: int = SAMPLE_DOCS, margin: float = MARGIN) -> DataFrame:
    """Per row: doc_id, the number of matches of each pattern, base_sha256 over their places
    and spans with the places of everything found, the model's included."""
    weights = pair_weights(labelled_tokens(docs, sample_docs))
    text = F.col("text")
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        "doc_id",
        spans(text, "assign", ASSIGN, 2, lambda value: F.char_length(value) >= 6).alias("assign"),
        spans(text, "access", ACCESS).alias("access"),
        spans(text, "hex", HEX).alias("hex"),
        spans(text, "random", LONG_TOKEN, 0, lambda value: log_ratio(value, weights) > margin).alias("random"))
    return found.select(
        "doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(_listed(F.concat(*KINDS[:3])), 256).alias("base_sha256"), _listed(F.concat(*KINDS)).alias("spans"))
