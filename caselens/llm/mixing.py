"""Sampling rates that bring a corpus to target weights of its domains.

A document belongs to domains softly: logistic regression, trained on a labelled table,
gives its posterior for each. Rates then solve a least-squares problem: with ``t`` tokens
and posteriors ``p`` per document, find rates ``r >= 0`` such that the expected tokens of
each domain, the sum of ``r * t * p``, match the target. Each step of projected gradient
descent sends one sum per domain to the driver; the rates themselves stay expressions.

Domains come from two flags of the labelled table: ``good``, ``poor`` (low quality) and
``toxic``. Everything is built-in DataFrame functions. A null text has no words, and so the
posteriors of one. Labels with nulls or without a document teach nothing; if
nothing tells the domains apart, as without any labels, every document has the rate 1 and is
taken once. Every row gets a rate, whatever its id.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caselens.llm.arrays import bound
from caselens.llm.tables import staged

log = logging.getLogger(__name__)

DOMAINS = ("good", "poor", "toxic")
#: Shares of the mixed corpus's tokens.
WEIGHTS = {"good": 0.98, "poor": 0.02, "toxic": 0.0}
#: How often a domain's text is repeated at most, on average, to reach its share. None lets a
#: scarce domain reach it whatever that takes.
REPEATS = 4.0
SAMPLE_DOCS = 20_000
#: Words the classifier uses unless told otherwise, and by how many standard errors a domain's rate of a word
#: must differ from the rate elsewhere.
MAX_WORDS, CLEAR = 500, 5.0
#: Strength of the penalty on large weights, and passes over the labelled documents at most.
PENALTY, PASSES = 1e-5, 40
#: Descent ends after so many steps, or once a step moves no domain by this share of all tokens.
STEPS, TOLERANCE = 50, 1e-4
#: Single characters only: the regex engine looks those up in a table, unlike ranges.
NO_WORD = r"""[ \t\n\r\x0B\f.,;:!?"'()#*$%&|<>]+"""


@dataclass(frozen=True)
class Classifier:
    """Logistic regression: per domain a start value, and per word hash what it adds."""

    start: tuple[float, ...]
    words: dict[int, tuple[float, ...]]


def domain(quality: Column, toxic: Column) -> Column:
    """Number of the domain that two flags name; null if they don't."""
    return F.when(toxic == 1, 2).when((toxic == 0) & (quality == 0), 1).when((toxic == 0) & (quality == 1), 0)


def _tenth(share: Column) -> Column:
    return F.coalesce(F.ceil(10 * share), F.lit(0)).cast("string")


def _marked(text: Column, marks: str) -> Column:
    """In tenths, rounded up, how much of a text its ``marks`` are."""
    length = F.char_length(text)
    return _tenth(F.try_divide(length - F.char_length(F.regexp_replace(text, marks, "")), length))


def word_hashes(text: Column) -> Column:
    """Hashes of a text's lower-case words."""
    return F.transform(F.split(F.lower(text), NO_WORD), lambda w: F.xxhash64(w))


def style_hashes(text: Column, hashes: Column) -> Column:
    """Made-up words for how much of a text is capitals, symbols and words said twice in a row."""
    again = F.zip_with(F.slice(hashes, 2, F.size(hashes)), hashes, lambda a, b: a == b)
    repeated = F.try_divide(F.size(F.filter(again, lambda same: same)), F.size(hashes))
    return F.array(*(F.xxhash64(F.lit(name), tenth) for name, tenth in (
        ("capitals", _marked(text, "[A-Z]+")), ("symbols", _marked(text, "[#*$%&|<>!]+")), ("repeated", _tenth(repeated)))))


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS, max_words: int = MAX_WORDS) -> Classifier:
    """Learn from at most about ``sample_docs`` labelled documents, chosen by a hash of
    their id. At most ``max_words`` words reach the driver: those that tell most."""
    named = labels.select(F.col("doc_id").alias("labelled"), domain(F.col("quality"), F.col("toxic")).alias("domain"))
    named = named.filter(F.col("domain").isNotNull() & F.col("labelled").isNotNull())
    share = min(1.0, sample_docs / max(named.count(), 1))
    chosen = named.filter(F.pmod(F.xxhash64("labelled"), F.lit(1 << 30)) <= int(share * (1 << 30)))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        chosen, F.col("doc_id") == F.col("labelled"))
    held = bound(word_hashes(F.col("text")), lambda h: F.array_distinct(F.concat(h, style_hashes(F.col("text"), h))))
    seen = staged(texts.select("domain", held.cast("array<string>").alias("words")), "labelled-words")
    found = {r.domain: r["count"] for r in seen.groupBy("domain").count().collect()}
    docs_in = [found.get(k, 0) for k in range(len(DOMAINS))]
    total = sum(docs_in)
    prior = tuple(math.log((n + 1) / (total + len(DOMAINS))) for n in docs_in)
    words = telling_words(seen, docs_in, max_words)
    if not words:
        return Classifier(prior, {})
    marked = CountVectorizerModel.from_vocabulary(words, "words", "held").setBinary(True)
    model = LogisticRegression(featuresCol="held", labelCol="domain", family="multinomial", maxIter=PASSES,
                               regParam=PENALTY, standardization=False).fit(marked.transform(seen))
    weights, start = model.coefficientMatrix.toArray(), list(model.interceptVector)
    # Domains after the last one seen have no weights.
    absent = len(DOMAINS) - len(start)
    start += [min(start) + p for p in prior[len(start):]]
    return Classifier(tuple(map(float, start)),
                      {int(w): (*map(float, weights[:, i]), *[0.0] * absent) for i, w in enumerate(words)})


def telling_words(seen: DataFrame, docs_in: list[int], max_words: int) -> list[str]:
    """Words that documents of one domain hold clearly more or less often than the others."""
    total = sum(docs_in)
    counts = seen.select("domain", F.explode("words").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("all"), *(F.count_if(F.col("domain") == k).alias(f"in_{k}") for k in range(len(DOMAINS))))
    mean = F.col("all") / max(total, 1)

    def clarity(k: int) -> Column:
        n, rest = max(docs_in[k], 1), max(total - docs_in[k], 1)
        gap = F.abs(F.col(f"in_{k}") / n - (F.col("all") - F.col(f"in_{k}")) / rest)
        return gap / F.sqrt(mean * (1 - mean) * (1 / n + 1 / rest) + 1e-12)

    clear = counts.filter(F.col("all") >= 5).withColumn("clarity", F.greatest(*map(clarity, range(len(DOMAINS)))))
    found = clear.filter(F.col("clarity") >= CLEAR).orderBy(F.desc("clarity"), "word").limit(max_words)
    return [r.word for r in found.collect()]


def posteriors(hashes: Column, model: Classifier) -> Column:
    """Array of the domains' probabilities given the hashes of a text's words."""
    if not model.words:
        odds = F.array(*map(F.lit, model.start))
    else:
        known = F.array_distinct(F.filter(hashes, lambda w: w.isin(*model.words)))
        places = F.array(*map(F.lit, model.words))
        adds = F.array(*(F.array(*map(F.lit, v)) for v in model.words.values()))
        odds = F.aggregate(known, F.array(*map(F.lit, model.start)), lambda acc, w: F.zip_with(
            acc, F.element_at(adds, F.array_position(places, w).cast("int")), lambda a, b: a + b))
    scaled = bound(odds, lambda o: F.transform(o, lambda x: F.exp(x - F.array_max(o))))
    return bound(scaled, lambda e: F.transform(e, lambda x: x / F.aggregate(e, F.lit(0.0), lambda a, b: a + b)))


def rate_after(steps: list[list[float]]) -> Column:
    """A document's rate after descending by each of ``steps``, from 1 and never below 0."""
    rate = F.lit(1.0)
    for gradient in steps:
        rate = F.greatest(F.lit(0.0), rate - sum(F.col(f"p_{d}") * g for d, g in zip(DOMAINS, gradient)))
    return rate


def fit_rates(members: DataFrame, weights: dict[str, float], repeats: float | None = REPEATS) -> Column:
    """Rates that make the expected tokens of ``members`` (n_tokens and p_<domain>) match
    ``weights``, in a corpus in which the first domain keeps its tokens. A domain too scarce
    for its share is repeated ``repeats`` times and no more, or a few texts would fill the share
    with copies; the shares reached are logged. Errors are weighed by the inverse of a domain's present tokens and steps by a
    document's length. The largest curvature is then 1, so full steps always descend."""
    def held(rate: Column) -> list[float]:
        sums = members.agg(*(F.sum(rate * F.col("n_tokens") * F.col(f"p_{d}")).alias(d) for d in DOMAINS)).first()
        return [sums[d] or 0.0 for d in DOMAINS]

    present = held(F.lit(1.0))
    total = present[0] / weights[DOMAINS[0]]
    most = math.inf if repeats is None else repeats
    target = [min(total * weights[d], most * p) if p else 0.0 for d, p in zip(DOMAINS, present)]
    steps: list[list[float]] = []
    now, moved = present, total
    while len(steps) < STEPS and moved > TOLERANCE * total:
        steps.append([(n - t) / p if p else 0.0 for n, t, p in zip(now, target, present)])
        before, now = now, held(rate_after(steps))
        moved = max(abs(n - b) for n, b in zip(now, before))
    log.info("domain shares reached: %s", {d: n / (sum(now) or 1) for d, n in zip(DOMAINS, now)})
    return rate_after(steps)


def members_of(docs: DataFrame, model: Classifier) -> DataFrame:
    """Each document, whole, as ``row`` with its n_tokens (words) and posteriors p_<domain>."""
    text = F.coalesce(docs["text"], F.lit(""))
    scored = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), bound(word_hashes(text), lambda hashes: F.struct(
        F.size(hashes).cast("long").alias("n_tokens"),
        posteriors(F.concat(hashes, style_hashes(text, hashes)), model).alias("p"))).alias("s"))
    return scored.select("row", "s.n_tokens", *(F.col("s.p")[k].alias(f"p_{d}") for k, d in enumerate(DOMAINS)))


def _copies(rate: Column, doc_id: str) -> Column:
    """The rate rounded up or down at random, by a hash of the id, so that copies meet the rate
    on average."""
    return F.floor(rate + F.pmod(F.xxhash64(doc_id, F.lit("mix")), F.lit(1 << 30)) / (1 << 30)).cast("int")


def _fitted(docs: DataFrame, labels: DataFrame, weights: dict[str, float],
            repeats: float | None) -> tuple[Classifier, DataFrame, Column]:
    """The classifier, every document's id, words and posteriors, and the rate in terms of those."""
    model = train(docs, labels)
    members = staged(members_of(docs.select("doc_id", "text"), model).select(
        F.col("row.doc_id").alias("doc_id"), "n_tokens", *(f"p_{d}" for d in DOMAINS)), "domain-members")
    return model, members, fit_rates(members, weights, repeats) if model.words else F.lit(1.0)


def mixing_rates(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS,
                 repeats: float | None = REPEATS) -> DataFrame:
    """Per row: doc_id, n_tokens (words), the posterior of each domain, its sampling rate, and
    copies: how often to take it. If no domain could be learned, every rate is 1."""
    _, members, rate = _fitted(docs, labels, weights, repeats)
    return members.withColumn("rate", rate).withColumn("copies", _copies(F.col("rate"), "doc_id"))


def mixed(docs: DataFrame, labels: DataFrame, weights: dict[str, float] = WEIGHTS,
          repeats: float | None = REPEATS) -> DataFrame:
    """The documents, each as often as its copies say, with all their columns. Posteriors are
    worked out again on the way, so texts need not be joined with their rates."""
    model, _, rate = _fitted(docs, labels, weights, repeats)
    taken = members_of(docs, model).select("row", _copies(rate, "row.doc_id").alias("n")).filter("n > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), "n"))).select("row.*")
