"""Near-duplicate documents by SimHash, found through balls of half the radius.

Two fingerprints within ``2 * r`` bits of each other have a common neighbour within ``r``
bits of both. Each distinct fingerprint therefore sends itself to all its neighbours within
``r``, a shuffle brings together those that meet, and pairs are kept after counting their
differing bits. A neighbour can only be reached from its own ball, so no group is large,
whatever the number of copies. Components grow by smallest labels over the links.

Texts without words have fingerprint zero. Rows without an id get a fingerprint but take no
part; rows that share an id are linked like any others, and have one component.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.tables import staged

ASCII_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
SEED = 42


def shingle_hashes(text: bytes, words_each: int) -> np.ndarray:
    words = text.translate(ASCII_LOWER).split()
    joined, digest = memoryview(b" ".join(words)), xxhash.xxh64_intdigest
    if len(words) <= words_each:
        return np.array([digest(joined, SEED)] if words else [], np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-words_each] + 1)
    spans = zip(starts.tolist(), ends[words_each - 1:].tolist())
    return np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)


def fingerprint(text: bytes, words_each: int) -> int:
    """64 bits, each set if it is in over half of the hashes of all shingles."""
    hashes = shingle_hashes(text, words_each)
    if not len(hashes):
        return 0
    counts = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        rows = np.unpackbits(hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1,
                             bitorder="little")
        counts += rows.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, words_each: int) -> DataFrame:
    """(doc_id, fp) of every row; fp holds the 64 bits as a signed long."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py() or b"", words_each) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.array(found, np.uint64).view(np.int64))], ["doc_id", "fp"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(compute, "doc_id long, fp long")


def ball(radius: int) -> list[tuple[int, int]]:
    """(mask, number of bits) of all masks of up to ``radius`` of 64 bits, as signed longs."""
    masks = [(sum(1 << b for b in bits), r) for r in range(radius + 1) for bits in combinations(range(64), r)]
    return [(m - (1 << 64) if m >> 63 else m, r) for m, r in masks]


def links(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Pairs (a, b) of fingerprints at most ``max_bits`` apart that connect everything such
    pairs connect. Those that meet at a neighbour are all linked to one of them, which lies
    in the smaller half of the distance, so no group is paired out."""
    near, far = max_bits // 2, (max_bits + 1) // 2
    masks = F.array(*(F.struct(F.lit(m).cast("long").alias("mask"), F.lit(r).alias("bits")) for m, r in ball(far)))
    sent = distinct.select("fp", F.explode(masks).alias("m")).select(
        F.col("fp").bitwiseXOR(F.col("m.mask")).alias("at"), "fp", F.col("m.bits").alias("bits"))
    hub = F.min(F.when(F.col("bits") <= near, F.col("fp"))).over(Window.partitionBy("at"))
    pairs = sent.select(hub.alias("a"), F.col("fp").alias("b")).filter("a != b")
    return pairs.filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).distinct()


def components(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """(fp, label): the smallest ``label`` of all fingerprints that links reach. Each round
    takes the smallest label among neighbours and then that label's own label, which halves
    the way left; only linked fingerprints are looked at."""
    both = staged(pairs.union(pairs.select("b", "a")), "links")
    linked = both.select(F.col("a").alias("fp")).distinct()
    labels = staged(nodes.join(linked, "fp", "left_semi"), "labels")
    while True:
        near = both.join(labels.withColumnRenamed("fp", "b"), "b").groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels.fp == near.a).select(
            "fp", "label", F.least("label", "near").alias("best"))
        jump = lower.groupBy(F.col("label").alias("old")).agg(F.min("best").alias("jumped"))
        after = staged(lower.join(jump, F.col("label") == F.col("old")).select(
            "fp", F.least("best", "jumped").alias("label"), (F.least("best", "jumped") < F.col("label")).alias("moved")),
            "labels")
        labels = after.select("fp", "label")
        if after.filter("moved").isEmpty():
            return nodes.join(labels.withColumnRenamed("label", "reached"), "fp", "left").select(
                "fp", F.coalesce("reached", "label").alias("label"))


def near_duplicates(docs: DataFrame, words_each: int = 3, max_bits: int = 2) -> DataFrame:
    """doc_id, fingerprint as 16 hexadecimal digits, and component_id: the smallest doc_id
    that links of at most ``max_bits`` differing bits reach."""
    prints = staged(fingerprints(docs, words_each), "fingerprints")
    nodes = staged(prints.filter(F.col("doc_id").isNotNull()).groupBy("fp").agg(F.min("doc_id").alias("label")),
                   "distinct-fingerprints")
    found = components(nodes, links(nodes, max_bits)).withColumnsRenamed({"fp": "of", "label": "component_id"})
    return prints.join(found, prints.fp == F.col("of"), "left").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id"))


def one_of_each_group(docs: DataFrame, words_each: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents, as they are, but for near copies of one with a smaller id. Rows without
    an id stay."""
    groups = near_duplicates(docs, words_each, max_bits)
    copies = groups.groupBy("doc_id").agg(F.min("component_id").alias("first")).filter("first < doc_id").select(
        F.col("doc_id").alias("copy_id"))
    return docs.join(copies, docs.doc_id == copies.copy_id, "left_anti")
