"""Documents that hold items of a benchmark.

A document holds an item of ``n`` words if one of its windows of ``n`` words is similar enough
to it, or the whole text if that is shorter. The similarity is that of their five-word
shingles, where repeats count.

Windows and items are compared by SimHash first. A fingerprint's 64 bits are cut into blocks. Two
fingerprints within RADIUS bits agree in at least one block but for a few bits, so each item is
filed under all such values of each of its blocks, and a window looks its own blocks up. What it
finds is then compared exactly. Fingerprints of windows at a similarity of 0.8 differ in about ten
bits, and in more than RADIUS in about one of a thousand.

Not every window needs a fingerprint. An item's rarest shingles, a few more than an altered copy
can lack, mark where it may stand; phrases that many items share mark nothing. The marks are
found while texts are read, and only the passages around them go further: texts are never
shuffled.

Items of fewer than five words have no shingle and must stand in the text word for word.

Everything is built-in DataFrame functions. Texts are compared as lower-case words without
punctuation. In scripts written without spaces, such as Chinese or Thai, every character
counts as a word. Null texts, null ids and items without words match nothing.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from caselens.llm.arrays import bound
from caselens.llm.tables import broadcast_up_to, staged, text_key

SHINGLE = 5
SIMILARITY = 0.8
#: Widths of a fingerprint's blocks, and bits in which a block may differ when it is looked up.
#: RADIUS follows: with 19 differing bits, one of five blocks holds three or fewer.
BLOCKS, NEAR_BITS = (13, 13, 13, 13, 12), 3
RADIUS = len(BLOCKS) * (NEAR_BITS + 1) - 1
#: Items whose marks are looked for in one pass over the texts; a larger benchmark takes several.
ITEMS_AT_ONCE = 2_000
#: Rows of a table with a few numbers each that may be sent to all tasks.
SENT_ROWS = 2_000_000
NO_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: A character of a script without spaces (Thai, Lao, Burmese, Khmer, Japanese, Chinese), as
#: group 1, or of its punctuation. All lie above the letters that the first part passes over.
UNSPACED = (r"(?=[^\x00-\x{0DFF}])(?:([\x{0E00}-\x{0EFF}\x{1000}-\x{109F}\x{1780}-\x{17FF}\x{3005}-\x{3007}"
            r"\x{3040}-\x{30FF}\x{31F0}-\x{31FF}\x{3400}-\x{4DBF}\x{4E00}-\x{9FFF}\x{F900}-\x{FAFF}\x{FF66}-\x{FF9F}"
            r"\x{20000}-\x{3FFFF}])|[\x{3000}-\x{303F}\x{FF00}-\x{FF0F}\x{FF1A}-\x{FF20}\x{FF3B}-\x{FF40}\x{FF5B}-\x{FF65}])")


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.regexp_replace(F.lower(text), UNSPACED, " $1 "), NO_WORD), "")


def shingles(words: Column, length: int = SHINGLE) -> Column:
    """Hashes of the ``length`` words that begin at every word."""
    return F.when(F.size(words) >= length, F.transform(
        F.sequence(F.lit(1), F.size(words) - (length - 1)),
        lambda i: F.xxhash64(F.slice(words, i, length)))).otherwise(F.array().cast("array<long>"))


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two lists of hashes in which repeats count."""
    times = lambda xs, x: F.size(xs) - F.size(F.array_remove(xs, x))
    shared = F.when(F.size(F.array_distinct(b)) == F.size(b), F.size(F.array_intersect(a, b))).otherwise(F.aggregate(
        F.array_distinct(b), F.lit(0), lambda n, x: n + F.least(times(a, x), times(b, x))))
    return bound(shared, lambda n: n / (F.size(a) + F.size(b) - n))


def fingerprint(hashes: Column) -> Column:
    """64 bits, each set if it is in over half of the hashes."""
    mostly = lambda bit: 2 * F.size(F.filter(hashes, lambda h: F.getbit(h, bit) == 1)) > F.size(hashes)
    one = lambda bit: F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("long"), lambda bits, bit: F.when(
        mostly(bit), bits.bitwiseOR(one(bit))).otherwise(bits))


def block_values(bits: Column) -> Column:
    """(block, value) of each block of a fingerprint."""
    starts = [sum(BLOCKS[:i]) for i in range(len(BLOCKS))]
    return F.array(*(F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(bits, start).bitwiseAND(
        (1 << width) - 1).cast("int").alias("value")) for i, (start, width) in enumerate(zip(starts, BLOCKS))))


def near_values(bits: Column) -> Column:
    """(block, value) of all values within NEAR_BITS bits of each block of a fingerprint."""
    masks = [[sum(1 << b for b in some) for n in range(NEAR_BITS + 1) for some in combinations(range(width), n)]
             for width in BLOCKS]
    return F.flatten(F.transform(block_values(bits), lambda b: F.transform(
        F.get(F.lit(masks), b["block"]), lambda mask: F.struct(
            b["block"].alias("block"), b["value"].bitwiseXOR(mask).alias("value")))))


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """(item_id, item_key, n_words, item_hashes, bits) of every item. Short ones have one hash, of
    all their words. The key tells apart items that share an id."""
    items = benchmark.filter(F.col("item_id").isNotNull() & F.col("text").isNotNull()).select(
        "item_id", words_of(F.col("text")).alias("words")).filter(F.size("words") > 0)
    hashed = items.select("item_id", F.xxhash64("words").alias("item_key"), F.size("words").alias("n_words"),
                          F.when(F.size("words") < SHINGLE, F.array(F.xxhash64("words"))).otherwise(
                              shingles(F.col("words"))).alias("item_hashes")).distinct()
    return staged(hashed.withColumn("bits", fingerprint(F.col("item_hashes"))), "benchmark-items")


def item_marks(items: DataFrame, similarity: float) -> DataFrame:
    """(h, size, enough): the rarest shingles of the items of ``size`` shingles, and how many of
    them a window similar enough holds at least."""
    size = F.size("item_hashes")
    # A whole text shorter than the item may lack more of it than a window of its length.
    may_lack, window_lacks = (F.floor(size * share + 1e-9).cast("int") for share in (
        1 - similarity, (1 - similarity) / (1 + similarity)))
    held = items.dropDuplicates(["item_key"]).select("item_key", size.alias("size"), may_lack.alias("may_lack"), window_lacks.alias(
        "window_lacks"), F.explode(F.array_distinct("item_hashes")).alias("h"))
    rarest = Window.partitionBy("item_key").orderBy("holders", "h")
    ranked = held.withColumn("holders", F.count(F.lit(1)).over(Window.partitionBy("h"))).withColumn(
        "rank", F.row_number().over(rarest)).filter(F.col("rank") <= F.col("may_lack") + 1)
    marks = ranked.withColumn("marks", F.count(F.lit(1)).over(Window.partitionBy("item_key")))
    return marks.groupBy("h", "size").agg(F.min(F.greatest(F.lit(1), F.col("marks") - F.col("window_lacks"))).cast("int").alias("enough"))


def with_text(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        "doc_id", text_key().alias("text_key"), "text")


def marked_passages(docs: DataFrame, marks: list[int], reach: int) -> DataFrame:
    """(doc_id, text_key, first, hashes, n_hashes): the shingles within ``reach`` words of a mark,
    from word ``first`` on, and how many the whole text has. Marks close to each other share a
    passage."""

    def around(at: Column) -> Column:
        """First and last word of each passage, given the marks' places."""
        apart = lambda k: (k == 1) | (F.element_at(at, k) - F.try_element_at(at, F.greatest(k - 1, F.lit(1))) > 2 * reach)
        opening = F.filter(F.sequence(F.lit(1), F.size(at)), apart)
        return bound(opening, lambda o: F.transform(o, lambda k, n: F.struct(
            F.greatest(F.element_at(at, k) - reach, F.lit(0)).alias("first"),
            (F.element_at(at, F.coalesce(F.get(o, n + 1), F.size(at) + 1) - 1) + reach).alias("last"))))

    def cut(hashes: Column) -> Column:
        places = F.array_compact(F.transform(hashes, lambda h, i: F.when(h.isin(marks), i)))
        return F.transform(bound(places, lambda at: F.when(F.size(at) > 0, around(at))), lambda p: F.struct(
            p["first"].alias("first"), F.slice(hashes, p["first"] + 1, p["last"] - p["first"] + 1).alias("hashes"),
            F.size(hashes).alias("n_hashes")))

    passages = bound(bound(words_of(F.col("text")), lambda w: shingles(w)), cut)
    return with_text(docs).select("doc_id", "text_key", F.explode(passages).alias("p")).select("doc_id", "text_key", "p.*")


def windows_to_compare(passages: DataFrame, marks: DataFrame) -> DataFrame:
    """(doc_id, start, size, held, bits): the windows of an item's size that hold enough marks of
    such items, with their shingles and fingerprint."""
    keys = ["doc_id", "text_key", "first"]
    met = passages.select(*keys, F.posexplode("hashes").alias("at", "h")).join(marks, "h").groupBy(*keys, "size").agg(
        F.sort_array(F.collect_set(F.col("first") + F.col("at"))).alias("seen"), F.min("enough").alias("enough"))
    seen, size, n = F.col("seen"), F.col("size"), F.col("enough")
    # A window with the n marks from the i-th on, but not the one before it, starts in this range.
    ranges = F.when(F.size(seen) >= n, F.transform(F.sequence(F.lit(1), F.size(seen) - n + 1), lambda i: F.struct(
        F.greatest(F.when(i > 1, F.try_element_at(seen, F.greatest(i - 1, F.lit(1))) + 1).otherwise(0),
                   F.element_at(seen, i + n - 1) - size + 1).alias("low"), F.element_at(seen, i).alias("high"))))
    starts = met.select(*keys, "size", F.explode(ranges).alias("r")).join(passages, keys)
    high = F.least("r.high", F.greatest(F.col("n_hashes") - F.col("size"), F.lit(0)))
    windows = starts.filter(F.col("r.low") <= high).select(
        "doc_id", "first", "size", "hashes", F.explode(F.sequence("r.low", high)).alias("start"))
    held = windows.select("doc_id", "start", "size", F.slice("hashes", F.col("start") - F.col("first") + 1, F.col("size")).alias("held"))
    return held.withColumn("bits", fingerprint(F.col("held")))


def leaks_of(docs: DataFrame, items: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, item_id, n_words, start, differing_bits, similarity) of windows similar to ``items``."""
    marks = staged(item_marks(items, similarity), "item-marks")
    looked_for = [r.h for r in marks.select("h").distinct().collect()]
    reach = marks.agg(F.max("size")).first()[0] or 1
    passages = staged(marked_passages(docs, looked_for, reach), "marked-passages")
    windows = staged(windows_to_compare(passages, broadcast_up_to(marks, SENT_ROWS)), "marked-windows")
    filed = staged(items.dropDuplicates(["item_key"]).select(
        "item_key", F.size("item_hashes").alias("size"), F.col("bits").alias("item_bits"),
        F.inline(near_values(F.col("bits")))), "near-fingerprints")
    differing = F.bit_count(F.col("bits").bitwiseXOR(F.col("item_bits")))
    met = windows.withColumn("b", F.explode(block_values(F.col("bits")))).select("*", "b.*").drop("b").join(
        broadcast_up_to(filed, SENT_ROWS), ["size", "block", "value"]).filter(differing <= RADIUS)
    # The same pair may meet in several blocks.
    pairs = met.groupBy("doc_id", "start", "item_key").agg(F.first("held").alias("held"), F.first(differing).alias("differing_bits"))
    compared = pairs.join(items.drop("bits"), "item_key").withColumn(
        "similarity", weighted_similarity(F.col("held"), F.col("item_hashes")))
    return compared.filter(F.col("similarity") >= similarity).select(
        "doc_id", "item_id", "n_words", "start", "differing_bits", "similarity")


def short_items_held(docs: DataFrame, short: DataFrame, lengths: list[int]) -> DataFrame:
    """Like :func:`leaks_of`, for items of the given ``lengths`` in words, all below SHINGLE."""
    looked_for = [r[0] for r in short.select(F.col("item_hashes")[0]).distinct().collect()]
    placed = lambda hashes: F.array_compact(F.transform(hashes, lambda h, at: F.when(
        h.isin(looked_for), F.struct(h.alias("h"), at.alias("start")))))
    runs = with_text(docs).select("doc_id", F.explode(bound(words_of(F.col("text")), lambda w: F.concat(
        *(placed(shingles(w, n)) for n in lengths)))).alias("run")).select("doc_id", "run.*")
    return runs.join(short.withColumn("h", F.col("item_hashes")[0]), "h").select(
        "doc_id", "item_id", "n_words", "start", F.lit(0).alias("differing_bits"), F.lit(1.0).alias("similarity"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row for each document and item it holds, at its best place: doc_id, item_id,
    first_word, n_words, differing_bits (of their SimHashes) and similarity. Clean documents
    have no row. Below a ``similarity`` of 0.8, fingerprints miss more."""
    every = benchmark_items(benchmark)
    portions = every.count() // ITEMS_AT_ONCE + 1
    found = []
    for i in range(portions):
        items = every.filter(F.pmod("item_key", F.lit(portions)) == i)
        short = items.filter(F.col("n_words") < SHINGLE)
        found.append(leaks_of(docs, items.filter(F.col("n_words") >= SHINGLE), similarity))
        if lengths := [r.n_words for r in short.select("n_words").distinct().collect()]:
            found.append(short_items_held(docs, short, lengths))
    best = reduce(DataFrame.unionByName, found).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("similarity", (-F.col("start")).alias("place"), "n_words", "differing_bits")).alias("b"))
    return best.select("doc_id", "item_id", (-F.col("b.place")).cast("long").alias("first_word"),
                       F.col("b.n_words").cast("long").alias("n_words"), "b.differing_bits", "b.similarity")


def without_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents that hold no item, as they are. Rows without an id stay."""
    leaking = staged(find_leaks(docs, benchmark, similarity).select(
        F.col("doc_id").alias("leaking_id")).distinct(), "leaking-documents")
    return docs.join(broadcast_up_to(leaking, SENT_ROWS), docs.doc_id == leaking.leaking_id, "left_anti")
