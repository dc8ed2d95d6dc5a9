"""Token ids of a corpus in fixed-width bit-packed blocks.

Documents are range-partitioned and sorted by id; each task encodes its share and packs
whole documents into blocks, every id in the fewest bits that hold the vocabulary. A stored
row is one block: its shard, its place in the shard, how many ids of the shard come before it, the
offsets of its documents and the packed bytes. Spark writes the rows as Parquet, so a lost executor's blocks are written
again whole, and any store that Spark reaches will do. Since widths are fixed, id ``i`` of a
block starts at bit ``i * bits``: numpy unpacks any slice without reading what is before it.

Rows without a text hold no tokens but the end id. Rows without an id come first; rows that
share one are ordered by a hash of their text.
"""

from __future__ import annotations

import json
import re
import zlib
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caselens.llm.tables import text_key

BLOCK_TOKENS = 1 << 18
CACHED_PIECES = 1_000_000
#: How a byte-level tokenizer splits a text before it looks for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
UNCOMMON = re.compile("[^\\t\\n\\r -~\xa1-\u024f]")
BLANK_RUN, WORD_END = re.compile(r"\s "), re.compile(r"(?<=\S)(?= )")
BLOCKS = ("shard int, block int, first_in_shard long, bits int, n_tokens long, doc_ids array<long>, "
          "doc_starts array<long>, payload binary")


def bits_for(vocabulary: int) -> int:
    return max(1, (vocabulary - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` as consecutive ``bits``-wide little-endian fields."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    fields = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits]
    return np.packbits(fields, bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block, reading only the bytes that hold them."""
    first, last = start * bits // 8, -(-stop * bits // 8)
    part = np.frombuffer(payload, np.uint8, last - first, first)
    if bits in (8, 16, 32):
        return part.view(f"<u{bits // 8}").astype(np.uint32)
    skip = start * bits - first * 8
    fields = np.unpackbits(part, bitorder="little")[skip:skip + (stop - start) * bits].reshape(-1, bits)
    wide = np.zeros((len(fields), 32), np.uint8)
    wide[:, :bits] = fields
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


def _byte_letters() -> dict[int, int]:
    """The letter that stands for each byte in a byte-level vocabulary: itself if visible."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: b for b in shown} | {b: 256 + n for n, b in enumerate(hidden)}


class _Pieces:
    """Ids, as bytes, of the pieces of text met so far, each encoded after ``before``. The
    tokenizer's model is asked directly for pieces in common letters, as its own way of
    splitting a text takes far longer than the model."""

    def __init__(self, tokenizer, before: str):
        import regex

        self.tokenizer, self.model, self.before = tokenizer, tokenizer.model, before
        self.split, self.letters = regex.compile(SPLIT).findall, _byte_letters()
        self.known: dict[str, bytes] = {}

    def encode(self, piece: str) -> bytes:
        text = self.before + piece
        if piece.isascii() and piece.isalpha():
            words = [text]
        elif piece.isascii() and piece[:-1].isalpha() and piece[-1] in ",.":
            words = [text[:-1], text[-1]]
        elif UNCOMMON.search(text):
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        else:
            words = self.split(text)
        return array("I", [token.id for word in words for token in self.model.tokenize(
            word.encode().decode("latin-1").translate(self.letters))]).tobytes()

    def ids(self, pieces: list[str]) -> bytes:
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        for piece in set(pieces).difference(self.known):
            self.known[piece] = self.encode(piece)
        return b"".join(map(self.known.__getitem__, pieces))


@lru_cache(maxsize=2)
def _encoder(tokenizer_json: str) -> Callable[[str], np.ndarray]:
    """Encodes a text. A byte-level tokenizer with its usual split never joins a word with
    the space after it, so texts are cut there and each distinct piece is encoded once."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    spec = json.loads(tokenizer_json)
    split = spec.get("pre_tokenizer") or {}
    special = [t["content"] for t in spec.get("added_tokens", [])]
    opening, others = _Pieces(tokenizer, ""), _Pieces(tokenizer, " ")

    def whole(text: str) -> np.ndarray:
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")

    def by_piece(text: str) -> np.ndarray:
        if any(s in text for s in special):
            return whole(text)
        if BLANK_RUN.search(text):
            first, *rest = WORD_END.split(text)
            rest = [r[1:] for r in rest]
        else:
            first, *rest = text.split(" ")
        return np.frombuffer(opening.ids([first]) + others.ids(rest), "<u4")

    usual = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
             and not split.get("add_prefix_space") and not spec.get("normalizer"))
    return by_piece if usual else whole


def write_tokens(docs: DataFrame, path: str, tokenizer_json: str, end_id: int = 0,
                 block_tokens: int = BLOCK_TOKENS) -> None:
    """Encode every document, end it with ``end_id`` and write the blocks to ``path``."""
    from tokenizers import Tokenizer

    bits = bits_for(max(Tokenizer.from_str(tokenizer_json).get_vocab_size(), end_id + 1))
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, shard, block, before = _encoder(shared.value), TaskContext.get().partitionId(), 0, 0
        doc_ids, parts, starts, size = [], [], [], 0
        end = np.array([end_id], "<u4")

        def row() -> pa.RecordBatch:
            values = (shard, block, before, bits, size, doc_ids, starts, pack(np.concatenate(parts), bits))
            types = (pa.int32(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()),
                     pa.binary())
            names = ["shard", "block", "first_in_shard", "bits", "n_tokens", "doc_ids", "doc_starts", "payload"]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(values, types)], names)

        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = encode(text.as_py() or "")
                doc_ids.append(doc_id)
                starts.append(size)
                parts += [ids, end]
                size += len(ids) + 1
                if size >= block_tokens:
                    yield row()
                    doc_ids, parts, starts, size, block, before = [], [], [], 0, block + 1, before + size
        if doc_ids:
            yield row()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", text_key().alias("text_key"))
    order = ["doc_id", "text_key"]
    ordered = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    ordered.mapInArrow(blocks, BLOCKS).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for b in batch.to_pylist():
            ids = unpack(b["payload"], b["bits"], 0, b["n_tokens"])
            edges = [*b["doc_starts"], b["n_tokens"]]
            spans = list(zip(edges, edges[1:]))
            yield pa.RecordBatch.from_arrays([
                pa.array(b["doc_ids"], pa.int64()),
                pa.array([b["first_token"] + s for s, _ in spans], pa.int64()),
                pa.array([e - s for s, e in spans], pa.int64()),
                pa.array([zlib.crc32(ids[s:e].astype("<u4").tobytes()) for s, e in spans], pa.int64())],
                ["doc_id", "start", "n_tokens", "ids_crc32"])


def blocks_with_starts(spark: SparkSession, path: str) -> DataFrame:
    """The stored blocks with ``first_token``: how many ids all blocks before hold. Only the
    shards' sizes are added up, one number for each writing task; the blocks stay where they are."""
    blocks = spark.read.schema(BLOCKS).parquet(path)
    sizes = blocks.groupBy("shard").agg(F.sum("n_tokens").alias("held"))
    before = F.expr("coalesce(sum(held) OVER (ORDER BY shard ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)")
    starts = sizes.select("shard", before.alias("shard_start"))
    return blocks.join(F.broadcast(starts), "shard").withColumn("first_token", F.col("shard_start") + F.col("first_in_shard"))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per document, unpacked from the stored blocks: doc_id, start (ids of all documents
    before it), n_tokens with the end id, and ids_crc32 over them as 32-bit integers."""
    return blocks_with_starts(spark, path).mapInArrow(
        _documents, "doc_id long, start long, n_tokens long, ids_crc32 long")
