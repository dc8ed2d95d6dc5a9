"""The corpus pipeline on a small corpus whose outcome is known. All texts are invented."""

import os
import random
import zlib
from array import array

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from caselens.llm import jobs, licenses


@pytest.fixture()
def corpus(scratch):
    r = random.Random(6)
    words = ["".join(r.choice("abcdefghijklmnop") for _ in range(r.randint(2, 8))) for _ in range(5000)]
    text = lambda n: " ".join(r.choices(words, k=n)).capitalize() + "."
    clean = {i: text(r.randint(40, 300)) for i in range(60)}
    item = text(30)
    rows = [*clean.items(), *((100 + i, clean[i]) for i in range(8)), (200, f"{text(60)} {item} {text(60)}"), (201, "too short"),
            (202, None), (203, ""), (204, "again and again " * 200), (3, clean[3])]

    def write(items, labels=()):
        ids, texts = zip(*rows) if items else ((), ())
        tables = {"documents": {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string()),
                                **{c: pa.array(["x"] * len(ids)) for c in ("of_doc", "copy_number", "row", "n", "size", "p_good")}},
                  "benchmark": {"item_id": pa.array([1, 2]), "text": pa.array([item, None])},
                  "labels": {"doc_id": pa.array(labels, pa.int64()), "quality": pa.array([1] * len(labels), pa.int32()),
                             "toxic": pa.array([0] * len(labels), pa.int32())}}
        for name, columns in tables.items():
            pq.write_table(pa.table(columns), f"{scratch}/{name}.parquet")
        return scratch

    return write, clean


def test_clean_documents_reach_the_token_files_once(spark, corpus):
    from tokenizers import Tokenizer
    write, clean = corpus
    found = corpus_pipeline.run(spark, write(True)).orderBy("start").collect()
    encode = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE)).encode
    at, expected = 0, []
    for doc_id, text in sorted([*clean.items(), (3, clean[3])]):
        ids = [*encode(text, add_special_tokens=False).ids, 0]
        expected.append((doc_id, at, len(ids), zlib.crc32(array("I", ids).tobytes())))
        at += len(ids)
    assert [tuple(r) for r in found] == expected


def test_an_empty_corpus_gives_an_empty_result(spark, corpus):
    assert corpus_pipeline.run(spark, corpus[0](False)).count() == 0


def test_license_scan_counts_words_once():
    """Each place is that of a plain search, also in a text with very many phrases."""
    words = ("see the mit license or apache license now " * 5000).split()
    places = licenses.phrase_places(f" {' '.join(words)} ".encode())
    expected = [(i, "mit") for i in range(len(words)) if words[i:i + 2] == ["mit", "license"]]
    assert [p for p in places if p[1] == "mit"] == expected
