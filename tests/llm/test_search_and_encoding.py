"""Merkle manifest, ranked search and byte-pair encoding on small rows, against plain loops and the tokenizer's library."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from hashlib import sha256

import pytest

from tailrisk.llm import byte_pairs, lexical, merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, path string, score double, node string"
LETTERS = "ab the 's 're 'll ing 12 !! \n \t   日本語 é 🙂 ' = <|endoftext|>".split(" ")


def rows_of(texts):
    """Rows made up for the tests; some fields are null, some columns have names that the operators use."""
    langs = ["en", "en", "de", None, "en", "ß"]
    return [
        (i * 3, t, langs[i % 6], None if i % 5 == 0 else "s", None if i % 7 == 0 else len(t or ""), "p", 0.5, "n")
        for i, t in enumerate(texts)
    ]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(9)
    words = [f"w{i}" for i in range(60)]
    made = [" ".join(draw.choices(words, k=draw.randrange(1, 40))) for _ in range(90)]
    return [None, "", " ...! ", "É é W1 w1\x00W2", *made, made[3], made[3], " ".join(draw.choices(words, k=9000))]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = rows_of(texts)
    return spark.createDataFrame(rows + rows[5:6], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """The root, and for each leaf its siblings from below."""
    paths, spans = [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(leaves) > 1:
        for i, span in enumerate(spans):
            sibling = leaves[i ^ 1 : (i ^ 1) + 1]
            for leaf in span:
                paths[leaf] += sibling
        leaves = [digest(*leaves[i : i + 2]) for i in range(0, len(leaves), 2)]
        spans = [sum(spans[i : i + 2], []) for i in range(0, len(spans), 2)]
    return leaves[0], paths


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_manifest_equals_a_plain_tree(documents, texts, monkeypatch, levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", levels)
    rows = rows_of(texts)
    trees: dict[bytes, list] = {}
    for doc_id, text, lang, source, n_chars, *_ in rows + rows[5:6]:
        fields = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
        leaf = digest(*["-" if v is None else f"{len(v.encode())}:{v}" for v in fields])
        trees.setdefault(b"" if lang is None else b"=" + lang.encode(), []).append((doc_id, leaf))
    below = {tree: plain_tree([leaf for _, leaf in sorted(trees[tree])]) for tree in sorted(trees)}
    root, above = plain_tree([subroot for subroot, _ in below.values()])
    expected = [
        (doc_id, leaf, subroot, root, digest(*path, *upper), True)
        for (tree, (subroot, paths)), upper in zip(below.items(), above)
        for (doc_id, leaf), path in zip(sorted(trees[tree]), paths)
    ]
    found = merkle.manifest(documents).collect()
    assert sorted((r.doc_id, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in found) == sorted(expected)


def test_manifest_finds_changed_rows(documents, nothing):
    from pyspark.sql import functions as F

    received = {"n_chars": F.when(F.col("doc_id") % 2 == 0, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    nulls = {r.doc_id for r in documents.where("n_chars IS NULL").collect()}
    for row in merkle.manifest(documents, received).collect():
        assert row.verified == (row.doc_id % 2 == 1 or row.doc_id in nulls)
        assert (row.folded_root == row.root) == row.verified
    assert merkle.manifest(nothing).count() == 0


def plain_search(texts, queries, k):
    term = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    lower = {i: i + 32 for i in range(65, 91)}
    bags = [(doc_id, term.findall((t or "").translate(lower))) for doc_id, t in texts]
    n_docs, length = sum(bool(b) for _, b in bags), sum(len(b) for _, b in bags)
    out = []
    for item_id, query in queries:
        scores = []
        for doc_id, bag in bags:
            m, score = 75 + 25 * len(bag) * n_docs // length, 0
            for t in term.findall((query or "").translate(lower)):
                holders = sum(t in b for _, b in bags)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
                score += weight * (1_000_000_000 * bag.count(t) // (1000 * bag.count(t) + 12 * m))
            if score > 0:
                scores.append((-score, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.mark.parametrize("coordinates", [1, 16, 2048])
def test_search_equals_scoring_everything(spark, documents, nothing, texts, monkeypatch, coordinates):
    monkeypatch.setattr(lexical, "BLOCK_CHARACTERS", 30)
    queries = [(1, "w1 w2 w3"), (2, "W4, w4; w4 w5 unknown"), (3, None), (4, "unknown"), (5, "é"), (6, "w7"), (None, "w8 w9")]
    items = spark.createDataFrame(queries + queries[:1] + [(6, "a")], "item_id long, text string")
    rows = rows_of(texts)
    expected = plain_search([r[:2] for r in rows + rows[5:6]], queries, 5)
    found = [tuple(r) for r in lexical.ranked_search(documents, items, 5, coordinates).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert lexical.ranked_search(documents, items.limit(0)).count() == 0
    assert lexical.ranked_search(nothing, items).count() == 0


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.TOKENIZER_FILE)


def odd_texts(seed: int, n: int) -> list[str]:
    """Texts made up of pieces that meet in awkward ways, and unbroken runs."""
    draw = random.Random(seed)
    mixed = ["".join(draw.choices(LETTERS + [" "], k=draw.randrange(60))) for _ in range(n)]
    return mixed + [piece * draw.randrange(1, 90) for piece in ["a", "ab", " ", "'", "=", "日", "🙂", "\n", "'ll", "0"]]


def test_tree_encoding_equals_the_library(tokenizer_path, monkeypatch):
    from tokenizers import Tokenizer

    library, codec = Tokenizer.from_file(tokenizer_path), byte_pairs.TreeCodec(tokenizer_path)
    monkeypatch.setattr(byte_pairs, "WINDOW", 1)
    for leaf in (1, 2, 7):
        monkeypatch.setattr(byte_pairs, "LEAF", leaf)
        for text in odd_texts(leaf, 400):
            ids = library.encode(text, add_special_tokens=False).ids
            assert codec.encode(text).tolist() == ids, text
            assert codec.decode(ids) == library.decode(ids, skip_special_tokens=False) == text


def test_documents_encoded_in_parts(spark, documents, nothing, texts, tokenizer_path, monkeypatch):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(tokenizer_path)
    monkeypatch.setattr(byte_pairs, "PART", 50)
    more = odd_texts(3, 60)
    extra = [(1000 + i, t) for i, t in enumerate(more)] + [(1000, more[0] + "x" * 60)] * 2
    all_rows = [(r.doc_id, r.text) for r in documents.select("doc_id", "text").collect()] + extra
    table = documents.select("doc_id", "text").unionByName(spark.createDataFrame(extra, "doc_id long, text string"))
    expected = []
    for doc_id, text in all_rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        expected.append((doc_id, len(ids), zlib.crc32(packed), text or ""))
    found = byte_pairs.encode_texts(table, tokenizer_path).collect()
    assert sorted((r.doc_id, r.n_tokens, zlib.crc32(r.ids), r.decoded) for r in found) == sorted(expected)
    assert byte_pairs.encode_texts(nothing, tokenizer_path).count() == 0
