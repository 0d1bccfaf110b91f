"""Byte-pair encoding and decoding of whole texts by tree concatenation.

A text longer than a leaf is cut into halves, again and again.  The leaves are
encoded on their own and put together pairwise.  At each join the tokens around
it are decoded and encoded anew, in a window that grows until it agrees with
both sides exactly; the tokens outside of it stay.  So no step works on a long
text as a whole, even if it is one unbroken run of characters, and the leaves of
a very long document are encoded by many tasks at once.

Why agreement is enough.  The tokenizer first splits a text, from left to right,
into runs of letters, digits, other characters or white space, where a run may
take one space before it and ``'s``, ``'re`` and their like stand alone.  The end
of a run of letters, digits or marks is therefore found by every scan that starts
before it, so encodings of both sides can be exchanged there.  Within one long
run a sequence of tokens is right if each two neighbours are right next to each
other, so it is enough that the window's outermost tokens are those of the sides.
"""

from __future__ import annotations

import base64
import json
import os
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.tables import read_corpus_table, whole_text
from tailrisk.workspace import ship_package

TOKENIZER_FILE = "byte_bpe_50k.json"
# The split pattern of byte-level tokenizers of this family.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters of a leaf, and tokens on each side of a join in its first window.
LEAF = 4096
WINDOW = 8
# Documents of more characters than this are encoded in parts of this size by many tasks.
PART = 2**16
TEXTS_AT_ONCE = 64


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary:
    visible Latin-1 characters for themselves, the next ones from 256 for the rest."""
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(others)}


class TreeCodec:
    """Encodes and decodes texts exactly as the tokenizer file's own library does,
    without truncation, padding or added special tokens."""

    def __init__(self, tokenizer_file: str):
        import tiktoken
        from tokenizers import pre_tokenizers

        with open(tokenizer_file, encoding="utf-8") as file:
            settings = json.load(file)
        splitter, added = settings["pre_tokenizer"], settings["added_tokens"]
        plain = splitter["type"] == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]
        if settings["normalizer"] or not plain or any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError("not a plain byte-level tokenizer")
        self.special = {t["content"]: t["id"] for t in added}
        byte_of = byte_characters()
        ranks = {
            bytes(map(byte_of.__getitem__, token)): i
            for token, i in settings["model"]["vocab"].items()
            if token not in self.special
        }
        self.model = tiktoken.Encoding("leaves", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=self.special)
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True).pre_tokenize_str
        self.bytes_of = {i: token for token, i in ranks.items()} | {i: t.encode() for t, i in self.special.items()}

    def leaf(self, text: str) -> array:
        return array("I", self.model.encode_ordinary(text))

    def decode_bytes(self, ids: Iterable[int]) -> bytes:
        return b"".join(map(self.bytes_of.__getitem__, ids))

    def decode(self, ids: Iterable[int]) -> str:
        return self.decode_bytes(ids).decode("utf-8", "replace")

    def _inside_character(self, token: int) -> bool:
        return self.bytes_of[token][0] & 0xC0 == 0x80

    def _tokens(self, ids: array, size: int, step: int) -> int:
        """How many tokens make up the first (step 1) or last (-1) ``size`` bytes."""
        n = 0
        while size > 0:
            size -= len(self.bytes_of[ids[n if step > 0 else -1 - n]])
            n += 1
        return n

    def _window(self, left: array, right: array, reach: int) -> array | None:
        """Both sides joined by a new encoding of ``reach`` tokens on each side, or
        None if it does not agree with them."""
        start, end = max(len(left) - reach, 0), min(reach, len(right))
        while start and self._inside_character(left[start]):
            start -= 1
        while end < len(right) and self._inside_character(right[end]):
            end += 1
        before, after = self.decode(left[start:]), self.decode(right[:end])
        text, seam = before + after, len(before)
        runs = [span for _, span in self.split(text)]
        # Where every scan ends a run: behind anything but white space and apostrophes.
        shared = [b for a, b in runs[:-1] if text[a] != "'" and text[b - 1] != "'" and not text[b - 1].isspace()]
        first = 0 if not start else next((at for at in shared if at < seam), None)
        last = len(text) if end == len(right) else next((at for at in reversed(shared) if at > seam), None)
        in_left_run, in_right_run = first is None, last is None
        # An open side is allowed in a run that reaches from the window's edge over the join, and
        # from far enough that no 're or 'll can lie across it.
        if in_left_run and (runs[0][1] <= seam or seam < 3) or in_right_run and runs[-1][0] >= seam:
            return None
        first, last = first or 0, len(text) if in_right_run else last
        middle = self.leaf(text[first:last])
        keep_left = len(left) - self._tokens(left, len(text[first:seam].encode()), -1)
        keep_right = self._tokens(right, len(text[seam:last].encode()), 1)
        if in_left_run and middle[0] != left[keep_left] or in_right_run and middle[-1] != right[keep_right - 1]:
            return None
        return left[:keep_left] + middle + right[keep_right:]

    def join(self, left: array, right: array) -> array:
        """The encoding of two neighbouring texts put together, from theirs.  Text
        before and behind a special token is encoded apart from it."""
        for token in self.special.values():
            if token in left:
                at = len(left) - left[::-1].index(token)
                return left[:at] + self.join(left[at:], right)
            if token in right:
                at = right.index(token)
                return self.join(left, right[:at]) + right[at:]
        if not left or not right:
            return left + right
        reach = WINDOW
        while (joined := self._window(left, right, reach)) is None:
            reach *= 2
        return joined

    def join_all(self, parts: list[array]) -> array:
        """Neighbours are joined pairwise until one encoding is left."""
        while len(parts) > 1:
            pairs = [self.join(*parts[i : i + 2]) for i in range(0, len(parts) - 1, 2)]
            parts = pairs + parts[2 * len(pairs) :]
        return parts[0] if parts else array("I")

    def part_end(self, text: str, end: int) -> int:
        """The first place from ``end`` on that is not inside a special token's text."""
        for token in self.special:
            at = text.find(token, max(end - len(token) + 1, 0), end + len(token) - 1)
            if at >= 0:
                return at + len(token)
        return end

    def tree(self, text: str) -> array:
        if len(text) <= LEAF:
            return self.leaf(text)
        half = len(text) // 2
        return self.join(self.tree(text[:half]), self.tree(text[half:]))

    def encode(self, text: str) -> array:
        """The ids of a whole text.  A special token's own text stands for that token."""
        for token, i in self.special.items():
            if token in text:
                encoded = [self.encode(part) for part in text.split(token)]
                return sum((array("I", [i]) + part for part in encoded[1:]), encoded[0])
        return self.tree(text)


_codecs: dict[str, TreeCodec] = {}


def codec(tokenizer_file: str) -> TreeCodec:
    """This worker's codec for a tokenizer file that the session has sent out."""
    if tokenizer_file not in _codecs:
        _codecs[tokenizer_file] = TreeCodec(SparkFiles.get(tokenizer_file))
    return _codecs[tokenizer_file]


def _encode_whole(documents: DataFrame, name: str) -> DataFrame:
    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[at : at + TEXTS_AT_ONCE]
                ids = list(map(codec(name).encode, rows["text"]))
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy(),
                    "n_tokens": [len(i) for i in ids],
                    "ids": [i.tobytes() for i in ids],
                    "decoded": list(map(codec(name).decode, ids)),
                })

    return documents.mapInPandas(encode, "doc_id long, n_tokens long, ids binary, decoded string")


def _encode_in_parts(documents: DataFrame, name: str) -> DataFrame:
    """As ``_encode_whole``, with each document's parts encoded by different tasks.
    Repeated rows are encoded once and counted."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                digest = sha256(text.encode()).digest()
                start, part = 0, 0
                while start < len(text):
                    end = codec(name).part_end(text, start + PART)
                    yield pd.DataFrame({"doc_id": [doc_id], "of": [digest], "part": [part], "text": [text[start:end]]})
                    start, part = end, part + 1

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.iloc[i : i + 1]
                yield row.drop(columns="text").assign(ids=[codec(name).encode(row["text"].iloc[0]).tobytes()])

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("part")
        ids = codec(name).join_all([array("I", i) for i in parts["ids"]])
        row = {"doc_id": parts["doc_id"].iloc[0], "n_tokens": len(ids), "ids": ids.tobytes(), "decoded": codec(name).decode(ids)}
        return pd.DataFrame([row] * int(parts["rows"].iloc[0]))

    parts = documents.mapInPandas(cut, "doc_id long, of binary, part int, text string")
    once = parts.groupBy("doc_id", "of", "part").agg(F.count("*").alias("rows"), F.first("text").alias("text"))
    encoded = once.mapInPandas(encode, "doc_id long, of binary, part int, rows long, ids binary")
    return encoded.groupBy("doc_id", "of").applyInPandas(join, "doc_id long, n_tokens long, ids binary, decoded string")


def encode_texts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids, decoded), one row per input row: the ids of the whole
    text as little-endian 32-bit integers, and the text that they decode to.

    Null texts count as empty; empty texts have no ids.  Rows that repeat a doc_id
    are each encoded.  Other columns are not read."""
    spark = documents.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)
    texts = documents.select("doc_id", whole_text().alias("text"))
    long = F.length("text") > PART
    return _encode_whole(texts.where(~long), name).unionByName(_encode_in_parts(texts.where(long), name))


def byte_pair_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every stored document's ids and decoded text."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return encode_texts(read_corpus_table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
