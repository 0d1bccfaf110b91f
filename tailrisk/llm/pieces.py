"""SentencePiece encoding and decoding through a table of distinct chunks.

When no vocabulary piece holds a white-space marker after another character,
a piece never crosses from one marked word into the next.  A text then falls
into chunks, each a run of markers with the word behind it, that are segmented
independently of each other.  A worker keeps a table of the chunks it has seen,
segments each distinct chunk once with the sentencepiece library, and joins the
ids back by position.  Integers are laid out little-endian, as on every machine
that Spark supports.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailrisk.llm.tables import read_corpus_table, whole_text
from tailrisk.workspace import ship_package

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
# A worker's chunk table starts afresh at this many chunks, which bounds its memory.
TABLE_CHUNKS = 300_000

TEXTS_AT_ONCE = 64

# Text from one marker up to the next word's: a run of markers, then other characters.
_CHUNK = re.compile(f"{MARK}+[^{MARK}]*")


class ChunkCodec:
    """Encodes and decodes texts exactly as the model's library does."""

    def __init__(self, model_file: str):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        if any(MARK in p.lstrip(MARK) for p in pieces) or self.model.normalize(" a  b ") != f"{MARK}{MARK}a{MARK}{MARK}b{MARK}":
            raise ValueError("pieces of this model cross white-space markers, or it rewrites white space")
        self.ids: dict[str, bytes] = {}

    def learn(self, chunks: set[str]) -> None:
        """Segment the chunks that the table lacks.  The library puts one marker
        before every text, so the first marker of a chunk is left to it."""
        new = [c for c in chunks if c not in self.ids]
        if len(self.ids) + len(new) > TABLE_CHUNKS:
            self.ids.clear()
            new = list(chunks)
        if new:
            ids = self.model.encode([c[1:] for c in new], num_threads=1)
            if MARK in new:  # what follows its marker is empty, which has no ids
                ids[new.index(MARK)] = [self.model.piece_to_id(MARK)]
            self.ids.update(zip(new, (array("I", i).tobytes() for i in ids)))

    def encode(self, texts: Iterable[str]) -> Iterator[array]:
        """The ids of each text, begin and end ids included."""
        begin, end = (array("I", [i]).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        texts = iter(texts)
        while group := list(islice(texts, TEXTS_AT_ONCE)):
            found = [_CHUNK.findall(self.model.normalize(text)) if text else [] for text in group]
            self.learn(set().union(*found))
            for chunks in found:
                yield array("I", b"".join([begin, *map(self.ids.__getitem__, chunks), end]))

    def decode(self, ids: array) -> str:
        return self.model.decode(ids.tolist())


_codecs: dict[str, ChunkCodec] = {}


def codec(model_file: str) -> ChunkCodec:
    """This worker's codec for a model file that the session has sent out."""
    if model_file not in _codecs:
        _codecs[model_file] = ChunkCodec(SparkFiles.get(model_file))
    return _codecs[model_file]


def sent_model(spark: SparkSession, path: str) -> str:
    """Send a model file to all executors; returns the name they know it by."""
    spark.sparkContext.addFile(path)
    return os.path.basename(path)


def encode_documents(documents: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, ids, decoded) of every document: its ids with begin and end ids,
    and the text that they decode to.  Null texts count as empty and have those
    two ids only.  Results leave a worker a few texts at a time, which bounds
    its memory."""
    spark = documents.sparkSession
    ship_package(spark)
    name = sent_model(spark, model_path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS_AT_ONCE):
                rows = batch.iloc[at : at + TEXTS_AT_ONCE]
                ids = list(codec(name).encode(rows["text"]))
                yield pd.DataFrame({
                    "doc_id": rows["doc_id"].to_numpy(),
                    "ids": [np.asarray(i, "int32") for i in ids],
                    "decoded": [codec(name).decode(i) for i in ids],
                })

    texts = documents.select("doc_id", whole_text().alias("text"))
    return texts.mapInPandas(encode, "doc_id long, ids array<int>, decoded string")


def encoded_digests(documents: DataFrame, model_path: str) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of every document.  The
    digests are taken where the ids are made, so that ids do not travel."""
    spark = documents.sparkSession
    ship_package(spark)
    name = sent_model(spark, model_path)

    @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digest(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (len(ids), sha256(ids.tobytes()).hexdigest(), sha256(codec(name).decode(ids).encode()).hexdigest())
                for ids in codec(name).encode(batch)
            ]
            yield pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])

    return documents.select("doc_id", digest(whole_text()).alias("_row")).select("doc_id", "_row.*")


def piece_encoding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count and digests of every stored document's ids and decoded text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encoded_digests(read_corpus_table(spark, data_dir, "documents"), model)
