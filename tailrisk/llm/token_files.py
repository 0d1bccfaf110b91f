"""Token-id files: documents encoded, packed with Simple-8b and stored in order.

The files form a Parquet dataset, one row per document in ascending ``doc_id``
order, so that writes commit as a whole and survive lost executors:

    part          int         number of the file's part; parts follow in order
    doc_id        bigint
    part_start    bigint      ids of the part before this document
    n_ids         bigint
    block_words   array<int>  words of each block of 256 ids
    words         binary      packed words, little-endian 64-bit
    escapes       binary      ids too wide to pack, little-endian 64-bit
"""

from __future__ import annotations

import os
import re
import string
import uuid
import zlib
from array import array
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from tailrisk.llm import packing
from tailrisk.llm.byte_pairs import byte_characters
from tailrisk.llm.tables import read_corpus_table, whole_text
from tailrisk.workspace import ship_package, workspace_path

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
# A worker's table of pieces starts afresh at this many, and takes no longer ones, which bounds its memory.
TABLE_PIECES = 400_000
TABLE_PIECE_BYTES = 64
# Texts are encoded together up to about this length.
CHARACTERS_AT_ONCE = 2**21
FILE_SCHEMA = (
    "part int, doc_id long, part_start long, n_ids long, block_words array<int>, words binary, escapes binary"
)
# Kinds of bytes in UTF-8 text, as far as they tell where a byte-level tokenizer cuts it.
# STARTS begins a character that is never white space; UNSURE may be anything else.
UNSURE, SPACE, OTHER_WHITE, LETTER, DIGIT, SIGN, APOSTROPHE, STARTS = range(8)
_KIND = np.zeros(256, "uint8")
_KIND[33:127] = SIGN
for _bytes, _kind in (
    (b" ", SPACE), (b"\t\n\v\f\r", OTHER_WHITE), (string.ascii_letters.encode(), LETTER), (string.digits.encode(), DIGIT),
    (b"'", APOSTROPHE), (bytes({*range(0xC3, 0xF5)} - {0xE1, 0xE2, 0xE3}), STARTS),
):
    _KIND[list(_bytes)] = _kind
# Between these kinds a token always ends.  An apostrophe may belong to the letters after it ('s, 'll).
_ENDS = np.zeros((8, 8), bool)
_ENDS[LETTER, [SPACE, OTHER_WHITE, DIGIT, SIGN, APOSTROPHE]] = True
_ENDS[DIGIT, [SPACE, OTHER_WHITE, LETTER, SIGN, APOSTROPHE]] = True
_ENDS[SIGN, [SPACE, OTHER_WHITE, LETTER, DIGIT]] = True
_ENDS[APOSTROPHE, [SPACE, OTHER_WHITE, DIGIT]] = True
_ENDS[OTHER_WHITE, LETTER:] = True
# The last white space before these kinds is apart from the white space before it.
_SPLITS_WHITE = np.zeros((8, 8), bool)
_SPLITS_WHITE[SPACE : OTHER_WHITE + 1, LETTER:] = True
# No UTF-8 text has this byte; it stands for the end of a document.
END_BYTE = b"\xff"
# Latin, Greek or Cyrillic letters, or digits, with one space before them at most: a tokenizer's word.
_ONE_WORD = re.compile(r" ?(?:[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f\u03a3-\u03f5\u0400-\u0481]+|[0-9]+)").fullmatch
_CHARACTERS = {byte: character for character, byte in byte_characters().items()}
_SPACE = _CHARACTERS[ord(" ")]


def piece_starts(data: np.ndarray) -> np.ndarray:
    """Marks the bytes of UTF-8 text before which a byte-level tokenizer always cuts,
    wherever that shows from the bytes around.  It encodes the pieces as it does the whole."""
    kind = _KIND[data]
    pair = kind[:-1] * np.uint8(8) + kind[1:]
    starts = np.zeros(len(data), bool)
    starts[1:] = _ENDS.ravel()[pair]
    starts[:-1] |= _SPLITS_WHITE.ravel()[pair]
    return starts


class PieceCodec:
    """Encodes texts exactly as a byte-level tokenizer file does, each distinct piece once."""

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.added = [token.content.encode() for token in self.tokenizer.get_added_tokens_decoder().values()]
        self.table: dict[bytes, bytes] = {}

    def _pieces(self, texts: list[bytes]) -> tuple[pa.DictionaryArray, np.ndarray]:
        """All pieces in order, and the places of those that end a document."""
        joined = END_BYTE.join([*texts, b""])
        data = np.frombuffer(joined, "uint8")
        starts = piece_starts(data)
        ends = np.cumsum([len(text) + 1 for text in texts]) - 1
        if any(token in joined for token in self.added):
            for text, end in zip(texts, ends):
                if any(token in text for token in self.added):  # cuts the text in a way of its own
                    starts[end - len(text) : end] = False
        starts[0] = starts[ends] = starts[ends[:-1] + 1] = True
        at = np.flatnonzero(starts)
        offsets = np.append(at, len(data)).astype("int32")
        pieces = pa.Array.from_buffers(pa.binary(), len(at), [None, pa.py_buffer(offsets), pa.py_buffer(joined)])
        return pieces.dictionary_encode(), np.searchsorted(at, ends)

    def _ids_of(self, pieces: list[bytes], end_id: int) -> list[bytes]:
        if len(self.table) > TABLE_PIECES:
            self.table.clear()
        self.table[END_BYTE] = array("I", [end_id]).tobytes()
        ids = list(map(self.table.get, pieces))
        new = [i for i, known in enumerate(ids) if known is None]
        for i, encoded in zip(new, self._encode([pieces[i] for i in new])):
            ids[i] = array("I", encoded).tobytes()
            if len(pieces[i]) <= TABLE_PIECE_BYTES:
                self.table[pieces[i]] = ids[i]
        return ids

    def _encode(self, pieces: list[bytes]) -> Iterator[list[int]]:
        """The library's ids of each piece.  Its model takes what is one word already, in the
        vocabulary's characters, which saves the library's own cutting."""
        texts = [piece.decode() for piece in pieces]
        one_word = list(map(_ONE_WORD, texts))
        others = [text for text, one in zip(texts, one_word) if not one]
        encoded = iter(self.tokenizer.encode_batch_fast(others, add_special_tokens=False))
        tokenize = self.model.tokenize
        for piece, text, one in zip(pieces, texts, one_word):
            if one:
                text = text.replace(" ", _SPACE) if text.isascii() else piece.decode("latin-1").translate(_CHARACTERS)
                yield [token.id for token in tokenize(text)]
            else:
                yield next(encoded).ids

    def encode(self, texts: Iterable[str], end_id: int) -> list[np.ndarray]:
        """Each text's ids and ``end_id``."""
        pieces, ends = self._pieces([text.encode() for text in texts])
        ids = self._ids_of(pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), end_id)
        sizes = np.array([len(i) // 4 for i in ids])
        piece = pieces.indices.to_numpy()
        size = sizes[piece]
        after = np.cumsum(size)
        source = np.repeat((np.cumsum(sizes) - sizes)[piece] - (after - size), size) + np.arange(after[-1])
        return np.split(np.frombuffer(b"".join(ids), "<u4")[source], after[ends[:-1]])


_codecs: dict[str, PieceCodec] = {}


def codec(tokenizer_file: str) -> PieceCodec:
    """This worker's codec for a tokenizer file that the session has sent out."""
    if tokenizer_file not in _codecs:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # the task has one core
        _codecs[tokenizer_file] = PieceCodec(SparkFiles.get(tokenizer_file))
    return _codecs[tokenizer_file]


def write_token_files(documents: DataFrame, tokenizer_path: str, path: str, end_id: int = END_ID) -> None:
    """Encode every whole text, add ``end_id`` to each document, and write the
    ids to a new dataset at ``path``.  Null texts count as empty.  Rows that
    repeat a doc_id are all written."""
    spark = documents.sparkSession
    ship_package(spark)
    spark.sparkContext.addFile(tokenizer_path)
    name = os.path.basename(tokenizer_path)

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        start = 0
        for batch in batches:
            characters = batch["text"].str.len().cumsum()
            for _, rows in batch.groupby(characters // CHARACTERS_AT_ONCE):
                ids = codec(name).encode(rows["text"], end_id)
                lengths = np.array([len(i) for i in ids])
                packs = [(w.tobytes(), blocks, e.tobytes()) for w, blocks, e in packing.pack_each(ids)]
                frame = pd.DataFrame(packs, columns=["words", "block_words", "escapes"])
                frame["doc_id"], frame["n_ids"] = rows["doc_id"].to_numpy(), lengths
                frame["part_start"] = start + np.cumsum(lengths) - lengths
                start += int(lengths.sum())
                frame["part"] = TaskContext.get().partitionId()
                yield frame

    (
        documents.select("doc_id", whole_text().alias("text"))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInPandas(packed, FILE_SCHEMA)
        .write.parquet(path)
    )


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows with ``start``, the ids of all documents before each one.
    Parts are as many as write tasks, so their totals are a small table, which is
    broadcast to keep the rows in place."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("part").agg(F.sum("n_ids").alias("_ids"))
    offsets = parts.select("part", F.coalesce(F.sum("_ids").over(before), F.lit(0)).alias("_before"))
    return rows.join(F.broadcast(offsets), "part").withColumn("start", F.col("_before") + F.col("part_start")).drop("_before")


def row_ids(words: bytes, block_words: np.ndarray, n_ids: int, escapes: bytes) -> np.ndarray:
    """The ids of one stored row."""
    return packing.unpack(np.frombuffer(words, "<u8"), block_words, [n_ids], np.frombuffer(escapes, "<u8"))


@F.pandas_udf(ArrayType(LongType()))
def stored_ids(words: pd.Series, block_words: pd.Series, n_ids: pd.Series, escapes: pd.Series) -> pd.Series:
    """Column of the ids of stored rows."""
    return pd.Series([row_ids(*row).astype("int64") for row in zip(words, block_words, n_ids, escapes)])


@F.pandas_udf(LongType())
def stored_crc32(words: pd.Series, block_words: pd.Series, n_ids: pd.Series, escapes: pd.Series) -> pd.Series:
    """Column of the CRC-32 of stored rows' ids, as little-endian 32-bit integers."""
    rows = zip(words, block_words, n_ids, escapes)
    return pd.Series([zlib.crc32(row_ids(*row).astype("<u4").tobytes()) for row in rows], dtype="int64")


def token_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored documents as token-id files and check them by reading them
    back: each document's place, length and checksum."""
    path = workspace_path(spark, "token_files", uuid.uuid4().hex)
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    write_token_files(read_corpus_table(spark, data_dir, "documents"), tokenizer, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", F.col("n_ids").alias("n_tokens"),
        stored_crc32("words", "block_words", "n_ids", "escapes").alias("ids_crc32"),
    )
