"""Pack tokenised documents into sequences of fixed length: concatenate and cut.

The documents form one long stream of token ids. The first pass tokenises and adds up the ids of each
partition; running totals over the partitions give every document its place in the stream. The second
pass cuts the stream at every multiple of the sequence length.
"""

from __future__ import annotations

import os
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import islice
from unicodedata import normalize

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from daybook.llm.texts import schema_ddl, slices, to_batch
from daybook.session import shared_dir

SEQUENCE_TOKENS = 2048
END_ID = 1
CACHED_WORDS = 300_000
TOKEN_COLUMNS = {"part": "long", "doc_id": "long", "part_offset": "long", "n_tokens": "long", "ids": "binary"}
PIECE_COLUMNS = {"doc_id": "long", "start": "long", "length": "long", "ids_crc32": "long", "doc_tokens": "long",
                 "sequence_id": "long", "offset": "long"}


PROBES = ("Word", "Straße", "ÉTÉ", "ñandú", "E\u0301t", "ABC-Def.", "\u0130I")


@cache
def _byte_names() -> dict[int, int]:
    """How byte-level vocabularies write each byte: as itself if printable, else as the next code from 256."""
    hidden = [b for b in range(256) if not (33 <= b < 127 or 161 <= b < 173 or 174 <= b)]
    return {b: 256 + k for k, b in enumerate(hidden)}


def _word_ids(tokenizer, words: list[str]) -> list[bytes]:
    found = tokenizer.encode_batch_fast(words, add_special_tokens=False)
    return [array("I", x.ids).tobytes() for x in found]


def _latin_ids(tokenizer, word: str) -> bytes | None:
    """Ids of a word of Latin letters alone, which needs no splitting: the merges are applied to it directly."""
    if not word.isalpha():
        return None
    if not word.isascii():
        word = normalize("NFC", word).lower()
        if max(word) >= "\u0250" or not word.isalpha():
            return None
        word = word.encode().decode("latin-1").translate(_byte_names())
    return array("I", [token.id for token in tokenizer.model.tokenize(word)]).tobytes()


@cache
def _tokenizer(path: str):
    """The tokenizer, and whether case means nothing to it and Latin words go by ``_latin_ids``."""
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(path)
    folded = [word.encode().lower().decode() for word in PROBES]
    expected = _word_ids(tokenizer, list(PROBES))
    plain = _word_ids(tokenizer, folded) == expected and all(
        _latin_ids(tokenizer, word) in (None, ids) for word, ids in zip(folded, expected, strict=True))
    return tokenizer, plain


def _learn_words(tokenizer, plain: bool, known: dict[bytes, bytes], new: set[bytes]) -> None:
    """Add the ids of new words. A full stop or comma after a plain word is a token of its own."""
    rest = []
    marks = dict(zip((b".", b","), _word_ids(tokenizer, [".", ","]), strict=True))
    for word in new:
        mark = word[-1:]
        stem = word[:-1] if mark in marks else word
        ids = known.get(stem) if plain and stem.isalpha() else None
        if ids is None and plain:
            ids = _latin_ids(tokenizer, stem.decode())
        if ids is None:
            rest.append(word)
        else:
            known[word] = ids + marks[mark] if mark in marks else ids
    known.update(zip(rest, _word_ids(tokenizer, [word.decode() for word in rest]), strict=True))


def encode(texts: list[str | None], path: str, known: dict[bytes, bytes]) -> list[np.ndarray]:
    """Ids of whole texts, each closed by ``END_ID``; null counts as empty.

    For tokenizers that drop white space and never join characters across it. The ids of a word then do
    not depend on its neighbours, so each different word is encoded once and remembered in ``known``.
    """
    tokenizer, plain = _tokenizer(path)
    words = [(text or "").encode("utf-8", "replace") for text in texts]
    words = [(text.lower() if plain else text).split() for text in words]
    if len(known) > CACHED_WORDS:
        # Frequent words turn up first, so the older half is worth keeping.
        older = dict(islice(known.items(), CACHED_WORDS // 2))
        known.clear()
        known.update(older)
    _learn_words(tokenizer, plain, known, set().union(*words).difference(known))
    end = array("I", [END_ID]).tobytes()
    return [np.frombuffer(b"".join(map(known.__getitem__, row)) + end, np.uint32) for row in words]


def tokenise(documents: DataFrame, path: str) -> DataFrame:
    """Ids of every document with its partition and its place in that partition's stream."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, offset = TaskContext.get().partitionId(), 0
        known: dict[bytes, bytes] = {}
        for rows in slices(batches):
            ids = encode(rows["text"], path, known)
            lengths = np.array([len(x) for x in ids], np.int64)
            starts = offset + np.cumsum(lengths) - lengths
            offset += int(lengths.sum())
            yield to_batch({"part": [part] * len(ids), "doc_id": rows["doc_id"], "part_offset": starts, "n_tokens": lengths,
                            "ids": [_narrow(x) for x in ids]}, TOKEN_COLUMNS)
    return documents.select("doc_id", "text").mapInArrow(run, schema_ddl(TOKEN_COLUMNS))


def _narrow(ids: np.ndarray) -> bytes:
    """Two bytes an id where all fit, else four; the first byte tells which."""
    return b"\x02" + ids.astype("<u2").tobytes() if ids.max() < 65536 else b"\x04" + ids.astype("<u4").tobytes()


def _widen(data: bytes) -> np.ndarray:
    return np.frombuffer(data, "<u2" if data[0] == 2 else "<u4", offset=1).astype("<u4")


def pack(documents: DataFrame, tokenizer_path: str | None = None, length: int = SEQUENCE_TOKENS,
         with_ids: bool = False) -> DataFrame:
    """Cut all rows of (doc_id, text) into sequences of ``length`` ids; only the last can be shorter.

    One row per piece of a document: doc_id, start (ids of the document before it), length, ids_crc32,
    doc_tokens, sequence_id and offset in the sequence; with ``with_ids`` also the ids as little-endian
    32-bit numbers. A null or empty text is a piece of one id, the end mark. Repeated rows are packed
    each for itself. The ids are written once below the shared folder, so nothing is tokenised twice.
    """
    spark = documents.sparkSession
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    stored = f"{shared_dir(spark).rstrip('/')}/packing-{uuid.uuid4().hex}"
    tokenise(documents, path).write.option("compression", "zstd").parquet(stored)
    tokens = spark.read.parquet(stored)
    totals = tokens.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    # One short row per partition of the input: its number is known and small.
    bases = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base"))
    placed = tokens.join(F.broadcast(bases), "part").select(
        "doc_id", (F.col("base") + F.col("part_offset")).alias("place"), "ids")
    columns = PIECE_COLUMNS | ({"ids": "binary"} if with_ids else {})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in slices(batches):
            out: dict[str, list] = {name: [] for name in columns}
            for doc_id, place, data in zip(rows["doc_id"], rows["place"], rows["ids"], strict=True):
                ids = _widen(data)
                edges = [place, *range((place // length + 1) * length, place + len(ids), length), place + len(ids)]
                for begin, end in zip(edges, edges[1:], strict=False):
                    piece = ids[begin - place:end - place].tobytes()
                    row = (doc_id, begin - place, end - begin, zlib.crc32(piece), len(ids), begin // length, begin % length, piece)
                    for name, value in zip(columns, row, strict=False):
                        out[name].append(value)
            yield to_batch(out, columns)
    return placed.mapInArrow(cut, schema_ddl(columns))
