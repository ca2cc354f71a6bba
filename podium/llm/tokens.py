"""Token files: texts as token ids, Huffman-coded in independent blocks in the order of doc_id.

A file set has two folders. ``code`` holds the bits of each id's canonical
code, from its count over the whole corpus. ``blocks`` holds the ids: each row
is one block of whole documents that can be decoded by itself, with bit
offsets from which its stretches decode side by side.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.llm import huffman
from podium.llm.common import staged
from podium.session import run_dir

#: Words whose ids an encoder remembers before it starts afresh.
MEMORY = 600_000
#: Ids in a block, unless a single document has more.
BLOCK = 1 << 18
BLOCKS = (
    "part int, block int, first long, n_tokens long, doc_ids array<bigint>, lengths array<bigint>, checkpoints array<bigint>, data binary"
)


class _Words(dict):
    """Numbers words as they come; new ones wait in ``new``."""

    def __missing__(self, word: bytes) -> int:
        self[word] = at = len(self)
        self.new.append(word)
        return at


#: ASCII punctuation but the apostrophe, which starts contractions such as 's.
MARKS = bytes(b for b in range(33, 127) if not chr(b).isalnum() and b != 39)
#: Byte-level BPE writes each byte as one printable character: itself where it has one, else from U+0100 on.
PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
BYTE_CHARS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTABLE)}


#: Settings of tokenizers that encode each word by itself: how texts are normalised, and where words are split.
WORDWISE = (["NFC", "Replace", "Lowercase"], r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


def is_wordwise(tokenizer) -> bool:
    """Whether a tokenizer lower-cases texts, drops white space and splits letters, digits and marks apart."""
    settings = json.loads(tokenizer.to_str())
    found = [((settings.get(part) or {}).get(each) or [{}]) for part, each in (("normalizer", "normalizers"), ("pre_tokenizer", "pretokenizers"))]
    return ([x.get("type") for x in found[0]], found[1][0].get("pattern", {}).get("Regex")) == WORDWISE


class Encoder:
    """Encodes texts with a tokenizer file.

    If the tokenizer takes words one by one, each distinct word is encoded
    once, its case and closing marks apart. That is many times faster than
    encoding whole texts and gives the same ids. Others encode whole texts.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.model, self.wordwise = self.tokenizer.model, is_wordwise(self.tokenizer)
        self.forget()

    def forget(self) -> None:
        self.words, self.pieces = _Words(), {b"": b""}
        self.words.new = []
        self.ids, self.sizes, self.begin = np.empty(0, np.uint32), np.empty(0, np.int64), np.empty(0, np.int64)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text."""
        ids, sizes = self.joined(texts)
        return np.split(ids, np.cumsum(sizes)[:-1])

    def joined(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one text after the other, and their count by text."""
        if not self.wordwise:
            found = [e.ids for e in self.tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)]
            return np.fromiter(chain.from_iterable(found), np.uint32), np.fromiter(map(len, found), np.int64, len(found))
        if len(self.words) > MEMORY:
            self.forget()
        parts = [(t or "").encode().split() for t in texts]
        counts = np.fromiter(map(len, parts), np.int64, len(parts))
        words = np.fromiter(map(self.words.__getitem__, chain.from_iterable(parts)), np.int64, counts.sum())
        if self.words.new:
            found = self._new_words(self.words.new)
            self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found)) // 4])
            self.ids = np.concatenate([self.ids, np.frombuffer(b"".join(found), np.uint32)])
            self.begin = np.cumsum(self.sizes) - self.sizes
            self.words.new = []
        size = self.sizes[words]
        ends = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(self.begin[words] - ends[:-1], size) + np.arange(ends[-1])]
        return ids, np.diff(ends[np.concatenate([[0], np.cumsum(counts)])])

    def _new_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as 32-bit integers."""
        out, odd, pieces, tokenize = [], [], self.pieces, self.model.tokenize
        for word in words:
            if word.isalpha():  # ASCII letters only, the most frequent case
                head, tail = word.lower(), b""
            else:
                head = word.rstrip(MARKS)
                tail = word[len(head):]
                if b"<|" in word or not (head[-1:].isalnum() or head.decode()[-1:].isalpha()):
                    head, tail = word, b""  # a special token's string counts only as it is written
                else:
                    head = head.lower()
            ids = pieces.get(head)
            if ids is None and (letters := self._letters(head)):
                ids = pieces[head] = array("I", [t.id for t in tokenize(letters)]).tobytes()
            if ids is None or tail not in pieces:
                odd.append((len(out), head, tail))
            out.append(ids + pieces.get(tail, b"") if ids else b"")
        rest = list({piece for _, *both in odd for piece in both if piece not in pieces})
        whole = self.tokenizer.encode_batch_fast([w.decode() for w in rest], add_special_tokens=False)
        pieces.update(zip(rest, (array("I", e.ids).tobytes() for e in whole)))
        for at, head, tail in odd:
            out[at] = pieces[head] + pieces[tail]
        return out

    @staticmethod
    def _letters(piece: bytes) -> str:
        """``piece`` as the model takes it if it is all letters, with nothing else to normalise or split; else nothing."""
        text = piece.decode()
        if piece.isalpha():
            return text.lower()
        low = text.lower()
        if not (low.isalpha() and "\u03a3" not in text and unicodedata.is_normalized("NFC", text)):
            return ""
        return low.encode().decode("latin-1").translate(BYTE_CHARS)


@functools.lru_cache(1)
def _encoder(path: str) -> Encoder:
    return Encoder(path)


def id_type(tokenizer: str, end_id: int) -> np.dtype:
    """Little-endian integers that hold all ids of a tokenizer file: of 16 bits if they do, else of 32."""
    most = max([end_id, *_encoder(tokenizer).tokenizer.get_vocab(with_added_tokens=True).values()])
    return np.dtype("<u2" if most < 1 << 16 else "<u4")


def token_ids(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Columns doc_id and ids, the ids of each text as :func:`id_type` with ``end_id`` appended. NULL texts are empty."""
    kind = id_type(tokenizer, end_id)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer)
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.slice(at, 512)
                ids, sizes = encoder.joined(some["text"].to_pylist())
                ends = np.cumsum(sizes)
                data = np.insert(ids.astype(kind), ends, end_id)
                places = np.concatenate([[0], (ends + np.arange(1, len(ends) + 1)) * kind.itemsize]).astype(np.int64)
                each = pa.Array.from_buffers(pa.large_binary(), len(some), [None, pa.py_buffer(places), pa.py_buffer(data)]).cast(pa.binary())
                yield pa.RecordBatch.from_arrays([some["doc_id"], each], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def _id_counts(ids: DataFrame, kind: np.dtype) -> DataFrame:
    """How often each id occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch["ids"]:
                more = np.bincount(np.frombuffer(ids.as_buffer(), kind), minlength=len(total))
                more[: len(total)] += total
                total = more
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return ids.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n"))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode ``docs`` (doc_id, text) and write them as token files to the new folder ``path``.

    ``tokenizer`` is a tokenizer file that every executor can read. Rows with
    equal doc_id are kept, in any order; a NULL doc_id comes first.
    """
    spark = docs.sparkSession
    ids = staged(token_ids(docs, tokenizer, end_id), "token-ids")
    kind = id_type(tokenizer, end_id)
    # One row per id of the vocabulary, whatever the size of the corpus.
    counts = _id_counts(ids, kind).toPandas()
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    by_id[counts["id"]] = counts["n"]
    bits = huffman.code_lengths(by_id)
    spark.createDataFrame([(bits.tobytes(),)], "bits binary").coalesce(1).write.parquet(f"{path}/code")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, part = huffman.canonical_codes(bits), TaskContext.get().partitionId()
        names, docs, held, number, first = [x.split()[0] for x in BLOCKS.split(", ")], [], 0, 0, 0

        def block() -> pa.RecordBatch:
            symbols = np.concatenate([x for _, x in docs])
            data, checkpoints = huffman.pack(symbols, bits, codes)
            row = [part, number, first, len(symbols), [i for i, _ in docs], [len(x) for _, x in docs], checkpoints, data]
            types = [pa.int32(), pa.int32(), pa.int64(), pa.int64(), *[pa.list_(pa.int64())] * 3, pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types)], names)

        for batch in batches:
            for doc, ids in zip(batch["doc_id"].to_pylist(), batch["ids"]):
                symbols = np.frombuffer(ids.as_buffer(), kind)
                if docs and held + len(symbols) > BLOCK:
                    yield block()
                    docs, number, first, held = [], number + 1, first + held, 0
                docs.append((doc, symbols))
                held += len(symbols)
        if docs:
            yield block()

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    in_order = ids.repartitionByRange(parts, F.col("doc_id").asc_nulls_first()).sortWithinPartitions(F.col("doc_id").asc_nulls_first())
    in_order.mapInArrow(blocks, BLOCKS).write.option("compression", "none").parquet(f"{path}/blocks")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids of all documents before it), n_tokens and ids (32-bit little-endian)."""
    bits = np.frombuffer(spark.read.parquet(f"{path}/code").first().bits, np.uint8)
    blocks = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = huffman.Decoder(bits)
        for batch in batches:
            for row in range(len(batch)):
                part, first, n, docs, lengths, at, data = (batch[c][row] for c in ("part", "first", "n_tokens", "doc_ids", "lengths", "checkpoints", "data"))
                ids = decoder.unpack(data.as_py(), at.values.to_numpy(), n.as_py()).astype("<u4")
                size = lengths.values.to_numpy()
                end = np.cumsum(size)
                each = pa.array([ids[a:b].tobytes() for a, b in zip(end - size, end)], pa.binary())
                start = pa.array(first.as_py() + end - size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(size), part.as_py(), np.int32)), docs.values, start, pa.array(size), each], ["part", "doc_id", "start", "n_tokens", "ids"]
                )

    docs = blocks.mapInArrow(decode, "part int, doc_id long, start long, n_tokens long, ids binary")
    # One row per written partition.
    sizes = blocks.groupBy(F.col("part").alias("_part")).agg(F.sum("n_tokens").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    offsets = sizes.select("_part", before.alias("before"))
    joined = docs.join(F.broadcast(offsets), F.col("part") == F.col("_part"))
    return joined.select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")


def token_files(docs: DataFrame, tokenizer: str, end_id: int = 2) -> DataFrame:
    """Write ``docs`` as token files in the shared folder and read them back."""
    path = run_dir(docs.sparkSession, "token-files")
    write_token_files(docs, path, tokenizer, end_id)
    return read_token_files(docs.sparkSession, path)


def digest(files: DataFrame) -> DataFrame:
    """doc_id, start, n_tokens and the unsigned CRC-32 of each document's ids."""
    return files.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
