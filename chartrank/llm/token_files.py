"""Token ids of documents in binary files that give any token without decoding a block.

Layout ("directly addressable codes"): an id is split into bytes, the lowest
first. Level 0 holds the lowest byte of every id, level 1 the second byte of the
ids that have one, and so on. A bitmap for each level says which ids continue on
the next one, and a directory of counts, one for every 512 bits, tells where:
the number of ids before it that continue is an id's place there. A range of ids
thus takes three short reads for each level.

All numbers are little-endian. A file holds

* ``DACTOK01``, then as 64-bit numbers: documents, levels, and the number of bytes of each level;
* for each document its 64-bit doc_id, then for each a byte that is 0 where it has none;
* where each document starts, and where the last one ends, as 64-bit numbers;
* for each level its directory (32-bit), its bitmap (lowest bit first) and its bytes.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from array import array
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartrank.operators.common import materialize
from chartrank.session import fresh_dir
from chartrank.sources.tables import read_table

MAGIC = b"DACTOK01"
#: Bits of a bitmap for each count of its directory.
STEP = 512
#: A file is closed once it has this many ids, which bounds the memory of a task.
FILE_IDS = 1 << 22
#: Characters of pieces whose ids are remembered.
_REMEMBERED = 1 << 24

# Latin letters from A to U+024F, and how byte-level vocabularies split texts of them, digits, ASCII marks and white space.
_LETTERS = "A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f"
_NOT_LATIN = re.compile(f"[^\t-\r -~{_LETTERS}]").search
_LATIN_PARTS = re.compile(rf" ?[{_LETTERS}]+|'(?:s|t|re|ve|m|ll|d)| ?[0-9]+| ?[^\s0-9{_LETTERS}]+|\s+(?!\S)|\s").findall
_BEFORE_BLANKS = re.compile(r"(?= \S)").split
# Byte-level vocabularies write visible Latin-1 characters as they are, and the other bytes, in order, as U+0100 and on.
_BYTE_ALPHABET = {byte: 256 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


def token_file(doc_ids: Sequence[int | None], starts: np.ndarray, ids: np.ndarray) -> bytes:
    """A whole file: document i has the ids from starts[i] to starts[i + 1]."""
    levels, sizes, rest = [], [], ids
    while len(rest):
        more = rest > 255
        counts = np.add.reduceat(more, np.arange(0, len(more), STEP), dtype=np.uint32)
        levels += [np.cumsum(np.append(0, counts[:-1])).astype("<u4"), np.packbits(more, bitorder="little"), (rest & 255).astype(np.uint8)]
        sizes.append(len(rest))
        rest = rest[more] >> 8
    head = np.array([len(doc_ids), len(sizes), *sizes], dtype="<i8")
    known = np.array([x is not None for x in doc_ids], dtype=np.uint8)
    numbers = np.array([x or 0 for x in doc_ids], dtype="<i8")
    return b"".join([MAGIC, *(x.tobytes() for x in (head, numbers, known, starts.astype("<i8"), *levels))])


class TokenFile:
    """Reads ids from a file written by ``write_tokens``; ``source`` is a seekable pyarrow file."""

    def __init__(self, source: pa.NativeFile):
        self._source = source
        if source.read_at(8, 0) != MAGIC:
            raise ValueError("not a token file")
        self.n_documents, n_levels = (int(x) for x in self._numbers(8, 2, "<i8"))
        self._documents = at = 24 + 8 * n_levels
        at += 17 * self.n_documents + 8
        self._levels = []
        for size in map(int, self._numbers(24, n_levels, "<i8")):
            bitmap = at + 4 * -(-size // STEP)
            self._levels.append((at, bitmap, bitmap + -(-size // 8)))
            at = bitmap + -(-size // 8) + size

    def _numbers(self, at: int, n: int, kind: str) -> np.ndarray:
        return np.frombuffer(self._source.read_at(n * np.dtype(kind).itemsize, at), dtype=kind)

    def doc_ids(self) -> list[int | None]:
        known = self._numbers(self._documents + 8 * self.n_documents, self.n_documents, "u1")
        return [int(x) if there else None for x, there in zip(self._numbers(self._documents, self.n_documents, "<i8"), known)]

    def starts(self, document: int = 0, n: int | None = None) -> np.ndarray:
        """Where ``n`` documents from ``document`` on start, and the end of the last; all by default."""
        n = self.n_documents - document if n is None else n
        return self._numbers(self._documents + 9 * self.n_documents + 8 * document, n + 1, "<i8")

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from ``start`` up to ``end``."""
        parts = []
        for directory, bitmap, low in self._levels:
            if start == end:
                break
            block = start // STEP
            bits = np.unpackbits(self._numbers(bitmap + block * STEP // 8, -(-end // 8) - block * STEP // 8, "u1"), bitorder="little").astype(bool)
            more = bits[start - block * STEP:end - block * STEP]
            parts.append((self._numbers(low + start, end - start, "u1"), more))
            start = int(self._numbers(directory + 4 * block, 1, "<u4")[0]) + int(np.count_nonzero(bits[:start - block * STEP]))
            end = start + int(np.count_nonzero(more))
        ids = np.zeros(0, dtype="<u4")
        for low, more in reversed(parts):
            higher, ids = ids, low.astype("<u4")
            ids[more] |= higher << 8
        return ids

    def document(self, number: int) -> np.ndarray:
        """The ids of one document."""
        return self.ids(*map(int, self.starts(number, 1)))


class _Remembered(dict):
    """The ids of pieces of text as 32-bit numbers, worked out when a piece is first asked for."""

    def __init__(self, encode: Callable[[str], list[int]]):
        super().__init__()
        self._encode, self._size = encode, 0

    def __missing__(self, piece: str) -> bytes:
        if self._size > _REMEMBERED:
            self.clear()
            self._size = 0
        self._size += len(piece)
        ids = self[piece] = array("I", self._encode(piece)).tobytes()
        return ids


class PieceEncoder:
    """Encodes texts with a tokenizer of the tokenizers library, each different piece once.

    A byte-level vocabulary splits texts before it encodes them, and no id spans
    two of the parts. Texts of Latin letters are cut into just these parts, which
    go straight to the vocabulary. In other texts, whose letters and marks are the
    tokenizer's to tell apart, only blanks before anything but white space are
    sure to begin a part; they are cut there. The ids of pieces that come again
    are remembered. For other kinds of tokenizer, the whole text is one piece.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer
        tokenizer = Tokenizer.from_str(definition)
        rules = json.loads(definition)
        splitter, added = rules.get("pre_tokenizer") or {}, rules["added_tokens"]
        byte_level = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter.get("add_prefix_space")
        in_any_place = not any(re.search(r"\s", x["content"]) or x["lstrip"] or x["rstrip"] or x["single_word"] for x in added)
        self._splits = byte_level and in_any_place and not rules.get("normalizer")
        self._added = [x["content"] for x in added]
        self._whole = lambda text: tokenizer.encode(text, add_special_tokens=False).ids
        self._pieces = _Remembered(self._whole)
        merge = tokenizer.model.tokenize
        self._parts = _Remembered(lambda part: [x.id for x in merge(part.encode().decode("latin-1").translate(_BYTE_ALPHABET))])

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as 32-bit numbers; a null text has none."""
        text = text or ""
        if not self._splits:
            return array("I", self._whole(text)).tobytes()
        if _NOT_LATIN(text) or any(x in text for x in self._added):
            return b"".join(map(self._pieces.__getitem__, _BEFORE_BLANKS(text)))
        return b"".join(map(self._parts.__getitem__, _LATIN_PARTS(text)))


def write_tokens(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> DataFrame:
    """Writes the ids of all texts in ascending order of doc_id, each text followed by ``end_id``.

    Returns a row for each file: file, n_ids, and start, the number of ids in
    the files before it. ``folder`` is any place that pyarrow can write to and
    all executors share. A null text counts as empty. Documents without an id
    come first; rows that share an id stand in the order of a hash of their
    text, so that no id has to fit into one task. A task that is run again writes
    new files; only those of the run that counts are returned. No documents, no
    files. Columns other than doc_id and text are ignored.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], dtype="<u4").tobytes()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(definition.value)
        store, root = FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        part, number, doc_ids, held, size = TaskContext.get().partitionId(), 0, [], [], 0

        def close() -> pa.RecordBatch:
            name = f"{part:06d}-{number:04d}-{uuid.uuid4().hex}.tokens"
            starts = np.cumsum([0, *map(len, held)]) // 4
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(token_file(doc_ids, starts, np.frombuffer(b"".join(held), dtype="<u4")))
            return pa.RecordBatch.from_pydict({"file": [name], "part": pa.array([part], pa.int32()), "number": pa.array([number], pa.int32()), "n_ids": [int(starts[-1])]})

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                doc_ids.append(doc_id.as_py())
                held.append(encoder.encode(text.as_py()) + end)
                size += len(held[-1])
                if size >= 4 * FILE_IDS:
                    yield close()
                    number, doc_ids, held, size = number + 1, [], [], 0
        if doc_ids:
            yield close()

    order = [F.col("doc_id").cast("long"), F.xxhash64("text")]
    dealt = docs.select(order[0].alias("doc_id"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    files = materialize(dealt.mapInArrow(write, "file string, part int, number int, n_ids long"))
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.select(F.concat(F.lit(f"{folder}/"), "file").alias("file"), "n_ids", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))


def read_tokens(files: DataFrame) -> DataFrame:
    """(doc_id, start, ids) of every document in files that ``write_tokens`` returned.

    start is the number of ids of all documents before it; ids are 32-bit
    little-endian numbers, laid end to end.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, first in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                store, name = FileSystem.from_uri(path)
                with store.open_input_file(name) as source:
                    tokens = TokenFile(source)
                    doc_ids, starts = tokens.doc_ids(), tokens.starts()
                    at = 0
                    while at < len(doc_ids):
                        # Whole documents, about a million ids at once.
                        to = max(at + 1, int(np.searchsorted(starts, starts[at] + (1 << 20))) - 1)
                        data, cuts = tokens.ids(int(starts[at]), int(starts[to])).tobytes(), (starts[at:to + 1] - starts[at]) * 4
                        yield pa.RecordBatch.from_pydict({"doc_id": pa.array(doc_ids[at:to], pa.int64()), "start": starts[at:to] + first, "ids": pa.array([data[a:b] for a, b in zip(cuts[:-1], cuts[1:])], pa.binary())})
                        at = to

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("file", "start").repartition(tasks, "file").mapInArrow(read, "doc_id long, start long, ids binary")


def document_tokens(spark, data_dir: str, tokenizer_file: str | None = None, end_id: int = 2) -> DataFrame:
    """Where each document's ids stand in the token files of all documents, and their checksum, as read back.

    Without ``tokenizer_file``, byte_bpe_50k.json in the folder named by the
    environment variable TOKENIZER_DIR is taken.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    files = write_tokens(read_table(spark, data_dir, "documents"), fresh_dir(spark, "tokens"), tokenizer_file, end_id)
    return read_tokens(files).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
