"""Token ids in binary files of fixed-width packed numbers.

Every id takes the fewest bits that hold the vocabulary.  A file holds, in this order:

* blocks of BLOCK_IDS packed ids, each padded to whole bytes (the last may be shorter),
* per document its id (int64), whether that id is null (uint8) and its number of ids (uint64),
* the byte offset of every block (uint64),
* 40 bytes: MAGIC, bits per id, and the numbers of documents, ids and blocks (uint64 each).

All numbers are little-endian.  The ids of any range are read by seeking to their blocks and
unpacking those at once.  Files hold documents in ascending order of id, file after file.
A null text has only the end id; null document ids come first.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from alignkit.llm.files import attempt_name, filesystem, new_file, written
from alignkit.llm.word_ids import CLOSING, BatchIds, cut, runs, uneven
from alignkit.session import new_output_dir

BLOCK_IDS = 1 << 16
MAGIC = int.from_bytes(b"tokenids", "little")


def pack(ids: np.ndarray, bits: int) -> bytes:
    if bits % 8 == 0:  # whole bytes
        return ids.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :bits // 8].tobytes()
    columns = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(columns[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, count: int, bits: int) -> np.ndarray:
    if bits % 8 == 0:
        found = np.zeros((count, 4), np.uint8)
        found[:, :bits // 8] = np.frombuffer(data, np.uint8).reshape(count, -1)
        return found.view("<u4").reshape(-1)
    columns = np.zeros((count, 32), dtype=np.uint8)
    columns[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits,
                                      bitorder="little").reshape(count, bits)
    return np.packbits(columns, axis=1, bitorder="little").view("<u4").reshape(-1)


class PackedWriter:
    def __init__(self, stream, bits: int):
        self.stream, self.bits = stream, bits
        self.waiting: list[np.ndarray] = []
        self.held = self.position = self.total = 0
        self.documents: list[tuple[int, int, int]] = []
        self.offsets: list[int] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.documents.append((doc_id or 0, int(doc_id is None), len(ids)))
        self.waiting.append(ids)
        self.held += len(ids)
        self.total += len(ids)
        if self.held >= BLOCK_IDS:
            self._write_blocks(last=False)

    def _write_blocks(self, last: bool) -> None:
        ids = np.concatenate(self.waiting) if self.waiting else np.zeros(0, "<u4")
        end = len(ids) if last else len(ids) - len(ids) % BLOCK_IDS
        for i in range(0, end, BLOCK_IDS):
            data = pack(ids[i:min(i + BLOCK_IDS, end)], self.bits)
            self.offsets.append(self.position)
            self.stream.write(data)
            self.position += len(data)
        self.waiting, self.held = [ids[end:]], len(ids) - end

    def close(self) -> None:
        self._write_blocks(last=True)
        table = np.array(self.documents, dtype=np.int64).reshape(-1, 3)
        self.stream.write(table[:, 0].astype("<i8").tobytes() + table[:, 1].astype("u1").tobytes()
                          + table[:, 2].astype("<u8").tobytes() + np.array(self.offsets, "<u8").tobytes()
                          + np.array([MAGIC, self.bits, len(table), self.total, len(self.offsets)], "<u8").tobytes())


class PackedReader:
    """Random access to the ids of one file."""

    def __init__(self, uri: str):
        system, path = filesystem(uri)
        self.stream = system.open_input_file(path)
        size = self.stream.size()
        magic, self.bits, docs, self.total, blocks = (int(x) for x in np.frombuffer(self._at(size - 40, 40), "<u8"))
        if magic != MAGIC:
            raise ValueError(f"{uri} is not a file of packed ids")
        self.end = size - 40 - 8 * blocks - 17 * docs  # of the last block
        table = self._at(self.end, 17 * docs + 8 * blocks)
        ids = np.frombuffer(table, "<i8", docs)
        null = np.frombuffer(table, "u1", docs, 8 * docs)
        self.doc_ids = [None if n else int(i) for i, n in zip(ids, null, strict=True)]
        self.lengths = np.frombuffer(table, "<u8", docs, 9 * docs).astype(np.int64)
        self.offsets = np.frombuffer(table, "<u8", blocks, 17 * docs).astype(np.int64)

    def _at(self, offset: int, size: int) -> bytes:
        self.stream.seek(offset)
        return self.stream.read(size)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids from `start` to before `stop`, counted over the whole file."""
        if start >= stop:
            return np.zeros(0, "<u4")
        found = []
        for block in range(start // BLOCK_IDS, (stop - 1) // BLOCK_IDS + 1):
            first = block * BLOCK_IDS
            end = self.offsets[block + 1] if block + 1 < len(self.offsets) else self.end
            ids = unpack(self._at(int(self.offsets[block]), int(end - self.offsets[block])),
                         min(BLOCK_IDS, self.total - first), self.bits)
            found.append(ids[max(0, start - first):stop - first])
        return np.concatenate(found)

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """(document id, ids before it, its ids) in order, reading about 16 blocks at a time."""
        starts = np.concatenate([[0], np.cumsum(self.lengths)])
        held, first = np.zeros(0, "<u4"), 0
        for doc_id, start, stop in zip(self.doc_ids, starts[:-1].tolist(), starts[1:].tolist(), strict=True):
            if stop > first + len(held):
                first, held = start, self.ids(start, min(self.total, max(stop, start + 16 * BLOCK_IDS)))
            yield doc_id, start, held[start - first:stop - first]


LINE = "\u010a"  # how byte-level vocabularies write the end of a line
LINE_END = re.compile(r"\n(?<=\S\n)(?=\S)")
TOGETHER = 500  # new words that are encoded as one text


def byte_alphabet() -> dict[int, str]:
    """The character by which such vocabularies write each byte: visible Latin-1 characters
    stand for themselves, the other bytes take the characters from 256 on."""
    hidden = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
    return {b: chr(256 + hidden.index(b)) if b in hidden else chr(b) for b in range(256)}


def divided(text: str) -> str:
    """A text with a null character wherever byte-level BPE surely joins nothing: before single blanks, around single
    ends of lines, and between a letter or number and a mark."""
    text = "\0 ".join(cut(text)) if uneven(text) else text.replace(" ", "\0 ")
    return CLOSING.sub(r"\0\g<0>", LINE_END.sub("\0\n\0", text))


class ByteLevelIds:
    """Ids of whole texts by the tokenizers library, for byte-level BPE.  As in the library, the string of
    an added token is that token wherever it stands in a text."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer, pre_tokenizers
        self.tokenizer, spec = Tokenizer.from_str(tokenizer_json), json.loads(tokenizer_json)
        divider = spec["pre_tokenizer"] or {}
        if self.tokenizer.normalizer or divider.get("type") != "ByteLevel" or divider.get("add_prefix_space") or not divider.get("use_regex", True):
            raise ValueError("only byte-level tokenizers without normaliser and prefix are supported")
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.vocabulary = self.tokenizer.get_vocab_size()
        self.words = Tokenizer(self.tokenizer.model)  # for words in the vocabulary's alphabet with white space between
        self.words.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.alphabet, self.line = byte_alphabet(), self.tokenizer.token_to_id(LINE)
        self.added = {t["content"]: np.array([t["id"]], np.uint32) for t in spec["added_tokens"]}
        self.find = re.compile(f"({'|'.join(map(re.escape, sorted(self.added, key=len, reverse=True)))})" if self.added else "(?!)")
        self.packed = BatchIds(self._pieces)

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)

    def _pieces(self, new: list[str]) -> list[bytes]:
        """The packed ids of pieces.  Those of letters only, perhaps after a blank, are words that need no further
        division; many are encoded as one text, with ends of lines between them."""
        found = {}
        letters = [piece for piece in new if piece.removeprefix(" ").isalpha()] if self.line is not None else []
        for i in range(0, len(letters), TOGETHER):
            some = letters[i:i + TOGETHER]
            written = "\n".join(some).encode().decode("latin-1").translate(self.alphabet)
            ids = np.array(self.words.encode(written.replace(LINE, f" {LINE} "), add_special_tokens=False).ids, np.uint32)
            data, ends = ids.tobytes(), [-1, *np.flatnonzero(ids == self.line).tolist(), len(ids)]
            found.update(zip(some, [data[4 * a + 4:4 * b] for a, b in zip(ends, ends[1:], strict=False)], strict=True))
        return [found[piece] if piece in found else self._ids(piece).tobytes() for piece in new]

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of texts without added tokens."""
        marked = pa.array(["" if "\0" in text else divided(text) for text in texts], pa.string())
        ids, places = self.packed(pc.split_pattern(marked, "\0"))
        return [self._ids(text) if "\0" in text else ids[a:b]
                for text, a, b in zip(texts, places[:-1].tolist(), places[1:].tolist(), strict=True)]

    def __call__(self, texts: list[str | None]) -> list[np.ndarray]:
        """The ids of each text, none for null."""
        pieces = [self.find.split(text or "") for text in texts]  # every second one is an added token
        plain = iter(self._plain([piece for each in pieces for piece in each[::2]]))
        found = [[self.added[piece] if i % 2 else next(plain) for i, piece in enumerate(each)] for each in pieces]
        return [each[0] if len(each) == 1 else np.concatenate(each) for each in found]


@lru_cache(maxsize=2)
def byte_level_ids(tokenizer_json: str) -> ByteLevelIds:
    return ByteLevelIds(tokenizer_json)


def write_ids(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every text, append `end_id`, and write the ids in ascending order of document.
    Returns the files in order: part, file, documents, ids, start (ids in earlier files)."""
    folder = folder or new_output_dir(docs.sparkSession, "token-ids")
    with open(tokenizer_file, encoding="utf-8") as f:
        content = f.read()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_level_ids(content)
        batch = next(batches, None)
        if batch is None:
            return
        name = attempt_name(folder, ".ids")
        with new_file(name) as out:
            writer = PackedWriter(out, max(1, (max(encode.vocabulary - 1, end_id)).bit_length()))
            end = np.array([end_id], "<u4")
            while batch is not None:
                for first, after in runs(batch.column(1)):
                    doc_ids, texts = (column[first:after].to_pylist() for column in batch.columns)
                    for doc_id, ids in zip(doc_ids, encode(texts), strict=True):
                        writer.add(doc_id, np.concatenate([ids, end]))
                batch = next(batches, None)
            writer.close()
        yield pa.RecordBatch.from_pylist([{"part": TaskContext.get().partitionId(), "file": name,
                                           "documents": len(writer.documents), "ids": writer.total}])

    files = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
             .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
             .mapInArrow(write, "part long, file string, documents long, ids long"))
    before = Window.orderBy("part")  # one row per file
    return written(files, "token-files").withColumn("start", F.sum("ids").over(before) - F.col("ids"))


def read_ids(files: DataFrame) -> DataFrame:
    """One row per document of the files: doc_id, start (ids of all documents before it),
    n_tokens, ids_crc32 (over its ids as little-endian unsigned 32-bit integers)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                found = [(doc_id, row["start"] + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                         for doc_id, start, ids in PackedReader(row["file"]).documents()]
                columns = [pa.array(x, pa.int64()) for x in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    count = max(1, files.count())
    return (files.select("part", "file", "start").repartitionByRange(count, "part")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long"))


def default_tokenizer(name: str) -> str:
    """A file of the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
