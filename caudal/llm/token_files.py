"""Token ids of a corpus as plain binary files, with document boundaries in near-minimal space.

A folder holds part files and an index that names them in order. Each part is

* all token ids, one after the other, as unsigned 16-bit (or, for large vocabularies, 32-bit)
  little-endian integers, so that training jobs can map them into memory as they are;
* where each document ends, and each document's id, as Elias-Fano sequences;
* a footer with the number of documents and ids.

An Elias-Fano sequence stores the low bits of its ascending numbers as they are and the high
bits as the gaps between set bits of a bit vector: about two bits and the low bits per number.
The place of every 64th set bit is stored too, so any single number is found by reading one
short stretch.

:class:`TokenFiles` makes the format known to Spark under the name ``token_files``: tasks write
their own parts, and only a complete write gets an index.
"""

from __future__ import annotations

import json
import os
import struct
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain, pairwise, repeat
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage

from caudal.llm.text import buffer_of, prepare_texts, slices, stretches

FORMAT, INDEX = "token_files", "_index.json"
MAGIC = b"IDFILE01"
FOOTER = struct.Struct("<QQQB7x8s")  # documents, those without id, token ids, bytes of one, mark
# Set bits between two stored places, ids in one part, and ids read at once.
STRIDE, PART_IDS, READ_IDS = 64, 1 << 28, 1 << 20
# Words that an encoder remembers before it starts afresh, and that it encodes in one piece.
REMEMBERED, WORDS_AT_ONCE = 500_000, 100
# What a byte is for the cut into words: part of one, white space, letter or digit, sentence mark.
_WHITE, _PLAIN, _MARK = 1, 2, 3
_KINDS = np.zeros(256, np.uint8)
_KINDS[[0x20, *range(0x09, 0x0E)]] = _WHITE
_KINDS[[b for b in range(128) if chr(b).isalnum()]] = _PLAIN
_KINDS[list(b".,;:!?")] = _MARK


@dataclass(frozen=True)
class Ascending:
    """An ascending sequence of numbers from 0 on in Elias-Fano form."""

    size: int
    low_bits: int
    low: np.ndarray
    high: np.ndarray
    places: np.ndarray

    HEAD = struct.Struct("<QQQ")

    @classmethod
    def of(cls, numbers: np.ndarray) -> Ascending:
        numbers = np.asarray(numbers, np.uint64)
        n = len(numbers)
        low_bits = max(int(numbers[-1]) // n, 1).bit_length() - 1 if n else 0
        bits = (numbers[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
        ones = (numbers >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
        high = np.zeros(int(ones[-1]) + 1 if n else 0, np.uint8)
        high[ones] = 1
        return cls(n, low_bits, np.packbits(bits.astype(np.uint8).ravel(), bitorder="little"),
                   np.packbits(high, bitorder="little"), ones[::STRIDE].astype(np.uint32))

    def to_bytes(self) -> bytes:
        return self.HEAD.pack(self.size, self.low_bits, len(self.high)) + self.places.tobytes() + self.low.tobytes() + self.high.tobytes()

    @classmethod
    def read(cls, held: memoryview) -> tuple[Ascending, memoryview]:
        """The sequence at the start of ``held``, and what follows it."""
        n, low_bits, high = cls.HEAD.unpack_from(held)
        parts, at = [], cls.HEAD.size
        for size in (-(-n // STRIDE) * 4, -(-n * low_bits // 8), high):
            parts.append(np.frombuffer(held[at:at + size], np.uint8))
            at += size
        return cls(n, low_bits, parts[1], parts[2], parts[0].view(np.uint32)), held[at:]

    def between(self, first: int, last: int) -> np.ndarray:
        """Numbers ``first`` (included) to ``last`` (excluded)."""
        if first >= last:
            return np.zeros(0, np.int64)
        start = int(self.places[first // STRIDE]) // 8
        following = -(-last // STRIDE)
        stop = int(self.places[following]) // 8 + 1 if following < len(self.places) else len(self.high)
        ones = np.flatnonzero(np.unpackbits(self.high[start:stop], bitorder="little")) + 8 * start
        skipped = np.searchsorted(ones, int(self.places[first // STRIDE])) + first % STRIDE
        high = ones[skipped:skipped + last - first] - np.arange(first, last)
        at = first * self.low_bits
        bits = np.unpackbits(self.low[at // 8:-(-last * self.low_bits // 8)], bitorder="little")
        bits = bits[at % 8:at % 8 + (last - first) * self.low_bits].reshape(last - first, self.low_bits)
        low = (bits.astype(np.uint64) << np.arange(self.low_bits, dtype=np.uint64)).sum(1, dtype=np.uint64)
        return ((high.astype(np.uint64) << np.uint64(self.low_bits)) | low).astype(np.int64)

    def __getitem__(self, i: int) -> int:
        return int(self.between(i, i + 1)[0])


class Part:
    """One part file, open for reading: any document is found without reading the others."""

    def __init__(self, file: pa.NativeFile):
        self.file = file
        size = file.size()
        self.docs, self.without_id, self.ids, self.width, mark = FOOTER.unpack(file.read_at(FOOTER.size, size - FOOTER.size))
        if mark != MAGIC:
            raise ValueError("not a part of token files")
        at = self.ids * self.width
        self.ends, rest = Ascending.read(memoryview(file.read_at(size - FOOTER.size - at, at)))
        self.least = struct.unpack_from("<q", rest)[0]
        self.named, _ = Ascending.read(rest[8:])

    def starts(self, first: int, last: int) -> np.ndarray:
        """Where documents ``first`` to ``last`` start; ``last`` may be the end of the file."""
        ends = self.ends.between(max(first - 1, 0), last)
        return ends if first else np.concatenate([[0], ends])

    def token_ids(self, start: int, stop: int) -> np.ndarray:
        held = self.file.read_at((stop - start) * self.width, start * self.width)
        return np.frombuffer(held, f"<u{self.width}")

    def doc_ids(self, first: int, last: int) -> pa.Array:
        """Ids of documents; those without one come first."""
        named = self.named.between(max(first - self.without_id, 0), max(last - self.without_id, 0)) + self.least
        return pa.concat_arrays([pa.nulls(last - first - len(named), pa.int64()), pa.array(named, pa.int64())])


def _opened(folder: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(folder) if "://" in folder else (pafs.LocalFileSystem(), folder.removeprefix("file:"))


class _Writer(DataSourceArrowWriter):
    def __init__(self, folder: str, width: int):
        self.folder, self.width = folder, width

    def _finish(self, out: pa.NativeFile, name: str, sizes: list, doc_ids: list) -> dict:
        ids = pa.chunked_array(doc_ids, pa.int64())
        named = ids.drop_null().to_numpy()
        least = int(named[0]) if len(named) else 0
        ends = np.cumsum(np.concatenate(sizes))
        out.write(Ascending.of(ends).to_bytes())
        out.write(struct.pack("<q", least) + Ascending.of(named.astype(np.uint64) - np.uint64(least % (1 << 64))).to_bytes())
        out.write(FOOTER.pack(len(ends), ids.null_count, int(ends[-1]), self.width, MAGIC))
        out.close()
        return {"name": name, "docs": len(ends), "ids": int(ends[-1])}

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        files, folder = _opened(self.folder)
        files.create_dir(folder)
        partition, parts, out = TaskContext.get().partitionId(), [], None
        for batch in iterator:
            if not batch.num_rows:
                continue
            if out is None:
                # Every attempt writes under a name of its own; only those of the index count.
                name, sizes, doc_ids, held = f"part-{partition:06d}-{len(parts):04d}-{uuid.uuid4().hex}.ids", [], [], 0
                out = files.open_output_stream(f"{folder}/{name}")
            ids = batch.column("ids")
            out.write(ids.flatten().to_numpy().astype(f"<u{self.width}").tobytes())
            sizes.append(pc.list_value_length(ids).to_numpy().astype(np.int64))
            doc_ids.append(batch.column("doc_id").cast(pa.int64()))
            held += len(ids.flatten())
            if held >= PART_IDS:
                parts.append(self._finish(out, name, sizes, doc_ids))
                out = None
        if out is not None:
            parts.append(self._finish(out, name, sizes, doc_ids))
        return _Written(partition, parts)

    def commit(self, messages: list[_Written]) -> None:
        files, folder = _opened(self.folder)
        files.create_dir(folder)
        parts = [part for m in sorted((m for m in messages if m), key=lambda m: m.partition) for part in m.parts]
        starts = np.cumsum([0, *(p["ids"] for p in parts)]).tolist()
        with files.open_output_stream(f"{folder}/{INDEX}") as out:
            out.write(json.dumps([p | {"start": s} for p, s in zip(parts, starts, strict=False)]).encode())

    def abort(self, messages: list[_Written]) -> None:
        files, folder = _opened(self.folder)
        for part in chain.from_iterable(m.parts for m in messages if m):
            files.delete_file(f"{folder}/{part['name']}")


@dataclass
class _Written(WriterCommitMessage):
    partition: int
    parts: list[dict]


class _Reader(DataSourceReader):
    def __init__(self, folder: str):
        self.folder = folder

    def partitions(self) -> list[InputPartition]:
        files, folder = _opened(self.folder)
        with files.open_input_stream(f"{folder}/{INDEX}") as held:
            # Spark wants one partition at least, also for files without a document.
            return [InputPartition((p["name"], p["start"])) for p in json.loads(held.read())] or [InputPartition(None)]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        if partition.value is None:
            return
        files, folder = _opened(self.folder)
        name, base = partition.value
        with files.open_input_file(f"{folder}/{name}") as file:
            part, first = Part(file), 0
            while first < part.docs:
                last = min(first + 1024, part.docs)
                starts = part.starts(first, last)
                last = first + max(int(np.searchsorted(starts, starts[0] + READ_IDS, "right")) - 1, 1)
                starts = starts[:last - first + 1]
                ids = pa.array(part.token_ids(int(starts[0]), int(starts[-1])).astype(np.int32))
                lists = pa.ListArray.from_arrays(pa.array((starts - starts[0]).astype(np.int32)), ids)
                yield pa.RecordBatch.from_arrays([part.doc_ids(first, last), pa.array(starts[:-1] + base), lists], ["doc_id", "start", "ids"])
                first = last


class TokenFiles(DataSource):
    """Spark's view of the format: columns ``doc_id``, ``start`` (token ids of all documents
    before) and ``ids``. Written rows keep their order, so sort them first; a folder takes one
    write."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return "doc_id long, start long, ids array<int>"

    def writer(self, schema, overwrite: bool) -> _Writer:
        files, folder = _opened(self.options["path"])
        if files.get_file_info(f"{folder}/{INDEX}").type != pafs.FileType.NotFound:
            raise ValueError(f"{folder} holds token files already; choose another folder")
        return _Writer(self.options["path"], int(self.options.get("width", 4)))

    def reader(self, schema) -> _Reader:
        return _Reader(self.options["path"])


def pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of all texts in a row, and where each text's words start (one more at the end).

    White space parts words, and so does a sentence mark after a letter or digit. A capital
    that begins a word is lower-cased, unless a character follows that it may combine with."""
    data, starts = buffer_of(texts)
    kind = _KINDS[data]
    kept, before = kind != _WHITE, np.concatenate([[_WHITE], kind[:-1]]).astype(np.uint8)[:len(kind)]
    before[starts[:-1][starts[:-1] < len(data)]] = _WHITE
    first = kept & (before == _WHITE)
    capital = np.flatnonzero(first & (data >= ord("A")) & (data <= ord("Z")))
    following = np.concatenate([data[1:], np.zeros(1, np.uint8)])
    held = data.copy()
    held[capital[following[capital] < 0x80]] += 32
    begins = np.flatnonzero(first | ((kind == _MARK) & (before == _PLAIN)))
    offsets = np.concatenate([np.cumsum(kept) - kept, [np.count_nonzero(kept)]])[np.append(begins, len(data))].astype(np.int32)
    words = pa.Array.from_buffers(pa.string(), len(begins), [None, pa.py_buffer(offsets), pa.py_buffer(held[kept])])
    return words, np.searchsorted(begins, starts)


class WordTokenizer:
    """A tokenizer of the ``tokenizers`` library that drops white space and case and never joins
    a sentence mark to the letter or digit before it, so that the words between can be encoded
    once and remembered. ``end_id`` closes every text."""

    def __init__(self, path: str, end_id: int):
        with open(path, encoding="utf-8") as file:
            self.definition, self.end_id = file.read(), end_id

    def __getstate__(self) -> dict:
        return {"definition": self.definition, "end_id": self.end_id}

    @cached_property
    def library(self):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs the tasks side by side
        made = Tokenizer.from_str(self.definition)
        made.no_truncation()
        made.no_padding()
        return made

    @property
    def width(self) -> int:
        """Bytes of one stored id."""
        return 2 if self.library.get_vocab_size() <= 1 << 16 else 4

    def forget(self) -> None:
        """Start with the end of a text alone, in place 0."""
        self.known: dict[str, int] = {}
        self.ids, self.sizes = np.array([self.end_id], np.int32), np.array([1])

    def learn(self, words: list[str]) -> None:
        """Encode new words, many in one call, and tell their tokens apart by where these start."""
        runs = [words[k:k + WORDS_AT_ONCE] for k in range(0, len(words), WORDS_AT_ONCE)]
        found = self.library.encode_batch([" ".join(run) for run in runs], add_special_tokens=False)
        sizes = []
        for run, held in zip(runs, found, strict=True):
            begins = np.cumsum([0, *(len(w) + 1 for w in run[:-1])])
            first = np.fromiter(map(itemgetter(0), held.offsets), np.int64)
            sizes.append(np.bincount(np.searchsorted(begins, first, "right") - 1, minlength=len(run)))
        self.known.update(zip(words, range(len(self.sizes), len(self.sizes) + len(words)), strict=True))
        self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(held.ids for held in found), np.int32)])
        self.sizes = np.concatenate([self.sizes, *sizes])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in a row, and how many each has with its end."""
        if not hasattr(self, "known") or len(self.known) > REMEMBERED:
            self.forget()
        words, starts = pieces(texts)
        used = words.dictionary_encode()
        names = used.dictionary.to_numpy(zero_copy_only=False)
        place = np.fromiter(map(self.known.get, names, repeat(-1)), np.int64, len(names))
        fresh = np.flatnonzero(place < 0)
        if len(fresh):
            place[fresh] = len(self.sizes) + np.arange(len(fresh))
            self.learn(names[fresh].tolist())
        word = np.insert(place[used.indices.to_numpy()], starts[1:], 0)
        sizes, last = self.sizes[word], starts[1:] + np.arange(1, len(starts))
        begins = np.cumsum(self.sizes) - self.sizes
        return self.ids[stretches(begins[word], sizes)], np.diff(np.concatenate([[0], np.cumsum(sizes)])[last], prepend=0)


def write_token_files(docs: DataFrame, tokenizer: WordTokenizer, folder: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every whole text and write the ids to the new ``folder`` by ascending ``id_col``, a
    whole number. Returns the files as a table, read back.

    Null and empty texts hold only the end id. Documents without id come first; those with equal
    ids keep a row each, ordered by text. An empty table gives an index without parts. Columns
    other than these two are ignored."""
    spark = docs.sparkSession
    prepare_texts(spark)
    spark.dataSource.register(TokenFiles)
    shared = spark.sparkContext.broadcast(tokenizer)
    order = ["doc_id", F.xxhash64("text")]
    rows = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
                .repartitionByRange(*order).sortWithinPartitions(*order))

    def run(batches):
        for batch in batches:
            for part in slices(batch):
                ids, sizes = shared.value.encode(part.column("text"))
                ends = pa.array(np.cumsum([0, *sizes]).astype(np.int32))
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.ListArray.from_arrays(ends, pa.array(ids))], ["doc_id", "ids"])

    (rows.mapInArrow(run, "doc_id long, ids array<int>").write.format(FORMAT).mode("append")
         .option("width", tokenizer.width).save(folder))
    return read_token_files(spark, folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of token files: ``doc_id``, ``start`` and ``ids``."""
    spark.dataSource.register(TokenFiles)
    return spark.read.format(FORMAT).load(folder)


def checksums(rows: DataFrame) -> DataFrame:
    """``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``, the CRC-32 of a document's ids as
    little-endian unsigned 32-bit integers."""
    from zlib import crc32

    def run(batches):
        for batch in batches:
            ids = batch.column("ids")
            held = memoryview(ids.flatten().to_numpy().astype("<u4").tobytes())
            sizes = pc.list_value_length(ids).to_numpy().astype(np.int64)
            sums = [crc32(held[4 * a:4 * b]) for a, b in pairwise(np.cumsum([0, *sizes]).tolist())]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("start"), pa.array(sizes), pa.array(sums, pa.int64())],
                                             ["doc_id", "start", "n_tokens", "ids_crc32"])

    return rows.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
