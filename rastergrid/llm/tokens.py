"""Token ids of a corpus in binary files, each shard a wavelet matrix that can be searched as it lies.

A file holds one bit plane for each bit of the largest id, from the highest down. Each plane's ids are in the
order that the plane before leaves them in: those with a 0 first, then those with a 1. Counting ones before a
place therefore leads from plane to plane, which gives the id at any place, the number of times an id occurs
up to there, and the places where it does, without decoding the rest. Planes are cut into blocks that are
compressed one by one, so that such a question reads a block or two of each plane.

Layout, integers little-endian: the compressed blocks; the directory (Arrow IPC, see :data:`PLANES`); the
documents (Arrow IPC: ``id``, and ``end``, the place after its last token); and the tail (:data:`TAIL`).
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs as pafs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rastergrid.llm.storage import saved, use
from rastergrid.session import scratch_path
from rastergrid.sources.geoparquet import as_uri

BLOCK = 1 << 18  # bits of a plane that are compressed together
MAGIC = b"WAVELET1"
TAIL = struct.Struct("<QQQQ8s")  # tokens, bytes of blocks, directory and documents, magic
PLANES = pa.schema([("zeros", pa.int64()), ("ones", pa.list_(pa.int64())), ("at", pa.list_(pa.int64()))])
TEXTS_AT_ONCE = 2048
WORDS_KEPT = 1_000_000  # encoded words that a Python worker remembers
CLOSING = ".,;:!?"
MARK = "\0"  # between words that are encoded in one text
MOST_TASKS = 10_000  # for reading; each takes several files beyond that


def _ipc(table: pa.Table) -> bytes:
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as writer:
        writer.write_table(table)
    return out.getvalue().to_pybytes()


def wavelet_file(tokens: np.ndarray, doc_ids: pa.Array, ends: np.ndarray) -> bytes:
    """The file of one shard: ``tokens`` of all its documents in a row, the last of each before its end."""
    packer, blocks, size = zstandard.ZstdCompressor(), [], 0
    planes, bits = [], int(tokens.max(initial=0)).bit_length()
    tokens = tokens.astype(np.uint16 if bits <= 16 else np.uint32)
    for bit in reversed(range(bits)):
        ones = (tokens & tokens.dtype.type(1 << bit)) != 0
        starts = range(0, len(ones), BLOCK)
        packed = [packer.compress(np.packbits(ones[i:i + BLOCK]).tobytes()) for i in starts]
        planes.append({"zeros": int(len(ones) - ones.sum()),
                       "ones": np.cumsum([0] + [np.count_nonzero(ones[i:i + BLOCK]) for i in starts]),
                       "at": size + np.cumsum([0] + [len(b) for b in packed])})
        size = int(planes[-1]["at"][-1])
        blocks += packed
        tokens = np.concatenate((np.compress(~ones, tokens), np.compress(ones, tokens)))
    directory = _ipc(pa.Table.from_pylist(planes, PLANES))
    documents = _ipc(pa.table({"id": doc_ids, "end": ends.astype(np.int64)}))
    return b"".join((*blocks, directory, documents, TAIL.pack(len(tokens), size, len(directory), len(documents), MAGIC)))


class TokenFile:
    """A shard's tokens, read from its file as far as a question needs them."""

    def __init__(self, path: str):
        store, inner = pafs.FileSystem.from_uri(as_uri(path))
        self.file = store.open_input_file(inner)
        size = self.file.size()
        self.n, blocks, directory, documents, magic = TAIL.unpack(self.file.read_at(TAIL.size, size - TAIL.size))
        if magic != MAGIC:
            raise ValueError(f"{path} is no token file")
        self.documents = pa.ipc.open_stream(self.file.read_at(documents, blocks + directory)).read_all()
        self.planes = [{k: np.array(v) for k, v in p.items()} for p in
                       pa.ipc.open_stream(self.file.read_at(directory, blocks)).read_all().to_pylist()]
        self.block = lru_cache(64)(self._block)

    def _block(self, plane: int, i: int) -> np.ndarray:
        start, end = self.planes[plane]["at"][i:i + 2]
        raw = zstandard.ZstdDecompressor().decompress(self.file.read_at(int(end - start), int(start)))
        return np.unpackbits(np.frombuffer(raw, np.uint8), count=min(BLOCK, self.n - i * BLOCK)).astype(bool)

    def _ones(self, plane: int, place: int) -> int:
        """How many ones the plane has before ``place``."""
        i, rest = divmod(place, BLOCK)
        return int(self.planes[plane]["ones"][i]) + (np.count_nonzero(self.block(plane, i)[:rest]) if rest else 0)

    def __getitem__(self, place: int) -> int:
        """The id at a place."""
        if not 0 <= place < self.n:
            raise IndexError(place)
        token = 0
        for p, plane in enumerate(self.planes):
            bit, ones = bool(self.block(p, place // BLOCK)[place % BLOCK]), self._ones(p, place)
            token = token * 2 + bit
            place = int(plane["zeros"]) + ones if bit else place - ones
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the last plane's order keeps the occurrences of ``token`` before ``end``."""
        if token < 0 or token >> len(self.planes):
            return 0, 0
        start = 0
        for p, plane in enumerate(self.planes):
            before = self._ones(p, start), self._ones(p, end)
            start, end = ((int(plane["zeros"]) + b for b in before) if token >> (len(self.planes) - 1 - p) & 1
                          else (start - before[0], end - before[1]))
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often an id occurs, in the whole shard or before a place."""
        start, stop = self._range(token, self.n if end is None else min(max(end, 0), self.n))
        return stop - start

    def find(self, token: int) -> np.ndarray:
        """All places of an id, ascending."""
        places = np.arange(*self._range(token, self.n))
        for p in reversed(range(len(self.planes)) if len(places) else ()):
            plane = self.planes[p]
            bit = token >> (len(self.planes) - 1 - p) & 1
            wanted = places - plane["zeros"] if bit else places
            before = plane["ones"] if bit else np.minimum(np.arange(len(plane["ones"])) * BLOCK, self.n) - plane["ones"]
            home = np.searchsorted(before, wanted, side="right") - 1
            places = np.concatenate([i * BLOCK + np.flatnonzero(self.block(p, i) == bit)[wanted[home == i] - before[i]]
                                     for i in np.unique(home).tolist()])
        return places

    def tokens(self) -> np.ndarray:
        """All ids in order, from the last plane up."""
        out = np.zeros(self.n, "<u2" if len(self.planes) <= 16 else "<u4")
        for p in reversed(range(len(self.planes))):
            ones = np.concatenate([self._block(p, i) for i in range(-(-self.n // BLOCK))])
            above = np.empty_like(out)
            above[~ones], above[ones] = np.split(out, [int(self.planes[p]["zeros"])])
            out = above | ones.astype(out.dtype) << (len(self.planes) - 1 - p)
        return out.astype("<u4")


class Encoder:
    """Token ids of texts, from a definition of the tokenizers library.

    With ``words_apart`` each different word is encoded once and looked up from then on. That needs a tokenizer
    that drops white space and begins anew at punctuation after a letter. :meth:`check` tells.
    """

    def __init__(self, definition: str, words_apart: bool):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
        self.model, self.words_apart, self.known = Tokenizer.from_str(definition), words_apart, {}

    def _ids(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.model.encode_batch_fast(texts, add_special_tokens=False)]

    def _word_ids(self, words: list[str]) -> list[bytes]:
        """The ids of each word, from one text of them all with a mark between them, which is faster than many short texts."""
        mark, text = (np.frombuffer(x, "<u4") for x in self._ids([MARK, f" {MARK} ".join(words)]))
        cuts = np.flatnonzero(text == mark[0]) if len(mark) == 1 else mark
        if len(cuts) != len(words) - 1:  # a word holds the mark, or the tokenizer has no id for it
            return self._ids(words)
        raw = text.tobytes()
        return [raw[4 * a:4 * b] for a, b in zip([0, *(cuts + 1).tolist()], [*cuts.tolist(), len(text)], strict=True)]

    def check(self, text: str) -> None:
        """Raises an error if the text's words encoded apart are not the text encoded as a whole."""
        if self.words_apart and self(pa.array([text]))[0].tobytes() != self._ids([text])[0]:
            raise ValueError("this tokenizer doesn't encode words apart; set words_apart=False")

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' ids in a row, and where each text's end."""
        if not self.words_apart:
            found = self._ids(texts.to_pylist())
            return np.frombuffer(b"".join(found), "<u4"), np.cumsum([len(x) // 4 for x in found], dtype=np.int64)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        stems, closing = words.dictionary.to_pylist(), {}
        for i in [i for i, word in enumerate(stems) if word[-1:] in CLOSING]:
            stem = stems[i].rstrip(CLOSING)
            if stem and stem[-1].isalpha():
                stems[i], closing[i] = stem, stems[i][len(stem):]
        if len(self.known) > WORDS_KEPT:
            self.known.clear()
        known = self.known
        new = list({piece for pieces in (stems, closing.values()) for piece in pieces if piece not in known})
        for i in range(0, len(new), 1024):
            known.update(zip(new[i:i + 1024], self._word_ids(new[i:i + 1024]), strict=True))
        found = [known[stem] for stem in stems]
        for i, end in closing.items():
            found[i] += known[end]
        ids = pa.array(found, pa.large_binary()).take(words.indices)
        ends = np.concatenate(([0], np.cumsum(pc.binary_length(ids).to_numpy() // 4)))
        tokens = np.frombuffer(ids.buffers()[2] or b"", "<u4", count=ends[-1])
        return tokens, ends[split.offsets.to_numpy()[1:] - split.offsets[0].as_py()]


@lru_cache(2)
def _encoder(definition: str, words_apart: bool) -> Encoder:
    return Encoder(definition, words_apart)


def write_token_files(docs: DataFrame, path: str, end_id: int, tokenizer: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text", shard_tokens: int = 1 << 22, words_apart: bool = True) -> DataFrame:
    """Encodes whole texts, each followed by ``end_id``, into token files in a new folder ``path``.

    Returns one row ``file, part, shard, tokens, start`` for each file; ``start`` is the number of tokens in
    the files before it. Documents are in ascending order of id, null ids first and equal ids by text; each
    row is a document of its own. A null or empty text has the end id only. A shard is closed when it
    has ``shard_tokens`` or more, so memory grows with the longest text, not with the table; no rows give no files.

    ``tokenizer`` is a definition file of the tokenizers library, by default the lower-casing one in
    ``$TOKENIZER_DIR``; see :class:`Encoder` for ``words_apart``. Files are named by their part and shard: a task that runs again replaces its own.
    """
    use(docs.sparkSession)
    store, inner = pafs.FileSystem.from_uri(as_uri(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
    with store.open_input_stream(inner) as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read().decode())

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
        encode, checked = _encoder(definition.value, words_apart), False
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                ids, texts = batch.slice(i, TEXTS_AT_ONCE).columns
                texts = pc.fill_null(texts, "")
                if not checked:
                    encode.check(texts[0].as_py())
                    checked = True
                tokens, ends = encode(texts)
                yield ids, np.insert(tokens, ends, end_id), ends + np.arange(1, len(ends) + 1)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, shard = TaskContext.get().partitionId(), 0
        store, base = pafs.FileSystem.from_uri(as_uri(path))
        ids, tokens, ends, size = [], [], [], 0

        def close() -> pa.RecordBatch:
            name = f"part-{part:06d}-{shard:06d}.tokens"
            draft = f"{base}/_{name}-{uuid.uuid4().hex}"
            with store.open_output_stream(draft) as f:
                f.write(wavelet_file(np.concatenate(tokens), pa.concat_arrays(ids), np.concatenate(ends)))
            store.move(draft, f"{base}/{name}")
            return pa.RecordBatch.from_pydict({"file": [f"{path}/{name}"], "part": pa.array([part], pa.int32()),
                                               "shard": pa.array([shard], pa.int32()), "tokens": [size]})

        store.create_dir(base, recursive=True)
        for some, found, after in encoded(batches):
            ids.append(some)
            tokens.append(found)
            ends.append(after + size)
            size += len(found)
            if size >= shard_tokens:
                yield close()
                ids, tokens, ends, size, shard = [], [], [], 0, shard + 1
        if size:
            yield close()

    text = F.col(text_col).cast("string")
    ordered = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text")).repartitionByRange(
        "id", F.xxhash64("text")).sortWithinPartitions("id", F.xxhash64("text"), "text")
    files = saved(ordered.mapInArrow(write, "file string, part int, shard int, tokens long"), "token-files")
    before = lambda w: F.coalesce(F.sum("tokens").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = files.groupBy("part").agg(F.sum("tokens").alias("tokens")).select("part", before(Window.orderBy("part")).alias("base"))
    within = files.withColumn("own", before(Window.partitionBy("part").orderBy("shard")))
    return within.join(parts, "part").select("file", "part", "shard", "tokens", (F.col("base") + F.col("own")).alias("start"))


def read_token_files(files: DataFrame) -> DataFrame:
    """``doc_id, start, tokens`` of every document in the files that :func:`write_token_files` lists.

    ``start`` counts the tokens of all documents before it; ``tokens`` holds the ids, the end id included, as
    little-endian unsigned 32-bit integers, as ``numpy.frombuffer`` reads them.
    """
    use(files.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(*batch.columns, strict=True):
                shard = TokenFile(name.as_py())
                ends, raw = shard.documents["end"].to_numpy(), shard.tokens().tobytes()
                starts = np.concatenate(([0], ends[:-1]))
                for i in range(0, len(ends), 4096):
                    yield pa.RecordBatch.from_arrays([
                        shard.documents["id"].slice(i, 4096).combine_chunks(), pa.array(starts[i:i + 4096] + first.as_py()),
                        pa.array([raw[4 * a:4 * b] for a, b in zip(starts[i:i + 4096], ends[i:i + 4096], strict=True)], pa.binary()),
                    ], names=["doc_id", "start", "tokens"])

    # The list is small but its files are not, so Spark is told how many tasks it is worth.
    return files.select("file", "start").repartition(min(max(files.count(), 1), MOST_TASKS)).mapInArrow(read, "doc_id long, start long, tokens binary")


def token_files(docs: DataFrame, end_id: int, **settings) -> DataFrame:
    """Writes the documents' tokens to a new folder under ``spark.checkpoint.dir`` and reads the files back."""
    return read_token_files(write_token_files(docs, scratch_path(docs.sparkSession, "tokens"), end_id, **settings))
