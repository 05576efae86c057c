"""SentencePiece ids of texts, each with the bytes of the original text that it stands for.

A text is first normalised: at every place the longest string that the model's character map knows is
replaced, and white space becomes the sign ``▁``.  Each normalised byte remembers where it came from.
The ``sentencepiece`` library splits the normalised text into pieces, and the sources of their bytes
give every piece its span.  The ids are those that the library gives for the text itself.

A null text counts as empty, and an empty text has only the begin and end ids.  Rows may repeat, each
is encoded, and columns other than doc_id and text are not read.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from actlake.llm.words import text_bytes

#: Ids in one batch that a task hands on.
BATCH_IDS = 1_000_000

SPACE = "▁"

_SPANS = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("starts", pa.list_(pa.int32())), ("ends", pa.list_(pa.int32()))])
_SPANS_DDL = "doc_id long, ids array<int>, starts array<int>, ends array<int>"
_DIGESTS = pa.schema([("doc_id", pa.int64()), ("n_tokens", pa.int64()), ("ids_sha256", pa.string()), ("decoded_sha256", pa.string()), ("spans_sha256", pa.string())])
_DIGESTS_DDL = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, spans_sha256 string"


class CharacterMap:
    """The strings that a model replaces before it looks for pieces.

    The compiled map holds the length of a double-array trie, the trie's 32-bit units and the
    replacements, each closed by a zero byte.
    """

    def __init__(self, compiled: bytes):
        size = int.from_bytes(compiled[:4], "little")
        self._units = np.frombuffer(compiled[4:4 + size], dtype="<u4").tolist()
        self._replacements = compiled[4 + size:]
        firsts = bytes(b for b in range(1, 256) if self._units and self._step(self._child(0), b) is not None)
        self._begins = re.compile(b"[" + re.escape(firsts) + b"]") if firsts else None

    def _child(self, node: int) -> int:
        """Where the children of a node begin."""
        unit = self._units[node]
        return node ^ ((unit >> 10) << (8 if unit & 0x200 else 0))

    def _step(self, children: int, byte: int) -> int | None:
        node = children ^ byte
        return node if node < len(self._units) and self._units[node] & 0x800000FF == byte else None

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """The end of the longest known string that begins at ``at``, and what replaces it."""
        found, children = None, self._child(0)
        for end in range(at, len(text)):
            node = self._step(children, text[end])
            if node is None:
                break
            children = self._child(node)
            if self._units[node] & 0x100:
                found = end + 1, self._units[children] & 0x7FFFFFFF
        if not found:
            return None
        return found[0], self._replacements[found[1]:self._replacements.index(b"\0", found[1])]

    def replace(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The text with every known string replaced, and the place in ``text`` that each byte comes from."""
        out, sources, at, search = [], [], 0, 0
        while self._begins and (begin := self._begins.search(text, search)):
            start = begin.start()
            if found := self.longest(text, start):
                end, new = found
                out += [text[at:start], new]
                sources += [np.arange(at, start), np.full(len(new), start)]
                at = search = end
            else:
                search = start + 1
                while search < len(text) and text[search] & 0xC0 == 0x80:
                    search += 1
        out.append(text[at:])
        sources.append(np.arange(at, len(text) + 1))
        return b"".join(out), np.concatenate(sources)


class PieceEncoder:
    """Ids and source spans of texts for one SentencePiece model."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto.FromString(model)
        if any(p.type == p.USER_DEFINED for p in proto.pieces) or not proto.trainer_spec.byte_fallback:
            raise ValueError("the model must write unknown characters as bytes and have no pieces defined by the user")
        if proto.trainer_spec.treat_whitespace_as_suffix or not proto.normalizer_spec.escape_whitespaces:
            raise ValueError("the model must mark white space, before the word that follows it")
        self.decode = SentencePieceProcessor(model_proto=model).decode
        self.begin_id, self.end_id = proto.trainer_spec.bos_id, proto.trainer_spec.eos_id
        self._rules = sentencepiece_model_pb2.NormalizerSpec.FromString(proto.normalizer_spec.SerializeToString())
        self._map = CharacterMap(self._rules.precompiled_charsmap)
        self._widths = np.array([1 if p.type == p.BYTE else len(p.piece.encode()) for p in proto.pieces])
        # Texts are normalised here, so the library must take them as they are.
        proto.normalizer_spec.Clear()
        proto.normalizer_spec.add_dummy_prefix = proto.normalizer_spec.remove_extra_whitespaces = False
        self._split = SentencePieceProcessor(model_proto=proto.SerializeToString()).encode

    def normalise(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised text, and for each of its bytes and its end the place in ``text`` it comes from."""
        plain, sources = self._map.replace(text)
        spaces = np.frombuffer(plain, dtype=np.uint8) == 0x20
        if self._rules.remove_extra_whitespaces:
            kept = ~spaces
            kept[1:] |= ~spaces[:-1]  # the first space of a run
            first = len(plain) - len(plain.lstrip(b" "))
            last = len(plain.decode().rstrip(f" {SPACE}").encode())
            kept[:first] = kept[last:] = False
            sources = np.append(sources[:-1][kept], sources[last])
            plain, spaces = np.frombuffer(plain, dtype=np.uint8)[kept].tobytes(), spaces[kept]
        if not plain:
            return b"", sources[-1:]
        mark = SPACE.encode()
        widths = np.append(np.where(spaces, len(mark), 1), 1)
        if self._rules.add_dummy_prefix:
            plain = b" " + plain
            widths, sources = np.append(len(mark), widths), np.append(sources[0], sources)
        return plain.replace(b" ", mark), np.repeat(sources, widths)

    def encode(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a text with begin and end ids, and where each one's bytes start and end in it."""
        normal, sources = self.normalise(text)
        ids = np.array(self._split(normal.decode()), dtype=np.int32)
        ends = np.cumsum(self._widths[ids])
        around = lambda first, inner, last: np.concatenate(([first], inner, [last])).astype(np.int32)
        return (
            around(self.begin_id, ids, self.end_id),
            around(0, sources[ends - self._widths[ids]], len(text)),
            around(0, sources[ends], len(text)),
        )


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    return PieceEncoder(model)


def _encoded(model: bytes, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, tuple]]:
    encode = _encoder(model).encode
    for batch in batches:
        for at, doc_id in enumerate(batch.column(0).to_pylist()):
            yield doc_id, encode(text_bytes(batch.column(1).slice(at, 1))[0])


def _model(documents: DataFrame, model_path: str | None):
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return documents.sparkSession.sparkContext.broadcast(file.read())


def with_pieces(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per document: doc_id, its ids, and the first and end byte of the text that each id stands for.

    The model is a file of the ``sentencepiece`` library, by default ``piece_bpe_32k.model`` in the
    folder that TOKENIZER_DIR names.  Where several ids stand for one replaced string, the last of them has
    its whole span and the others are empty.
    """
    model = _model(documents, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for doc_id, found in _encoded(model.value, batches):
            rows.append((doc_id, *found))
            size += len(found[0])
            if size >= BATCH_IDS:
                yield _batch(rows, _SPANS)
                rows, size = [], 0
        if rows:
            yield _batch(rows, _SPANS)

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(run, _SPANS_DDL)


def piece_digests(documents: DataFrame, model_path: str | None = None) -> DataFrame:
    """Per document: doc_id, the number of ids, and digests of the ids, of the text decoded from them
    and of their spans.

    Digests cover little-endian unsigned 32-bit integers, or UTF-8; a span is its first and end byte.
    """
    model = _model(documents, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for doc_id, (ids, starts, ends) in _encoded(model.value, batches):
            decoded = _encoder(model.value).decode(ids.tolist())
            spans = np.column_stack((starts, ends))
            rows.append((doc_id, len(ids), *(sha256(data).hexdigest() for data in (ids.tobytes(), decoded.encode(), spans.tobytes()))))
            if len(rows) >= 10_000:
                yield _batch(rows, _DIGESTS)
                rows = []
        if rows:
            yield _batch(rows, _DIGESTS)

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(run, _DIGESTS_DDL)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def document_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded with its spans and decoded again, as digests."""
    return piece_digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
