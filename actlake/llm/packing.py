"""Packing documents into training sequences of a fixed number of tokens.

Pieces are placed by best fit, longest first.  A local search then tries to empty the least full
sequences: it moves a piece into another sequence's free room, or exchanges one or two pieces for a
shorter one there.  Every step makes one sequence fuller at the cost of an emptier one, so the sum of
squared fills grows and the search ends.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations
from zlib import crc32

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

SEQUENCE_TOKENS = 2048
END_ID = 0
#: Pieces that are packed together; each such block leaves about one sequence partly empty.
BLOCK_PIECES = 200_000
#: Parts of texts whose ids each task keeps.
CACHED_PARTS = 1_200_000

_PIECES = pa.schema([("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())])
_PIECES_DDL = "doc_id long, piece int, start long, length long, ids_crc32 long"
_PACKED = pa.schema([*_PIECES, ("sequence_id", pa.int64()), ("offset", pa.int64())])

# White space as byte-level tokenizers see it; Python's \s has four control characters more.
_TEXT, _GAP = r"[\S\x1c-\x1f]", r"[^\S\x1c-\x1f]"
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
# Parts of a text that its tokens never cross: a word with the space before it, the marks after it, a gap.
_PART = re.compile(rf" ?[{_LATIN}]+(?=[ \n.,%$*&#|]|\Z)| ?{_TEXT}+|{_GAP}+(?!{_TEXT})|{_GAP}")
_CUT = re.compile(rf"(?<={_TEXT}) (?={_TEXT})")


class PartEncoder:
    """Token ids of texts, looked up part by part; gives what the tokenizer gives for the whole text."""

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._known: dict[str, bytes] = {}

    def encode(self, text: str, slice_chars: int = 500_000) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        out, at = [], 0
        while at < len(text):
            cut = _CUT.search(text, at + slice_chars) if len(text) > at + slice_chars else None
            end = cut.start() if cut else len(text)
            parts = _PART.findall(text[at:end])
            if len(self._known) > CACHED_PARTS:
                self._known.clear()
            if new := [p for p in dict.fromkeys(parts) if p not in self._known]:
                for part, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                    self._known[part] = array("I", found.ids).tobytes()
            out.append(b"".join(map(self._known.__getitem__, parts)))
            at = end
        return b"".join(out)


@lru_cache(maxsize=1)
def _encoder(tokenizer_json: str) -> PartEncoder:
    return PartEncoder(tokenizer_json)


def token_pieces(documents: DataFrame, tokenizer_path: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Tokenize whole texts and cut those of more than ``size`` tokens.

    Each document ends with the id 0.  A longer one is cut into pieces of ``size`` tokens, of which
    the first may be shorter.  A null text counts as empty.  ``ids_crc32`` is the checksum of a
    piece's ids as little-endian unsigned 32-bit integers.  The tokenizer is a file of the
    ``tokenizers`` library, by default ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        tokenizer = documents.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(tokenizer.value).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py() or "") + END_ID.to_bytes(4, "little")
                n = len(ids) // 4
                cuts = [0, *range(n % size or size, n + 1, size)] if n > size else [0, n]
                rows += [(doc_id, k, a, b - a, crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PIECES)], schema=_PIECES)

    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(run, _PIECES_DDL)


class _Bins:
    """Sequences of one block: the lengths in each, and where a length stands beside free room."""

    def __init__(self, lengths: list[int], size: int, bins: list[list[int]] | None = None):
        """Start from given bins of positions in ``lengths``, by default from a best-fit packing."""
        self.size, self.lengths = size, lengths
        self.bins: list[list[int]] = bins or []
        self.free = [size - sum(lengths[i] for i in b) for b in self.bins]
        if bins is None:
            self._best_fit()

    def _best_fit(self) -> None:
        with_room: dict[int, list[int]] = defaultdict(list)
        rooms = 0  # bit r is set if a bin has r tokens free
        for item in sorted(range(len(self.lengths)), key=lambda i: -self.lengths[i]):
            length = self.lengths[item]
            if above := rooms >> length:
                room = length + (above & -above).bit_length() - 1
                at = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
                self.bins[at].append(item)
            else:
                at, room = len(self.bins), self.size
                self.bins.append([item])
                self.free.append(0)
            self.free[at] = left = room - length
            if left:
                with_room[left].append(at)
                rooms |= 1 << left

    def improve(self) -> None:
        """Empty the least full bins as long as the free room of all allows it."""
        self._at: dict[int, dict[int, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        self._lengths_at: dict[int, int] = defaultdict(int)
        for at in range(len(self.bins)):
            self._enter(at)
        fewest = -(-sum(self.lengths) // self.size)
        n_bins = len(self.bins)
        for source in sorted(range(len(self.bins)), key=lambda b: -self.free[b]):
            if n_bins == fewest:
                break
            self._source = source  # its own pieces are no exchange for it
            while self.bins[source] and self._step():
                pass
            n_bins -= not self.bins[source]
            self._enter(source)

    def _enter(self, at: int) -> None:
        if self.bins[at] and (room := self.free[at]):
            for item in [*self.bins[at], -1]:
                length = self.lengths[item] if item >= 0 else 0
                self._at[room][length].append((at, item))
                self._lengths_at[room] |= 1 << length

    def _find(self, wanted: int, above: int) -> tuple[int, int, int] | None:
        """The exchange of ``wanted`` tokens for a shorter piece elsewhere, or none, that fills most."""
        best, gain = None, above
        for room in sorted(self._lengths_at, reverse=True):
            if room <= gain:
                break
            low = max(0, wanted - room)
            while there := self._lengths_at[room] >> low & (1 << max(0, wanted - gain - low)) - 1:
                length = low + (there & -there).bit_length() - 1
                places = self._at[room][length]
                while places and not self._stands(*places[-1], room):
                    places.pop()
                if places:
                    best, gain = (*places[-1], wanted - length), wanted - length
                    break
                self._lengths_at[room] ^= 1 << length
            if not self._lengths_at[room]:
                del self._lengths_at[room]
        return best

    def _stands(self, at: int, item: int, room: int) -> bool:
        return at != self._source and self.free[at] == room and bool(self.bins[at]) and (item < 0 or item in self.bins[at])

    def _step(self) -> bool:
        mine = sorted(self.bins[self._source], key=lambda i: -self.lengths[i])[:12]
        best, gain = None, 0
        for group in [*((i,) for i in mine), *combinations(mine, 2)]:
            if found := self._find(sum(self.lengths[i] for i in group), gain):
                best, gain = (group, *found[:2]), found[2]
        if not best:
            return False
        group, at, item = best
        for i in group:
            self.bins[self._source].remove(i)
            self.bins[at].append(i)
        if item >= 0:
            self.bins[at].remove(item)
            self.bins[self._source].append(item)
        self.free[at] -= gain
        self.free[self._source] += gain
        self._enter(at)
        return True


def pack_lengths(lengths: list[int], size: int = SEQUENCE_TOKENS) -> list[list[int]]:
    """Positions of ``lengths`` grouped so that no group's sum exceeds ``size``, in few groups."""
    bins = _Bins(lengths, size)
    bins.improve()
    return [b for b in bins.bins if b]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Give every piece a sequence and a place in it; a sequence's pieces lie gapless from 0.

    Only ids and lengths move between tasks.  Each task packs its rows in blocks of ``block_pieces``.
    Pieces of equal length are taken by document and piece, so a repeated task packs the same way.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []

        def placed() -> pa.RecordBatch:
            nonlocal sequence
            rows = []
            for group in pack_lengths([r[3] for r in waiting], size):
                offset = 0
                for at in sorted(group):
                    rows.append((*waiting[at], sequence, offset))
                    offset += waiting[at][3]
                sequence += 1
            waiting.clear()
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _PACKED)], schema=_PACKED)

        for batch in batches:
            waiting += zip(*(c.to_pylist() for c in batch.columns))
            if len(waiting) >= block_pieces:
                yield placed()
        if waiting:
            yield placed()

    together = pieces.repartition("doc_id").sortWithinPartitions("doc_id", "piece")
    return together.mapInArrow(run, _PIECES_DDL + ", sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces packed into sequences of 2048 tokens."""
    return pack(token_pieces(spark.read.parquet(f"{data_dir}/documents.parquet")))
