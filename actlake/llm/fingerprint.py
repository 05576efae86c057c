"""Document fingerprints that add up: the sum of wide vectors hashed from a text's paragraphs.

All sums are taken modulo a power of two, so a fingerprint does not depend on the order of the
paragraphs, and a paragraph can be put in or taken out without reading the rest of the text.

A vector has two parts.  Eight 64-bit lanes hold a digest of the paragraph; their sums are equal
only for equal multisets of paragraphs, but for chance of about 2^-64 and less.  128 lanes of 32
bits count the paragraph's different byte strings of length 12, each with a hashed sign in a hashed
lane; their angle tells how much two texts have in common, even where an edit touches every paragraph.
"""

from __future__ import annotations

from collections.abc import Iterable
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from actlake.llm.words import BYTE_CODES, mix

DIGEST_LANES, COUNT_LANES, GRAM = 8, 128, 12


def _counts(text: bytes) -> np.ndarray:
    """Signed counts of the different byte strings that start in each paragraph, padded with zeros past its end."""
    data = np.frombuffer(text.replace(b"\n", b"\0" * GRAM) + b"\0" * GRAM, dtype=np.uint8)
    one = BYTE_CODES[data]
    two = one[:-1] * np.uint64(0x9E3779B97F4A7C15) + one[1:]
    four = two[:-2] * np.uint64(0xC2B2AE3D27D4EB4F) + two[2:]
    eight = four[:-4] * np.uint64(0x165667B19E3779F9) + four[4:]
    grams = eight[:-4] * np.uint64(0xD6E8FEB86659FD93) + four[8:]
    inside = data[: len(grams)] != 0
    paragraphs = mix(np.cumsum(~inside, dtype=np.uint64)[inside]) >> np.uint64(8)
    # A string that a paragraph repeats counts once; the top byte of its code picks sign and lane.
    codes = np.sort(mix(grams[inside]) ^ paragraphs)
    lanes = (codes[np.diff(codes, prepend=~codes[:1]) != 0] >> np.uint64(56)).astype(np.int64)
    both = np.bincount(lanes, minlength=2 * COUNT_LANES)
    return (both[:COUNT_LANES] - both[COUNT_LANES:]).astype(np.int64).astype(np.uint32)


def _vector(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    digests = b"".join(blake2b(p, digest_size=8 * DIGEST_LANES).digest() for p in text.split(b"\n"))
    return np.frombuffer(digests, dtype="<u8").reshape(-1, DIGEST_LANES).sum(axis=0, dtype=np.uint64), _counts(text)


def _encode(digest: np.ndarray, counts: np.ndarray) -> str:
    """Both parts in hexadecimal.  Counts are small, so with the sign as lowest bit and equal bytes of all lanes
    side by side, most of a fingerprint is zeros and compresses well."""
    signed = counts.astype(np.uint32).view(np.int32)
    small = ((signed << 1) ^ (signed >> 31)).astype("<i4")
    return (digest.astype("<u8").tobytes() + small.view(np.uint8).reshape(-1, 4).T.tobytes()).hex()


def _decode(fingerprint: str) -> tuple[np.ndarray, np.ndarray]:
    data = bytes.fromhex(fingerprint)
    lanes = np.frombuffer(data, np.uint8, offset=8 * DIGEST_LANES).reshape(4, -1).T
    small = np.ascontiguousarray(lanes).view("<u4").ravel()
    return np.frombuffer(data, "<u8", DIGEST_LANES), (small >> np.uint32(1)) ^ (np.uint32(0) - (small & np.uint32(1)))


def fingerprint(text: str) -> str:
    """The fingerprint of one text, in hexadecimal."""
    return _encode(*_vector(text.encode()))


def revise(old: str, inserted: Iterable[str] = (), deleted: Iterable[str] = ()) -> str:
    """The fingerprint after putting paragraphs in and taking others out, from the old one alone."""
    digest, counts = _decode(old)
    for paragraphs, add in ((inserted, True), (deleted, False)):
        for p in paragraphs:
            d, c = _vector(p.encode())
            digest, counts = (digest + d, counts + c) if add else (digest - d, counts - c)
    return _encode(digest, counts)


@F.pandas_udf(T.StringType())
def fingerprint_of(texts: pd.Series) -> pd.Series:
    """The fingerprint of each text; a null text has that of an empty one."""
    return pd.Series([fingerprint(t or "") for t in texts], dtype="object")


def with_fingerprints(texts: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a fingerprint column for each text column; ``columns`` maps text to fingerprint names.

    The text columns themselves are dropped, and other columns of the new names are replaced.
    """
    kept = [c for c in texts.columns if c not in columns and c not in columns.values()]
    return texts.select(*kept, *(fingerprint_of(text).alias(name) for text, name in columns.items()))


@F.pandas_udf(T.DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """How much two fingerprinted texts have in common, from 0 to 1; exactly 1 for equal fingerprints.

    This is the cosine of the count lanes; for unrelated texts it scatters around 0 by about 0.09.
    """
    def one(x: str, y: str) -> float:
        if x == y:
            return 1.0
        u, v = (_decode(f)[1].view(np.int32).astype(np.float64) for f in (x, y))
        size = np.sqrt((u @ u) * (v @ v))
        return float(np.clip(u @ v / size, 0.0, 1.0)) if size else 0.0

    return pd.Series([one(x, y) for x, y in zip(a, b)], dtype="float64")
