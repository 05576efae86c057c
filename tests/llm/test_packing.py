import os
import random
from zlib import crc32

import pytest

from actlake.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
TEXTS = [None, "", " ", "a  b", "It's\n\n Ünïcode,&&& 42 x.\n\ty \x1c z q  ", "don't'll ,word ,,. (a),b", "日本 語😀 <|endoftext|>x", "word, " * 3000, "x" * 5000, "a\n b \r\n c  "]


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    found = Tokenizer.from_file(TOKENIZER)
    found.encode_special_tokens = True
    return found


def test_ids_equal_the_tokenizer_on_whole_texts(tokenizer, sf001, spark):
    encoder = packing.PartEncoder(open(TOKENIZER, encoding="utf-8").read())
    texts = [t for t in TEXTS if t] + [r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    for text in texts:
        want = b"".join(i.to_bytes(4, "little") for i in tokenizer.encode(text, add_special_tokens=False).ids)
        assert encoder.encode(text) == want
        assert encoder.encode(text, slice_chars=40) == want


def test_pieces_and_places(tokenizer, spark):
    size = 50
    docs = spark.createDataFrame([(i % 8, t, "x") for i, t in enumerate(TEXTS[2:])] + [(100, None, None), (101, "", "x")], "doc_id long, text string, length string")
    pieces = packing.token_pieces(docs, TOKENIZER, size)
    rows = packing.pack(pieces, size, block_pieces=20).collect()
    assert {(r.doc_id, r.piece, r.length, r.ids_crc32) for r in rows if r.doc_id >= 100} == {(i, 0, 1, crc32(b"\0" * 4)) for i in (100, 101)}
    for doc_id, text in enumerate(TEXTS[2:]):
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        mine = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        assert [r.start for r in mine] == [sum(r.length for r in mine[:k]) for k in range(len(mine))]
        assert sum(r.length for r in mine) == len(ids) and all(r.length == size for r in mine[1:])
        assert all(r.ids_crc32 == crc32(b"".join(i.to_bytes(4, "little") for i in ids[r.start:r.start + r.length])) for r in mine)
    for sequence in {r.sequence_id for r in rows}:
        mine = sorted((r.offset, r.length) for r in rows if r.sequence_id == sequence)
        assert [o for o, _ in mine] == [sum(n for _, n in mine[:k]) for k in range(len(mine))] and sum(n for _, n in mine) <= size
    assert packing.pack(packing.token_pieces(docs.limit(0), TOKENIZER)).count() == 0


def test_local_search_empties_sequences():
    draw = random.Random(3)
    for _ in range(40):
        size, lengths = 100, [draw.randint(5, 70) for _ in range(draw.randint(0, 200))]
        alone = packing._Bins(lengths, size, [[i] for i in range(len(lengths))])
        alone.improve()
        searched = [b for b in alone.bins if b]
        packed = packing.pack_lengths(lengths, size)
        for bins in (searched, packed):
            assert sorted(i for b in bins for i in b) == list(range(len(lengths)))
            assert all(sum(lengths[i] for i in b) <= size for b in bins)
        assert len(searched) <= 1.1 * len(packed) + 1
        assert -(-sum(lengths) // size) <= len(packed) <= 1.1 * sum(lengths) / size + 1
