import os
import random
from hashlib import sha256

import pytest
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor, sentencepiece_model_pb2

from actlake.llm.pieces import PieceEncoder, piece_digests, with_pieces

# Made up for the test: white space, signs that compatibility forms replace, control strings, unknown signs.
ODD_TEXTS = [
    "", " ", "  two  spaces  ", "line\n\nline\t\r", "ﬁne １２ ㍿ é ​", "漢字かな", "😀👍🏽", "<s> </s> <0x0A> ▁▁a▁b", "a" * 3000,
    "\x00\x01", " " * 500 + "x",
]


def _model() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return file.read()


def _random_texts(n: int) -> list[str]:
    rng = random.Random(3)
    signs = "ab ▁\n\t  eéñ가漢😀１ﬁ́​\xad.,(}0123thein"
    return ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(n)]


@pytest.mark.parametrize("strip", [True, False])
@pytest.mark.parametrize("rule", ["identity", "nmt_nfkc", "nfkc_cf"])
def test_ids_and_spans_are_those_of_the_library(rule, strip):
    proto = sentencepiece_model_pb2.ModelProto.FromString(_model())
    proto.normalizer_spec.ParseFromString(SentencePieceNormalizer(rule_name=rule).serialized_normalizer_spec())
    proto.normalizer_spec.escape_whitespaces = proto.normalizer_spec.add_dummy_prefix = True
    proto.normalizer_spec.remove_extra_whitespaces = strip
    model = proto.SerializeToString()
    library, encoder = SentencePieceProcessor(model_proto=model), PieceEncoder(model)
    for text in ODD_TEXTS + _random_texts(2000):
        ids, starts, ends = encoder.encode(text.encode())
        pieces = library.encode(text, return_type="proto").pieces
        assert ids.tolist() == [library.bos_id(), *(p.id for p in pieces), library.eos_id()], text
        for piece, start, end in zip(pieces, starts[1:-1], ends[1:-1]):
            if library.is_byte(piece.id):
                assert piece.begin <= start <= end and (end <= piece.end or piece.begin == piece.end), text
            else:
                assert (piece.begin, piece.end) == (start, end), text


def test_spans_cover_the_text_without_gaps(spark):
    texts = [*ODD_TEXTS, None]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, ids string")
    found = {r.doc_id: r for r in with_pieces(rows).collect()}
    assert sorted(found) == list(range(len(texts)))
    for i, text in enumerate(texts):
        data = (text or "").encode()
        spans = list(zip(found[i].starts, found[i].ends))[1:-1]
        assert b"".join(data[a:b] for a, b in spans) == data
        assert spans == sorted(spans)


def test_digests_of_whole_documents(spark, odd):
    library = SentencePieceProcessor(model_proto=_model())
    docs = spark.read.parquet(f"{odd}/documents.parquet").select("doc_id", "text")
    found = sorted(tuple(r)[:4] for r in piece_digests(docs).collect())
    want = []
    for doc_id, text in docs.collect():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        digest = sha256(b"".join(i.to_bytes(4, "little") for i in ids)).hexdigest()
        want.append((doc_id, len(ids), digest, sha256(library.decode(ids).encode()).hexdigest()))
    assert found == sorted(want)
    assert piece_digests(docs.limit(0)).count() == 0
