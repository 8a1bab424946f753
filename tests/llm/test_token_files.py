import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stayscope.llm import token_files


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def texts():
    rng = random.Random(4)
    parts = ["word", "it's", "  ", " ", "\n", "\n\n ", "\t ", " ", "　 ", "12", "é", "'", "\x1c", "...", "<|endoftext|>", "日本", "🙂", "   "]
    return ["", None, " ", "a  b", "\n"] + ["".join(rng.choice(parts) for _ in range(rng.randint(1, 60))) for _ in range(300)]


def test_pieces_encode_like_whole_texts(vocabulary):
    encoder = token_files.Encoder(vocabulary)
    assert encoder.by_piece
    plain = Tokenizer.from_file(vocabulary)
    assert encoder.encode("a <|endoftext|>b").tolist() == [64, 220, 50256, 65]
    for text in texts():
        whole = plain.encode(text or "", add_special_tokens=False).ids
        assert encoder.encode(text or "").tolist() == whole, repr(text)


def test_round_trip_in_document_order(spark, vocabulary, tmp_path):
    rows = list(enumerate(texts())) + [(7, "again"), (None, "no id")]
    random.Random(1).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 ids", "2 file").repartition(5)
    path = str(tmp_path / "tokens")
    token_files.write_tokens(docs, path, vocabulary)
    back = sorted(token_files.read_tokens(spark, path).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in back] == sorted((r[0] for r in rows), key=lambda i: -1 if i is None else i)
    at, tokenizer = 0, Tokenizer.from_file(vocabulary)
    by_id = dict(rows)
    for r in back:
        assert r.start == at and r.ids[-1] == 2
        if r.doc_id != 7:
            assert r.ids[:-1] == tokenizer.encode(by_id[r.doc_id] or "", add_special_tokens=False).ids
        at += len(r.ids)
    digest = {r.start: r for r in token_files.token_digest(token_files.read_tokens(spark, path)).collect()}
    for r in back:
        assert digest[r.start].ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
    assert token_files.encode_to_files(docs.limit(0), vocabulary).collect() == []
