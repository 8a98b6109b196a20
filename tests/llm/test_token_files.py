"""Token files: exact round trips, access to single ids, and pieces against whole texts. All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chartrank.llm import token_files

ODD_TEXTS = ["", " ", "a  b", "a \n b\n\n c", "\t x  y 　z", "it's  'll they'll", "\x1c a\x85 b", "日本 語 です", "é" * 300, "  lead", "trail  ",
             "x <|endoftext|> y<|endoftext|>", "a​ b   c", "1 234 5,6 !? ...", None]


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_any_range_of_ids_reads_back():
    rng = np.random.default_rng(1)
    ids = np.where(rng.random(5000) < 0.5, rng.integers(0, 256, 5000), rng.integers(0, 2**32, 5000)).astype("<u4")
    ids[4000:4600] = 7
    starts = np.array([0, 0, 100, 5000])
    file = token_files.TokenFile(pa.BufferReader(token_files.token_file([5, None, -2**60], starts, ids)))
    assert file.doc_ids() == [5, None, -2**60] and file.starts().tolist() == starts.tolist()
    assert file.document(0).tolist() == [] and (file.document(1) == ids[:100]).all() and (file.document(2) == ids[100:]).all()
    for start, end in [(0, 5000), (511, 513), (4999, 5000), (17, 17), *sorted(map(sorted, rng.integers(0, 5001, (200, 2)).tolist()))]:
        assert (file.ids(start, end) == ids[start:end]).all()
    assert all(file.ids(i, i + 1)[0] == ids[i] for i in range(0, 5000, 7))


def test_pieces_encode_like_whole_texts(tokenizer_file):
    rng = random.Random(2)
    marks = [" ", "  ", "\n", "\t", "a", "Bc", "'s", "é", "1", "!", " ", "　", "\x1d", "日"]
    texts = ODD_TEXTS + ["".join(rng.choices(marks, k=rng.randrange(40))) for _ in range(3000)]
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = token_files.PieceEncoder(file.read())
    whole = Tokenizer.from_file(tokenizer_file)
    for text in texts:
        assert np.frombuffer(encoder.encode(text), "<u4").tolist() == whole.encode(text or "", add_special_tokens=False).ids, repr(text)


@pytest.mark.parametrize("file_ids", [1 << 22, 50])
def test_documents_come_back_in_order(spark, scratch, monkeypatch, tokenizer_file, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    rows = [(i * 3, text, "clash") for i, text in enumerate(ODD_TEXTS * 4)] + [(None, "no id", "a"), (3, "again", "a"), (-5, "long word " * 30_000, "a")]
    random.Random(3).shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string, start string")
    found = token_files.read_tokens(token_files.write_tokens(docs, f"{scratch}/tokens", tokenizer_file, 2)).collect()
    whole = Tokenizer.from_file(tokenizer_file)
    ids = {(doc_id, tuple(whole.encode(text or "", add_special_tokens=False).ids) + (2,)) for doc_id, text, _ in rows}
    assert {(r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found} == ids and len(found) == len(rows)
    at = 0
    found.sort(key=lambda r: r.start)
    for r in found:
        assert r.start == at
        at += len(r.ids) // 4
    assert [r.doc_id for r in found][1:] == sorted(x[0] for x in rows if x[0] is not None) and found[0].doc_id is None
    assert token_files.read_tokens(token_files.write_tokens(docs.limit(0), f"{scratch}/none", tokenizer_file, 2)).count() == 0
