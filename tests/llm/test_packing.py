"""Packing: exact ids, gapless sequences, and few of them."""

import os
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from landshift.llm.packing import OpenSequences, load_tokenizer, pack_documents, pieces, token_ids
from landshift.llm.queries import rank_file

# Made-up texts with odd spacing, a control string, long runs and other scripts.
TEXTS = [None, "", " ", "one", "two  spaces and\n\nlines \n end ", "it's <|endoftext|> here", "tab\tand nbsp  ",
         "naïve über 東京 🙂 123,456.78", "word " * 5000, "x" * 3000, "one", "one"]


def test_pieces_rebuild_the_exact_ids(spark):
    rows = [(i if i else None, t, "extra") for i, t in enumerate(TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `offset` string")
    found = pack_documents(docs, rank_file(), sequence_tokens=64).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in found:
        by_doc[r.doc_id or 0].append(r)
        by_sequence[r.sequence_id].append(r)
    assert len(by_doc) == len(TEXTS)
    for doc_id, parts in by_doc.items():
        parts.sort(key=lambda r: r.piece)
        ids = np.frombuffer(b"".join(r.tokens for r in parts), "<u4").tolist()
        assert ids == tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids + [0]
        assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
        assert len(parts) == 1 or all(r.length == 64 for r in parts[1:])
    for parts in by_sequence.values():
        parts.sort(key=lambda r: r.offset)
        assert [r.offset for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
        assert sum(r.length for r in parts) <= 64


@pytest.mark.parametrize("text", ["\n" * 1_000_000, "a  b" + " " * 300_001 + "c\n", "x" + "\r\n" * 60_000 + "<|endoftext|>" + "\t" * 70_000 + "é",
                                  "\u3000" * 50_000 + " \x1c" * 10])
def test_long_white_space_keeps_its_ids(text):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_ids(load_tokenizer(rank_file()), text).tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_best_fit_is_close_to_full():
    rng = np.random.default_rng(1)
    lengths = rng.integers(1, 400, 20_000).tolist()
    sequences, made = OpenSequences(1000, 64), []
    for n in lengths:
        made += sequences.add(n, n)
        assert sequences.count <= 64
    made += sequences.close()
    assert sorted(x for s in made for x in s) == sorted(lengths)
    assert len(made) <= 1.01 * sum(lengths) / 1000 + 1


@pytest.mark.parametrize("total,expected", [(5, [(0, 0, 5)]), (8, [(0, 0, 8)]), (16, [(0, 0, 8), (1, 8, 8)]),
                                            (19, [(0, 0, 3), (1, 3, 8), (2, 11, 8)])])
def test_only_long_documents_are_cut(total, expected):
    assert list(pieces(bytes(4 * total), 8)) == expected


def test_empty_table(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string"), rank_file()).count() == 0


def test_corpus_fill(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    total, used = pack_documents(docs, rank_file()).agg(F.sum("length"), F.countDistinct("sequence_id")).first()
    assert used <= 1.03 * total / 2048 + 1
