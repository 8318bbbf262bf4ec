"""Ids equal those of the tokenizers library for the whole text, and decode to the text."""

from __future__ import annotations

import os

import pytest

from rollcall.llm import bpe

# Made-up texts: white space runs, special tokens, control bytes, repeated passages.
PASSAGE = "The quick  brown fox's tail\n\n jumps over 1234 lazy dogs!! "
TEXTS = [
    None, "", " ", "\n \t  ", "a", PASSAGE * 40, "intro " + PASSAGE * 40, "été à l'école   　 x " * 30,
    "<|endoftext|> a <|endoftext|>  b", "!\x1c \x1d! tab\x0b end", "日本語の文章 です。" * 50, "word" * 5000, "👩‍👩‍👧 family", " lead  and trail   ",
    "ending so  white   space   everywhere  " * 20,
    *(f"{head}{space * 1500}{tail}" for head in ("", "a") for space in (" ", "\n", " \n\t", "\u3000 ") for tail in ("", "b", "\n!", "<|endoftext|>")),
]


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_ids_and_text_match_the_library(documents):
    from tokenizers import Tokenizer

    source = bpe.tokenizer_text()
    whole = Tokenizer.from_str(source)
    rows = bpe.decode_ids(bpe.encode_texts(documents(TEXTS), source), source).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = whole.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.ids == ids, TEXTS[row.doc_id]
        assert row.text == whole.decode(ids, skip_special_tokens=False)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
def test_empty_table_and_clashing_column(documents):
    source = bpe.tokenizer_text()
    assert bpe.encode_texts(documents(["x"]).where("doc_id < 0"), source).collect() == []
    clash = documents(["x y"]).selectExpr("doc_id", "text", "'old' AS ids")
    assert isinstance(bpe.encode_texts(clash, source).first().ids, list)


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="no tokenizer files")
@pytest.mark.parametrize("unit", [" ", "\n", " \n", "a", "!", "1"])
def test_very_long_runs(unit):
    import numpy as np
    from tokenizers import Tokenizer

    source = bpe.tokenizer_text()
    text = "x" + unit * (2_000_000 // len(unit)) + "y z"
    data = np.frombuffer(text.encode(), np.uint8)
    ids, _ = bpe.ChunkEncoder(source).encode(data, np.array([0, len(data)]))
    assert ids.tolist() == Tokenizer.from_str(source).encode(text, add_special_tokens=False).ids
