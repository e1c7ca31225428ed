"""Token files: every question against plain NumPy, and texts against the tokenizer itself."""

import os

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rastergrid.llm.tokens import BLOCK, Encoder, TokenFile, read_token_files, token_files, wavelet_file, write_token_files


@pytest.mark.parametrize("size, ids", [(2 * BLOCK + 77, 50_000), (BLOCK, 3), (900, 1), (1, 7)])
def test_wavelet_file_answers_like_an_array(tmp_path, size, ids):
    rng = np.random.default_rng(size)
    tokens = (rng.integers(0, ids, size) * rng.integers(0, 2, size)).astype(np.uint32)  # half of them 0
    name = str(tmp_path / "a.tokens")
    with open(name, "wb") as f:
        f.write(wavelet_file(tokens, pa.array([5, None]), np.array([size // 2, size])))
    shard = TokenFile(name)
    assert shard.documents.to_pydict() == {"id": [5, None], "end": [size // 2, size]}
    np.testing.assert_array_equal(shard.tokens(), tokens)
    for place in {0, size // 2, size - 1, *rng.integers(0, size, 20).tolist()}:
        assert shard[place] == tokens[place]
        assert shard.count(int(tokens[place]), place) == (tokens[:place] == tokens[place]).sum()
    for token in {0, ids, 1 << 20, *tokens[:5].tolist()}:
        np.testing.assert_array_equal(shard.find(token), np.flatnonzero(tokens == token))
        assert shard.count(token) == (tokens == token).sum()
    with pytest.raises(IndexError):
        shard[size]


@pytest.mark.parametrize("words_apart", [True, False])
def test_texts_come_back_in_order_of_id(spark, tmp_path, words_apart):
    texts = [(7, "one two # three"), (3, ""), (None, "no id"), (3, None), (9, "word " * 30_000), (1, "x"), (1, "x"), (4, "Ünïcode ✓ \n\t end")]
    texts += [(i, f"more of {i}") for i in range(10, 5000)]
    docs = spark.createDataFrame([(i, t, "a", 0) for i, t in texts], "doc_id long, text string, tokens string, start int")
    files = write_token_files(docs, str(tmp_path / "files"), end_id=2, shard_tokens=50, words_apart=words_apart)
    assert files.count() > 1
    got = sorted(read_token_files(files).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in got] == [None, 1, 1, 3, 3, 4, 7, *range(9, 5000)]
    assert [r.start for r in got] == np.cumsum([0] + [len(r.tokens) // 4 for r in got])[:-1].tolist()
    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sorted(((i or 0, [*model.encode(t or "", add_special_tokens=False).ids, 2]) for i, t in texts), key=str)
    assert sorted(((r.doc_id or 0, np.frombuffer(r.tokens, "<u4").tolist()) for r in got), key=str) == want


def test_no_documents_give_no_tokens(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    got = token_files(docs, end_id=2).agg(F.count("*")).first()
    assert got[0] == 0


def test_words_are_encoded_as_in_their_text():
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read()
    encoder, model = Encoder(definition, words_apart=True), Tokenizer.from_str(definition)
    texts = ["It's CAN'T. won't!? 'sam's', x.y...z ***. e\u0301. a\u00a0b\u2028c <|endoftext|>. 3.14, 10:30; \u03a3\u0391\u03a3.", "", " \n ", "again: It's."]
    ids, ends = encoder(pa.array(["left out", *texts]).slice(1))
    assert [x.tolist() for x in np.split(ids, ends[:-1])] == [model.encode(t, add_special_tokens=False).ids for t in texts]


def test_new_words_are_encoded_in_few_texts(monkeypatch):
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read()
    encoder, model, sizes = Encoder(definition, words_apart=True), Tokenizer.from_str(definition), []
    encode = encoder._ids
    monkeypatch.setattr(encoder, "_ids", lambda texts: sizes.append(len(texts)) or encode(texts))
    for text in (" ".join(f"w{i}x, {i}" for i in range(3000)), "a\0b \0 \0c. new"):  # the second holds the mark between words
        assert encoder(pa.array([text]))[0].tolist() == model.encode(text, add_special_tokens=False).ids
    assert sum(sizes) < 100


def test_a_tokenizer_with_spaces_in_its_words_is_refused():
    definition = open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")).read()
    with pytest.raises(ValueError, match="words_apart"):
        Encoder(definition, words_apart=True).check("two words")
    Encoder(definition, words_apart=False).check("two words")
