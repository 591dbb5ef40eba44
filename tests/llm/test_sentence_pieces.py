import hashlib
import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from lotbook.llm import sentence_pieces

# Made up to hit spaces, the library's own mark for them, unknown and combined characters, and the names of special tokens.
ODD = ["", None, " ", "   ", "a", "▁", " ▁ a", "\n", "a\nb", " \x00a ", "ÿ日本語\U0001F600é", "é", "<s>", "</s> <0x0A><unk>",
       "line    x\r\n\ty", "same text", "same text", "a" * 5000, "ab" * 5000, " " * 3000, "long text " * 30_000, "x1y22z333" * 500]
PARTS = ["a", "b", "e", "t", "h", " ", "  ", "\n", "0", "1", ".", "é", "́", "日", "本", "▁", "-", "=", "_", "\U0001F600", "The", "ing",
         "tion", "er", "//", "\\", "ß", "\x01", "я", "р", "ت"]


@pytest.fixture(scope="module")
def model():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def test_ids_and_decoded_texts_equal_the_library(spark, model):
    rng = random.Random(11)
    texts = ODD + ["".join(rng.choices(PARTS, k=rng.randint(1, 40))) for _ in range(3000)]
    docs = spark.createDataFrame([(i, t, "clash", "clash") for i, t in enumerate(texts)], "doc_id long, text string, ids string, n_tokens string")
    library = SentencePieceProcessor(model_file=model)
    found = sentence_pieces.encode(docs, model).collect()
    assert len(found) == len(texts)
    for row in found:
        expected = library.encode(texts[row.doc_id] or "", add_bos=True, add_eos=True)
        assert np.frombuffer(row.ids, "<u4").tolist() == expected and row.n_tokens == len(expected)
        assert row.decoded == library.decode(expected)


def test_long_words_cost_no_more_for_failed_places(model):
    """Every place fails at most once, also where pieces have to be given up again and again."""
    encoder = sentence_pieces.encoder(model)
    word = "▁" + "aaaaaaab" * 20_000
    ids, lengths = encoder.encode_words([word, "", "▁a"])
    assert lengths[1] == 0 and ids[:lengths[0]].tolist() == encoder.library.encode(word[1:])


def test_whole_table(spark, sf001, model):
    library = SentencePieceProcessor(model_file=model)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    found = sentence_pieces.document_pieces(spark, sf001).collect()
    assert {r.doc_id for r in found} == set(texts)
    for row in found[::7]:
        ids = library.encode(texts[row.doc_id], add_bos=True, add_eos=True)
        assert row.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert row.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_empty_table(spark, model):
    assert sentence_pieces.encode(spark.createDataFrame([], "doc_id long, text string"), model).count() == 0
