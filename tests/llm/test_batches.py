"""What tasks leave behind in the workers that Spark keeps for the next ones."""

import os

import numpy as np
import pyarrow as pa
import pytest

from lotbook.llm import batches, languages, packing, simhash


class Documents:
    """Stands in for a table and hands out the function that its tasks would run."""

    def select(self, *columns):
        return self

    def mapInArrow(self, work, schema):
        return work


def identified(docs):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    size = languages.Pieces(vocabulary).size
    return languages.identify(docs, vocabulary, ["en", "fr"], np.full((2, size), 1 / size))


def tokenised(docs):
    return packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


@pytest.mark.parametrize("operator", [simhash.fingerprints, identified, tokenised])
def test_memory_of_the_last_batch_is_returned_too(spark, monkeypatch, operator):
    def made():
        for first in (0, 100):
            yield pa.RecordBatch.from_pydict({"doc_id": range(first, first + 100), "text": ["some words " * 1000] * 100})

    work = operator(Documents())
    before, in_use = pa.total_allocated_bytes(), []
    monkeypatch.setattr(batches, "release_memory", lambda: in_use.append(pa.total_allocated_bytes() - before))
    rows = 0
    for batch in work(made()):
        rows += len(batch)
        del batch
    assert rows >= 200 and max(in_use) > 1_000_000 > in_use[-1]
