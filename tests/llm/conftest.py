import os

import pytest

ODD_TEXTS = [None, "", " \t\n", "a", "same text here", "same  text\nhere", "Ünïcode — 日本語 🙂", "don't 'll  stop", "word " * 3000, "x" * 5000]


@pytest.fixture()
def odd_docs(spark):
    """Made-up documents: null ids and texts, repeated rows, long words, and columns whose names operators use too."""
    rows = [(k if k != 3 else None, text, None if k % 4 == 0 else "host", k, "kept") for k, text in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows + rows[4:6], "doc_id long, text string, source string, n_tokens long, row string")


@pytest.fixture()
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
