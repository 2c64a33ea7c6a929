import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture()
def documents(spark):
    """A function that makes a document table, with a column of a common name."""

    def make(texts, sources=None):
        rows = [
            (i, t, "en", (sources or {}).get(i, f"host{i % 3}"), "extra") for i, t in enumerate(texts)
        ]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, words string"
        )

    return make
