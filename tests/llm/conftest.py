import os

import pytest
from pyspark.sql import types as T


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from texts, with columns whose names clash with those of results."""
    schema = T.StructType([T.StructField(n, t) for n, t in (("doc_id", T.LongType()), ("text", T.StringType()), ("lang", T.StringType()), ("n_words", T.StringType()), ("keys", T.StringType()))])

    def build(texts, langs=None):
        langs = langs or [None] * len(texts)
        return spark.createDataFrame([(i, t, l, "x", None) for i, (t, l) in enumerate(zip(texts, langs))], schema)

    return build
