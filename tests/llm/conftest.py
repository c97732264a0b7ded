import os

import pytest
from tokenizers import Tokenizer

from tests.llm.corpus import EDGE_CASE_DOCS, create_df, with_conflicting_columns
from wardbeat.llm.tokenizer import tokenizer_file


@pytest.fixture(scope="session")
def corpus_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def byte_bpe():
    return tokenizer_file("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def library_ids(byte_bpe):
    """Reference encoder that tokenizes a full text directly with the `tokenizers` library."""
    tokenizer = Tokenizer.from_file(byte_bpe)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def odd_docs(spark):
    return with_conflicting_columns(create_df(spark, EDGE_CASE_DOCS))


@pytest.fixture
def no_docs(spark):
    return create_df(spark, [], "doc_id bigint, text string, lang string")
