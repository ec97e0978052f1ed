import pytest
from tokenizers import Tokenizer

from reelkin.llm.byte_pairs import BPETokenizer, resolve_tokenizer_path
from reelkin.llm.queries import TRAINING_TOKENIZER
from reelkin.storage.scratch import materialize
from tests.llm.samples import EDGE_CASE_ROWS, make_documents_df


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge-case documents in multiple files, with nulls, duplicates, a very long text and conflicting column names."""
    return materialize(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return materialize(make_documents_df(spark, []))


@pytest.fixture(scope="session")
def tokenizer():
    return BPETokenizer(resolve_tokenizer_path(TRAINING_TOKENIZER))


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a text to token IDs using the ``tokenizers`` library directly."""
    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path(TRAINING_TOKENIZER)
    )
    return lambda text: reference_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
