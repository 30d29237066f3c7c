import pytest
from tokenizers import Tokenizer

from classmill.llm.queries import standard_tokenizer
from classmill.runtime import materialize
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def tokenizer_path():
    return standard_tokenizer()


@pytest.fixture(scope="session")
def tokenizer(tokenizer_path):
    return Tokenizer.from_file(tokenizer_path)


@pytest.fixture(scope="session")
def plain_ids(tokenizer):
    """Return a function that computes reference token ids by encoding the full text without special tokens."""
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="session")
def odd_docs(spark):
    return materialize(with_clashing_columns(documents(spark, EDGE_CASE_ROWS)))


@pytest.fixture
def no_docs(spark):
    return documents(spark, [])


@pytest.fixture
def many_tasks(configure):
    """Disable partition coalescing and auto-broadcast joins so small test tables are shuffled like large ones."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.shuffle.partitions", "12")
