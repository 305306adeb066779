from collections.abc import Iterator

import pytest

from lotwise.llm.queries import BYTE_TOKENIZER
from lotwise.llm.tokens.bpe import Tokenizer
from tests.builders import session_settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="package")
def tokenizer(spark) -> Tokenizer:
    return Tokenizer.load(spark, BYTE_TOKENIZER)
