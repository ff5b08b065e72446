"""Fixtures that split small inputs into many blocks and shards to simulate a large corpus."""

import pytest

from tallyboard.llm.documents import BLOCK_BYTES_SETTING
from tests.helpers import settings


@pytest.fixture
def small_blocks(spark):
    with settings(spark, {BLOCK_BYTES_SETTING: "20000"}):
        yield
