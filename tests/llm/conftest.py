from functools import partial

import pytest

from tests.llm.corpus import stored


@pytest.fixture(scope="session")
def table(spark, tmp_path_factory):
    """Return a factory that builds Parquet-backed DataFrames from rows, using the document schema by default."""
    return partial(stored, spark, tmp_path_factory.mktemp("tables"))
