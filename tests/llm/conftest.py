import os
import tempfile

import pytest

from lotprice.session import build_session


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    yield build_session(master="local[4]", shuffle_partitions=4, checkpoint_dir=os.path.join(scratch, "checkpoints"))


@pytest.fixture()
def documents(spark):
    """Documents with an extra column whose name operators also use inside."""
    def make(texts, first_id=0):
        rows = [(first_id + i, text, "en", "web", len(text or ""), "kept") for i, text in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, set string")
    return make
