import os

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """A reader of the smallest documents table, as (doc_id, text, lang, source, n_chars)."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return spark.read.parquet(os.path.join(root, "sf0.001", "documents.parquet"))


#: Made-up rows with nulls, empty and repeated texts, repeated rows and a clashing extra column.
ODD_SCHEMA = "doc_id long, text string, source string, size long, shard string, n_words string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    prose = " ".join(f"word{i % 37}x{i}" for i in range(60))
    rows = [(1, prose, "a", 5, "x", None), (2, prose, "a", 5, "x", None), (2, prose, "a", 5, "x", None),
            (3, "", "b", None, None, None), (4, None, "b", 1, "y", "z"), (None, prose + " more", None, 1, "y", "z"),
            (None, None, None, None, None, None), (5, "one", "b", 0, "", ""), (6, "ÄÖ é " * 4000, "c", 0, "", ""),
            (7, "\x0b\t \n", "c", 0, "", ""), (8, "same line here\n" * 30, "c", 0, "", "")]
    return spark.createDataFrame(rows, ODD_SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], ODD_SCHEMA)
