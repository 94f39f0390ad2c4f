import random

import pytest
from made_up import prose


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows with nulls, empty and long texts, exact copies, shared passages and a repeated row."""
    rng = random.Random(5)
    passage, base = prose(rng, 60), prose(rng, 200)
    rows = [(i, prose(rng, rng.randint(1, 120))) for i in range(20)]
    rows += [(100 + i, prose(rng, 30) + passage + prose(rng, 30)) for i in range(5)]
    rows += [(200 + i, base) for i in range(4)]
    rows += [(300, base.replace(base.split()[50], "changed", 1)), (301, None), (302, ""), (303, " \n\t "), (304, "one")]
    rows += [(305, "aaaa" * 300), (306, "a b " * 400), (307, prose(rng, 20_000)), (308, passage * 3)]
    return [(i, text) for i, text in rows]


@pytest.fixture(scope="session")
def documents(spark, odd_documents):
    frame = spark.createDataFrame([(i, text, "extra") for i, text in odd_documents], "doc_id long, text string, row_key string")
    return frame.repartition(3)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)


@pytest.fixture(scope="session")
def repeated_rows(spark, odd_documents):
    """A repeated row, a repeated id with another text, and rows without an id."""
    text = odd_documents[3][1] * 5
    rows = [(1, text), (1, text), (1, "other words"), (None, text), (None, None), (2, text)]
    return spark.createDataFrame(rows, "doc_id long, text string")
