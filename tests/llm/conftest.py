import random

import pytest

COLUMNS = "doc_id long, text string, label int, digest string, rank int, n_words int"


@pytest.fixture(scope="session")
def texts():
    """Texts made up for the tests: copies, shared passages, odd characters, nulls and blanks."""
    draw = random.Random(5)
    words = [f"{a}{b}" for a in "ka lo mi né ru Ta ß".split() for b in "na po ri su té".split()]
    passages = [" ".join(draw.choices(words, k=draw.randint(12, 40))) for _ in range(8)]
    made = [" ".join(draw.choices(passages, k=draw.randint(1, 4))) for _ in range(60)]
    made += [" ".join(draw.choices(words, k=draw.randint(1, 300))) for _ in range(40)]
    made += [made[3], made[3].replace(" ", "\n"), made[70] + " x", None, "", " \t\n", "a", "<|endoftext|>", "日本 \x85 é"]
    return [*made, "long " * 30_000]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, 1, "d", 2, 3) for i, t in enumerate(texts)], COLUMNS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(docs):
    return docs.filter("false")


@pytest.fixture(scope="session")
def odd_ids(spark):
    """Repeated rows and null ids."""
    rows = [(7, "same words here"), (7, "same words here"), (None, "same words here"), (None, None), (2, "other")]
    return spark.createDataFrame(rows, "doc_id long, text string")
