"""Small document tables with odd rows; all texts are made up for the tests."""

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, shard string, start string, ids string"


def prose(seed: int, words: int) -> str:
    rnd = random.Random(seed)
    return " ".join("".join(rnd.choice("abcdefghijklmnop") for _ in range(rnd.randint(2, 9))) for _ in range(words))


@pytest.fixture(scope="session")
def texts():
    """Copies, near copies, shared passages, null, empty, very long and non-Latin texts."""
    base, passage = prose(1, 120), prose(2, 60)
    changed = base.split()
    changed[50] = "other"
    rows = [base, base, base.replace(" ", "  "), " ".join(changed), None, "", " \n\t", "one two", "One  two", "a b c d e"]
    rows += [prose(10 + i, 30 + i) + "\n" + passage + " " + prose(40 + i, 25) for i in range(6)]
    rows += [prose(99, 30_000), "x" * 30_000, "é中😀 " * 90, "same words " * 60]
    return rows


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts, one row repeated, one without an id, and columns whose names operators use too."""
    rows = [(i, text, "en", "s", "t", "u") for i, text in enumerate(texts)]
    rows += [rows[0], (None, "no id but words " * 8, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]
