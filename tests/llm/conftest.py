"""Small documents with every odd kind of row, made up for the tests."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, source string, size string, _key int"


def made_texts(seed: int = 3) -> list[tuple[int, str]]:
    """Texts of random words, with copies, near copies, shared lines and shared passages."""
    rng = random.Random(seed)
    words = [f"w{i}" if i % 3 else f"Wörd{i}," for i in range(400)]

    def some(n: int) -> list[str]:
        return [rng.choice(words) for _ in range(n)]

    line, passage = " ".join(some(12)), some(30)
    out = []
    for i in range(60):
        own = some(rng.choice([0, 1, 3, 25, 80, 200]))
        if i % 5 == 0:
            own[len(own) // 2:len(own) // 2] = passage
        if i % 7 == 1 and out:
            own = out[-1].split()[:]
            if len(own) > 60:
                own[5] = "changed"
        text = " ".join(own)
        out.append(f"{text}\n  {line.upper()} \n" if i % 6 == 0 else text)
    return list(enumerate(out))


@pytest.fixture(scope="session")
def texts() -> list[tuple[int, str | None]]:
    return [*made_texts(), (60, None), (61, ""), (62, " \n\n\t"), (63, "12 - 3"), (64, "x" * 50_000), (65, "a b " * 20_000)]


@pytest.fixture(scope="session")
def docs(spark, texts):
    """``texts`` with columns whose names clash with results, in several partitions."""
    rows = [(i, t, None if i % 11 == 0 else f"s{i % 4}", "kept as it is", i) for i, t in texts]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Repeated rows, a repeated id with two texts, and NULL in any column."""
    long = " ".join(f"v{i}" for i in range(50))
    rows = [(1, long, "a", None, None), (1, long, "a", None, None), (1, "other text here", None, "", 0), (None, long, "b", "x", 1), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
