import random

import pytest

SCHEMA = "doc_id long, text string, lines string"


def made_text(seed: int, words: int) -> str:
    """Invented words, a few to a line."""
    pick = random.Random(seed)
    made = ["".join(pick.choices("abcdeéilnorst", k=pick.randint(2, 9))) for _ in range(words)]
    return "\n".join(" ".join(made[i : i + 8]) for i in range(0, words, 8))


@pytest.fixture(scope="session")
def corpus():
    """Invented texts with copies, a shared passage, repeated rows, and rows that lack something."""
    rows = [(i, made_text(i, 60 + 17 * i), "kept") for i in range(12)]
    passage = made_text(99, 80)
    rows += [(20, made_text(20, 40) + "\n" + passage, None), (21, passage + "\n" + made_text(21, 70), None)]
    rows += [(30, rows[3][1], "copy"), (31, rows[3][1].encode().upper().decode(), "copy"), (32, rows[5][1] + " more", "near copy")]
    rows += [(40, "", None), (41, None, None), (42, "  \n ", None), (43, "short", None), (43, "short", None), (None, "no id at all", None)]
    rows += [(50, made_text(50, 20_000), "very long")]
    return rows


@pytest.fixture(scope="session")
def docs(spark, corpus):
    return spark.createDataFrame(corpus, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
