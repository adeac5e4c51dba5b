"""Small made-up documents that the training-data tests share, odd rows included."""

from __future__ import annotations

import pytest
from llm_texts import prose

@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    shared, base = prose(1, 40), prose(2, 120)
    return {
        1: base,
        2: base,
        3: base.replace("river", "lake", 1),
        4: f"{prose(3, 30)} {shared} {prose(4, 30)}",
        5: f"{prose(5, 25)}\n{shared}\t{prose(6, 8)}",
        6: "again " * 60,
        7: "",
        8: None,
        9: "one two",
        10: f"{shared} {shared}",
        11: prose(7, 20_000),
        12: " \n\t ",
    }


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts with the other columns of documents, some of whose names clash with the operators' own."""
    rows = [(i, t, "en", f"src{i % 3}" if i % 5 else None, len(t or ""), "x", 0) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, spans string, size int").repartition(3)


@pytest.fixture(scope="session")
def no_documents(documents):
    return documents.where("false")
