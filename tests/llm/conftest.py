import pytest

# Invented texts for the tests: repeats, near copies, odd characters, empty and missing values.
PROSE = " ".join(f"word{k % 97} and stone{k % 31} near river{k}" for k in range(120))
TEXTS = [
    PROSE, PROSE, PROSE.replace("river7 ", "RIVER7x "), "", None, " \n\t ", "one", "Two words",
    "a\nb\nc\nd", "x\na\nb\nc\ny", "été \U0001F600 naïve\r\n  spaced   out  ", "same line\n" * 40,
    "z" * 30_000, "tail\n", "\n\n\n", "The MIT License; see mit-license.",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Ids with a repeated row, a missing id, and extra columns whose names clash."""
    rows = [(k, t, -1.0, "s") for k, t in enumerate(TEXTS)] + [(6, "one", -1.0, "s"), (None, "one", 0.5, None)]
    return spark.createDataFrame(rows, "doc_id long, text string, score double, row string").repartition(3)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
