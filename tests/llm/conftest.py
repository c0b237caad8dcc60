import pytest

ODD_TEXTS = [None, "", " ", "\n\n", "word", "a b", "É é ß ñ", "\t\x0b\x0c\r mixed  \n blanks ",
             "😀 smile 😀 smile 😀 smile", "same line\nsame line\nsame line", "x" * 5000,
             "one two three " * 400]


@pytest.fixture()
def odd_documents(spark):
    """Rows made up for tests: null and repeated ids, nulls in other columns,
    repeated rows, and columns whose names operators might use themselves."""
    rows = [(i, t, None if i % 3 else "en", None, 7, "kept") for i, t in enumerate(ODD_TEXTS)]
    rows += [rows[7], rows[7], (None, "no id at all", "en", "s", 7, "kept"),
             (3, "another text under a used id", "en", "s", 7, "kept")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, score int, words string")


@pytest.fixture()
def tables(spark, tmp_path):
    """Write DataFrames as the tables of a new folder and return its path."""
    def write(**frames):
        for name, frame in frames.items():
            frame.write.parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)
    return write
