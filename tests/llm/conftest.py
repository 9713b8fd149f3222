import pytest
from pyspark.sql.types import LongType, StringType, StructType

# Made-up texts for the tests: copies, near copies, a shared passage, odd and empty rows.
SENTENCE = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree"
LONG = " ".join(f"word{k}" for k in range(400))


@pytest.fixture(scope="session")
def texts():
    return {
        1: LONG, 2: LONG, 3: LONG.replace("word200", "changed"), 4: f"Before that,\n{SENTENCE} and more.",
        5: f"Quite another start: {SENTENCE}", 6: None, 7: "", 8: " \n\t ", 9: "One", 10: "one",
        11: "çа va \U0001f600 bien?  Ü\x1fz", 12: "word " * 300, 13: "Mail jo@site.org. or +1 (202) 555-0100",
    }


@pytest.fixture(scope="session")
def docs(spark, texts):
    """The texts with columns whose names operators also use, and one row twice."""
    kind = StructType().add("doc_id", LongType()).add("text", StringType()).add("source", StringType()) \
        .add("lang", StringType()).add("id", StringType()).add("shard", LongType()).add("n_words", StringType())
    rows = [(k, t, None if k % 5 == 0 else f"s{k % 2}", "en", "x", 5, "y") for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[3]], kind).repartition(3)


@pytest.fixture(scope="session")
def tokenizers_dir():
    import os

    return os.environ["TOKENIZER_DIR"]
