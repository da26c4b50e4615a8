"""Small synthetic corpora for tests."""

import random
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swathmart.sources.tables import create_small_dataframe

# Names that collide with the operators' internal columns.
COLLIDING_COLUMNS = (
    "row",
    "key",
    "draw",
    "place",
    "salt",
    "digest",
    "tag",
    "spans",
    "count",
    "kind",
    "a.b",
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def mutate_text(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.random()}"
    return " ".join(words)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n "),
    (4, "one"),
    (5, "ONE"),
    (6, generate_text(1, 60)),
    (6, generate_text(1, 60)),
    (7, generate_text(1, 60)),
    (8, generate_text(2, 40)),
    (8, generate_text(3, 40) + " " + generate_text(1, 30)),
    (None, generate_text(1, 60)),
    (None, generate_text(4, 20)),
    (None, None),
    (
        -5,
        "\ufeffÉté  naïf\xa0\u2003 東\x1c \r\n\n 🙂\x00 it's <|endoftext|> 12 e\u0301 ΣΑΣ!!\v",
    ),
    (2**62, "  " + generate_text(2, 40).replace(" ", "\n\t") + "\r\n"),
    (9, "z" * 20_000),
    (10, generate_text(5, 40_000) + " " + generate_text(2, 40)),
    (11, "la " * 500),
    (12, "la " * 20),
]


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a (`doc_id`, `text`) DataFrame with a constant column for each of `COLLIDING_COLUMNS`."""
    docs = create_small_dataframe(spark, rows, "doc_id long, text string")
    return docs.withColumns({name: F.lit(name) for name in COLLIDING_COLUMNS})


def count_rows_by_value(df: DataFrame, *columns: str) -> Counter:
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def assert_columns_preserved(df: DataFrame) -> None:
    assert {tuple(row[name] for name in COLLIDING_COLUMNS) for row in df.collect()} == {
        COLLIDING_COLUMNS
    }
