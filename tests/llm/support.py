"""Small test corpora and shared helpers. All texts are synthetic."""

import random
from importlib.resources import files

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.sources.listings import create_listing_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"

SYLLABLES = {
    "aa": "ka ti mo ru ne sa ki to ma ku".split(),
    "bb": "schw ber ung lich ver ach heit zu ge".split(),
    "cc": "eau que oi é ment elle ç aux ier".split(),
}

# Names that collide with the operators' internal columns, plus some that require quoting.
CLASHING_NAMES = (
    *"row result key slot digest site lines found leads place member group identity".split(),
    *("_block", "_serial", "_0", "a.b", "back`tick"),
)


def generate_text(seed: object, num_words: int, language: str = "aa") -> str:
    rng = random.Random(f"{seed} {language}")
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


LONG_TEXT = generate_text("long", 120_000)

# Edge cases: null IDs and texts, blank and very long texts, a duplicate row, one ID with two texts.
ODD_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, LONG_TEXT),
    (5, generate_text(5, 40)),
    (5, generate_text(5, 40)),
    (6, generate_text(6, 40)),
    (6, generate_text(7, 40)),
    (None, generate_text(6, 40)),
    (None, generate_text(8, 40)),
    (None, None),
    (-7, "é 漢字 🙂\x00"),
]


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_listing_df(spark, rows, DOCUMENT_SCHEMA)


def numbered(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return documents(spark, list(enumerate(texts)))


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CLASHING_NAMES))


def assert_clashing_columns_preserved(result_df: DataFrame) -> None:
    first_row = result_df.first()
    assert [first_row[name] for name in CLASHING_NAMES] == list(CLASHING_NAMES)


def run_reference_query(name: str, **tables: DataFrame) -> pa.Table:
    """Run the named reference SQL query against the given tables in DuckDB."""
    query = (files("reelfeed.llm") / "sql" / f"{name}.sql").read_text("utf-8")
    with duckdb.connect() as connection:
        for table_name, df in tables.items():
            connection.register(table_name, df.toArrow())
        return pa.table(connection.sql(query))


def held_out_accuracy(
    scores_df: DataFrame, labels_df: DataFrame, label_col: str
) -> list[float]:
    """Return per-class accuracy on the held-out rows, for label 0 and then label 1."""
    is_correct = (F.col("predicted") == F.col(label_col)).cast("int")
    accuracy_df = (
        scores_df.filter("held_out")
        .join(labels_df, "doc_id")
        .groupBy(label_col)
        .agg(F.avg(is_correct))
    )
    return [accuracy for _, accuracy in sorted(accuracy_df.collect())]
