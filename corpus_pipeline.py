"""Five-stage pipeline that converts raw documents to token IDs for language model training.

Each stage takes the Spark session, the previous stage's output, and the directory containing the
other tables. All stages except the last preserve the input columns. Every stage accepts null or
duplicate IDs, passes extra columns through, processes text of any length without truncation, and
returns an empty result for empty input.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelfeed.llm.bpe import encode_and_decode
from reelfeed.llm.columns import pack, text_or_empty, unpack
from reelfeed.llm.decontamination import drop_contaminated
from reelfeed.llm.language import filter_by_language, train_language_model
from reelfeed.llm.line_dedup import drop_boilerplate
from reelfeed.llm.queries import load_codec, read_table
from reelfeed.llm.simhash import drop_near_duplicates
from reelfeed.scratch import as_table
from reelfeed.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents whose language is recognized by a model trained on the ``lang`` labels.

    Classification uses only the text, so rows with a null ``lang`` can pass and duplicate rows get
    the same result. Rows whose text is null or has no letters are dropped. If no document has a
    ``lang`` label to train on, all rows are dropped.
    """
    return filter_by_language(docs, train_language_model(docs))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that repeat too often within a ``source`` and recompute ``n_chars``.

    All documents are retained, even if they become empty. Text is unchanged if it or its source is
    null. Duplicate rows count as separate pages of their source.
    """
    pages = pack(docs, source=F.col("source"), text=F.col("text"))
    cleaned = drop_boilerplate(pages, "source")
    return unpack(cleaned, text=F.col("text"), n_chars=F.length("text").cast("bigint"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ID (nulls last) in each group of near duplicates.

    Exact duplicates are also removed. All null, empty and blank texts form a single group.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain a ``benchmark`` item. Rows with null or empty text are retained."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``token_ids`` and ``n_tokens``. Null or empty text yields no tokens.

    ``round_trips`` indicates whether decoding the token IDs reproduces the original bytes. It is
    false only for text that is not valid UTF-8.
    """
    return unpack(
        encode_and_decode(pack(docs, text=text_or_empty("text")), load_codec()),
        token_ids=F.col("token_ids"),
        n_tokens=F.size("token_ids").cast("bigint"),
        round_trips=F.col("decoded") == F.col("text").cast("binary"),
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_boilerplate),
    ("simhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to shared storage and reading it back."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = as_table(stage(spark, docs, sf_dir))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description="Turn raw documents into token ids.")
    parser.add_argument("data", help="folder of the tables documents and benchmark")
    parser.add_argument("output", help="new Parquet folder for the tokens")
    args = parser.parse_args(argv)
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
