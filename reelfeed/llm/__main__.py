"""Run a corpus operator with its default settings on a directory of Parquet tables."""

from argparse import ArgumentParser
from collections.abc import Sequence

from reelfeed.llm import queries
from reelfeed.session import build_session

QUERIES = (
    queries.document_shards,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.texts_without_boilerplate,
    queries.benchmark_contamination,
    queries.document_languages,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.token_round_trip,
    queries.web_archive_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(prog="python -m reelfeed.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument("--data", required=True, help="folder of the tables")
        subparser.add_argument(
            "--output", required=True, help="new Parquet folder for the result"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = build_session(f"reelfeed {args.query.__name__}")
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
