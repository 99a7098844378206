"""Command-line entry point for the built-in queries: `python -m orderloom.llm QUERY LAKE OUTPUT`."""

import argparse
from collections.abc import Sequence

from orderloom.llm import queries
from orderloom.session import build_session

_QUERIES = (
    queries.quality_grades,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.maximal_chats,
    queries.source_mix,
    queries.balanced_shards,
    queries.padded_batches,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="orderloom.llm", description="Training data for language models, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in _QUERIES:
        subparser = subparsers.add_parser(
            query.__name__.replace("_", "-"), help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("lake", help="the folder of input tables")
        subparser.add_argument(
            "output", help="a new folder to write the result to, as Parquet"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(), args.lake).write.parquet(args.output)


if __name__ == "__main__":
    main()
