"""Run a corpus query over a folder of tables and write the result as Parquet."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from crosswake.llm import queries
from crosswake.session import build_session

COMMANDS = (
    queries.benchmark_leaks,
    queries.near_duplicate_documents,
    queries.cross_site_boilerplate,
    queries.near_duplicate_embeddings,
    queries.packed_pieces,
    queries.quality_scores,
    queries.document_languages,
    queries.secret_findings,
    queries.repeated_passages,
    queries.toxicity_scores,
)


def main(
    argv: Sequence[str] | None = None,
    session: Callable[[], SparkSession] = build_session,
) -> None:
    parser = argparse.ArgumentParser(prog="crosswake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in COMMANDS:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.add_argument("--inputs", required=True, metavar="FOLDER")
        subparser.add_argument(
            "--save-to", required=True, metavar="FOLDER", help="must not exist"
        )
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(session(), args.inputs).write.parquet(args.save_to)


if __name__ == "__main__":
    main()
