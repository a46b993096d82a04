"""Run a predefined corpus query: ``python -m listpulse.llm NAME --corpus FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from listpulse.llm import queries
from listpulse.session import build_session
from listpulse.sinks.tables import publish
from listpulse.workspace import cleaning_up

QUERIES = (
    queries.main_texts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.repeated_passages,
    queries.dropout_segmentations,
    queries.packed_pieces,
    queries.nearest_vectors,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write the result of the named query to ``<output>/<name>``, overwriting any previous output."""
    parser = argparse.ArgumentParser(
        prog="listpulse.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        subparser.set_defaults(query=query)
        subparser.add_argument(
            "--corpus", required=True, help="folder with the corpus tables"
        )
        subparser.add_argument("--output", required=True, help="folder for the result")
    args = parser.parse_args(argv)
    with cleaning_up():
        publish(
            args.query(spark or build_session(args.master), args.corpus),
            f"{args.output}/{args.query.__name__}",
        )


if __name__ == "__main__":
    main()
