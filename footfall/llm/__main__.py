"""``python -m footfall.llm QUERY CORPUS TARGET``: apply one operator to a whole corpus and write the result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from footfall.llm.queries import QUERIES
from footfall.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m footfall.llm", description="Apply one operator to a corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        query_parser = subparsers.add_parser(
            query.__name__, help=query.__doc__.replace("%", "%%")
        )
        query_parser.add_argument(
            "corpus", help="a folder with one NAME.parquet per table"
        )
        query_parser.add_argument("target", help="a new folder for the result")
        query_parser.set_defaults(query=query)
    arguments = parser.parse_args(argv)
    arguments.query(build_session("footfall-corpus"), arguments.corpus).write.parquet(
        arguments.target
    )


if __name__ == "__main__":
    main()
