"""Apply a corpus operator to a folder: python -m parcelscope.llm NAME CORPUS_DIR OUTPUT_DIR."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from parcelscope.llm import queries
from parcelscope.session import build_session
from parcelscope.sources.results import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, save the result under the query name, and print the first rows."""
    parser = argparse.ArgumentParser(prog="parcelscope.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="name", metavar="NAME", required=True)
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("%", "%%")
            )
            subparser.add_argument(
                "corpus_dir", help="the folder that holds the corpus tables"
            )
            subparser.add_argument(
                "output_dir", help="the folder to save the result in"
            )
    args = parser.parse_args(argv)

    spark = build_session()
    query = getattr(queries, args.name)
    output = OutputFolder(spark, args.output_dir, args.corpus_dir)
    writes_files = "output_dir" in inspect.signature(query).parameters
    options = {"output_dir": output / f"{args.name}_files"} if writes_files else {}
    output.save(args.name, query(spark, args.corpus_dir, **options)).show(truncate=40)


if __name__ == "__main__":
    main()
