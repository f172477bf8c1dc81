"""Run one corpus query over a corpus folder, and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from milkshed.llm import queries
from milkshed.session import get_session
from milkshed.sources.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m milkshed.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            subparser = subparsers.add_parser(
                name, help=query.__doc__.replace("``", "")
            )
            subparser.add_argument("data_dir", help="a folder of <table>.parquet")
            subparser.add_argument("output", help="a new folder for the result")
            subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.query(get_session(args.query.__name__), args.data_dir).write.parquet(
            args.output
        )


if __name__ == "__main__":
    main()
