"""Run a corpus query against a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
import inspect

from macropanel.llm import queries
from macropanel.session import build_session


def main() -> None:
    queries_by_name = {
        name: function
        for name, function in inspect.getmembers(queries, inspect.isfunction)
        if function.__module__ == queries.__name__
    }
    parser = argparse.ArgumentParser(prog="macropanel.llm", description=__doc__)
    parser.add_argument("name", choices=sorted(queries_by_name))
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    spark = build_session(f"macropanel {args.name}")
    queries_by_name[args.name](spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
