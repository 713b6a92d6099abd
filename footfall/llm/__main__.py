"""Run one corpus query over a directory of tables and write the result as Parquet."""

import argparse
from collections.abc import Sequence

from footfall.llm import queries
from footfall.runtime.session import build_session
from footfall.sources.files import OutputFolder


def main(argv: Sequence[str] | None = None) -> None:
    defined_names = (
        name
        for name, value in vars(queries).items()
        if getattr(value, "__module__", None) == queries.__name__
    )
    parser = argparse.ArgumentParser(prog="footfall.llm", description=__doc__)
    parser.add_argument(
        "query", choices=[name for name in defined_names if not name.startswith("_")]
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and the other tables"
    )
    parser.add_argument("output", help="the folder to write to")
    args = parser.parse_args(argv)
    spark = build_session(f"footfall {args.query}")
    OutputFolder(args.output).parquet(
        args.query, getattr(queries, args.query)(spark, args.tables)
    ).show()


if __name__ == "__main__":
    main()
