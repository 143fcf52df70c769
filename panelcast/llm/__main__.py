"""Run a corpus query from the command line: `python -m panelcast.llm NAME --tables FOLDER --output FOLDER`."""

import argparse
from collections.abc import Sequence

from panelcast.llm.queries import QUERIES
from panelcast.session import start_job_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected query and write the result to a new Parquet table."""
    queries = {query.__name__: query for query in QUERIES}
    parser = argparse.ArgumentParser(
        prog="panelcast.llm", description="Prepare text corpora for model training."
    )
    parser.add_argument("name", choices=list(queries))
    parser.add_argument(
        "--tables",
        required=True,
        metavar="LOCATION",
        help="the folder of the input tables",
    )
    parser.add_argument(
        "--output",
        required=True,
        metavar="LOCATION",
        help="a folder that does not exist yet",
    )
    args = parser.parse_args(argv)
    queries[args.name](
        start_job_session(f"panelcast {args.name}"), args.tables
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()
