"""Run a corpus query on a folder of tables, and publish what it returns as ``result``."""

import argparse
import inspect

from tillcast.llm import queries
from tillcast.session import build_session
from tillcast.sources.versions import publish


def main() -> None:
    """Run the query specified on the command line."""
    queries_by_name = {query.__name__: query for query in queries.QUERIES}
    parser = argparse.ArgumentParser(
        prog="python -m tillcast.llm",
        description=__doc__.replace("``", ""),
        epilog="\n".join(
            f"{name}: {inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument("query", choices=queries_by_name, metavar="query")
    parser.add_argument("--data", required=True)
    parser.add_argument("--output", required=True)
    args = parser.parse_args()
    spark = build_session(f"tillcast {args.query}")
    with publish(spark, args.output) as run:
        run.write("result", queries_by_name[args.query](spark, args.data))
    print(f"published {run.folder}")


if __name__ == "__main__":
    main()
