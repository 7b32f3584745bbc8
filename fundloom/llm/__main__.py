"""Run a corpus query over a folder of tables and save the result as Parquet."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from fundloom.llm import queries
from fundloom.session import build_session


def corpus_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in `queries` that require only `spark` and `data_dir`, keyed by name."""

    def get_required_params(func: Callable) -> list[str]:
        parameters = inspect.signature(func).parameters.values()
        return [
            parameter.name
            for parameter in parameters
            if parameter.default is parameter.empty
        ]

    functions = inspect.getmembers(queries, inspect.isfunction)
    return {
        name: func
        for name, func in functions
        if get_required_params(func) == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run the query specified on the command line."""
    query_map = corpus_queries()
    epilog = "\n".join(f"{name}: {query.__doc__}" for name, query in query_map.items())
    parser = argparse.ArgumentParser(
        "python -m fundloom.llm",
        description=__doc__,
        epilog=epilog,
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument(
        "query", choices=query_map, metavar="query", help="one of those below"
    )
    parser.add_argument(
        "data_dir", help="the folder that holds the query's table as Parquet"
    )
    parser.add_argument("result", help="a new path for the result")
    args = parser.parse_args(argv)
    query_map[args.query](
        SparkSession.getActiveSession() or build_session(), args.data_dir
    ).write.parquet(args.result)


if __name__ == "__main__":
    main()
