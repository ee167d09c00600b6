"""Run a predefined corpus query on a folder of tables and write the result to Parquet."""

import argparse
from collections.abc import Sequence

from moundline.llm import queries
from moundline.session import get_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.quality_scores,
        queries.document_licenses,
        queries.surrogate_documents,
        queries.text_duplicates,
        queries.embedding_duplicates,
        queries.benchmark_contamination,
        queries.token_length_histogram,
        queries.source_mixture,
        queries.shard_manifest,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m moundline.llm",
        description=__doc__,
        epilog="\n".join(
            f"  {name:26}{query.__doc__}" for name, query in QUERIES.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=QUERIES, metavar="query", help="one of those listed below"
    )
    parser.add_argument("data_dir", help="the folder that holds the input tables")
    parser.add_argument("output", help="a new Parquet folder for the result")
    parser.add_argument("--master", help="Spark master; leave out under spark-submit")
    options = parser.parse_args(argv)
    result_df = QUERIES[options.query](get_session(options.master), options.data_dir)
    result_df.write.parquet(options.output)


if __name__ == "__main__":
    main()
