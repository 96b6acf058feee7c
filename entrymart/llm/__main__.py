"""``python -m entrymart.llm JOB FOLDER OUTPUT`` runs a corpus query and writes the result as Parquet."""

import argparse
from collections.abc import Sequence

from entrymart.llm import queries
from entrymart.session import create_session

JOBS = (
    queries.url_verdicts,
    queries.page_texts,
    queries.document_languages,
    queries.exact_duplicates,
    queries.near_duplicates,
    queries.surrogate_texts,
    queries.source_mix,
    queries.packed_pieces,
    queries.stored_tokens,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        "python -m entrymart.llm", description="Apply an operator to a text corpus."
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    parser.add_argument("job", choices=jobs, metavar="job", help="one of: %(choices)s")
    parser.add_argument(
        "folder", help="the folder that holds documents.parquet or pages.parquet"
    )
    parser.add_argument("output", help="a new folder for the result, as Parquet")
    args = parser.parse_args(argv)
    jobs[args.job](create_session(args.master), args.folder).write.parquet(args.output)


if __name__ == "__main__":
    main()
