"""Command-line interface for the corpus jobs: ``python -m understory.llm JOB DATA_DIR OUTPUT``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from understory.llm import jobs
from understory.session import build_session
from understory.sources.folders import write_and_read_back

JOBS = (
    jobs.fingerprint_documents,
    jobs.search_embeddings,
    jobs.dedup_substrings,
    jobs.group_near_duplicates,
    jobs.score_quality,
    jobs.format_conversations,
    jobs.archive_pages,
    jobs.pack_documents,
    jobs.dedup_line_runs,
    jobs.encode_sentence_pieces,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv``, write its result and show the first rows."""
    parser = argparse.ArgumentParser(
        prog="understory.llm", description="Prepare a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument("data_dir", help="the folder of input tables")
        subparser.add_argument(
            "output", help="the folder for the job's files and its result"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    output_args = (
        [args.output] if "output" in inspect.signature(args.job).parameters else []
    )
    result_df = args.job(build_session(), args.data_dir, *output_args)
    write_and_read_back(result_df, f"{args.output}/result").show()


if __name__ == "__main__":
    main()
