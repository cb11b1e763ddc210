"""Command-line entry point: `python -m claimgate.llm <command> --help`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from claimgate.llm import queries
from claimgate.scratch import scratch_scope
from claimgate.session import build_session

_CORPUS_ARGS = {
    "corpus": "folder that holds documents.parquet, and labels.parquet for the classifier"
}
_ARCHIVE_ARGS = {
    "archive": "folder of WARC files",
    "replica": "folder that should hold the same bytes",
}

COMMANDS = {
    "score": (queries.quality_scores, _CORPUS_ARGS),
    "rules": (queries.quality_verdicts, _CORPUS_ARGS),
    "near-duplicates": (queries.near_duplicate_classes, _CORPUS_ARGS),
    "cut-repeats": (queries.texts_without_repeats, _CORPUS_ARGS),
    "fingerprint": (queries.document_fingerprints, _CORPUS_ARGS),
    "mix": (queries.source_mix, _CORPUS_ARGS),
    "count-tokens": (queries.token_length_profile, _CORPUS_ARGS),
    "audit": (queries.replica_audit, _ARCHIVE_ARGS),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m claimgate.llm")
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, (query, inputs) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        for arg_name, help_text in (
            inputs | {"output": "new Parquet folder for the result"}
        ).items():
            subparser.add_argument(arg_name, help=help_text)
    args = vars(parser.parse_args(argv))
    query, inputs = COMMANDS[args["command"]]
    with scratch_scope():
        query(
            spark or build_session(), *(args[arg_name] for arg_name in inputs)
        ).write.parquet(args["output"])


if __name__ == "__main__":
    main()
