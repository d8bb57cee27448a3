"""`python -m forecourt.llm JOB INPUTS OUTPUT` runs one operator and writes its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from forecourt.llm import queries
from forecourt.llm.chat import format_windows
from forecourt.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from forecourt.llm.tokenizer import TokenizerFile
from forecourt.session import build_session


def chat_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Format conversations into context windows with loss masks."""
    return format_windows(queries.read_table(spark, folder, "conversations"))


def training_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize documents and pack them into padded sequences of token ids."""
    documents = queries.read_table(spark, folder, "documents")
    return assemble_sequences(
        pack_pieces(split_into_pieces(documents, TokenizerFile.load(spark)))
    )


JOBS = (
    queries.near_duplicates,
    queries.token_counts,
    queries.similar_vectors,
    queries.packed_sequences,
    training_sequences,
    queries.quality_grades,
    queries.balanced_shards,
    chat_windows,
    queries.toxicity_scores,
    queries.rule_verdicts,
    queries.source_mix,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(prog="forecourt.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument("inputs", help="folder of tables named NAME.parquet")
        subparser.add_argument("output", help="new folder for the result")
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit gives one"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    args.job(build_session(args.master), args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
