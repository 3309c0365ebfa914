"""The command line of the corpus operators: read a Parquet table, and write the result to a new folder."""

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from edgeloom.llm.alignment import (
    score_against,
    score_alignments,
    store_pair_index,
    vocabulary_map,
)
from edgeloom.llm.chat import format_conversations
from edgeloom.llm.decontamination import drop_contaminated, find_contamination
from edgeloom.llm.licenses import scan_licenses
from edgeloom.llm.lines import drop_repeated_lines, remove_repeated_lines
from edgeloom.llm.packing import assemble_sequences, pack_documents
from edgeloom.llm.pair_index import PairIndex
from edgeloom.llm.quality import drop_low_quality, judge_quality
from edgeloom.llm.ranking import rank_documents
from edgeloom.llm.records import write_records
from edgeloom.llm.simhash import drop_near_duplicates, near_duplicate_groups
from edgeloom.llm.substrings import remove_repeated_passages
from edgeloom.llm.token_counts import BOUNDARY_RULES, count_tokens
from edgeloom.llm.token_links import TokenizerPair
from edgeloom.llm.tokenizer import TokenizerConfig
from edgeloom.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from edgeloom.runtime.snapshots import scoped
from edgeloom.session import build_session


@scoped
def main(arguments: Sequence[str] | None = None) -> None:
    """Run the selected operator. Omitted options fall back to the operator's defaults."""
    options = vars(_build_parser().parse_args(arguments))
    operator, input_path, output_path, master = (
        options.pop(name, None) for name in ("operator", "input", "output", "master")
    )
    spark = SparkSession.getActiveSession() or build_session(master)
    for table in options.keys() & {"benchmark", "labels", "items"}:
        options[table] = spark.read.parquet(options[table])
    for name, artifact_cls in (("corpus", PairIndex), ("model", ToxicityModel)):
        if name in options:
            options[name] = artifact_cls.load(spark, options[name])
    if "tokenizers" in options:
        options["tokenizers"] = TokenizerPair(*options["tokenizers"])
    if tokenizer_options := {
        name: options.pop(name) for name in ("path", "end_id") if name in options
    }:
        options["vocabulary"] = TokenizerConfig(**tokenizer_options)
    input_df = spark.read.parquet(input_path)
    if operator in (write_records, store_pair_index):
        operator(input_df, output_path, **options)
    elif operator is fit_toxicity:
        fit_toxicity(input_df, **options).save(spark, output_path)
    else:
        operator(input_df, **options).write.parquet(output_path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m edgeloom.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="operator")

    def add_command(
        name: str, summary: str, operator: Callable, report: Callable | None = None
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, argument_default=argparse.SUPPRESS
        )
        subparser.add_argument("input", help="Parquet file or folder")
        subparser.add_argument("output", help="new folder")
        subparser.add_argument(
            "--master",
            help="Spark master; by default, that of spark-submit or this machine",
        )
        if report:
            report_help = (
                "write every row with what was found, instead of the rows that stay"
            )
            subparser.add_argument(
                "--report",
                dest="operator",
                action="store_const",
                const=report,
                help=report_help,
            )
        subparser.set_defaults(operator=operator)
        return subparser

    add_command(
        "quality",
        "Drop the documents that a quality rule rejects.",
        drop_low_quality,
        judge_quality,
    )
    add_command(
        "licenses",
        "Add the licences that each document names or quotes.",
        scan_licenses,
    )

    lines = add_command(
        "lines",
        "Cut lines close to an earlier line.",
        drop_repeated_lines,
        remove_repeated_lines,
    )
    lines.add_argument(
        "--max-edits", type=int, help="how many edits apart two lines may be"
    )
    lines.add_argument(
        "--chars-per-edit",
        type=int,
        help="how many characters a line needs for each edit",
    )

    passages = add_command(
        "passages",
        "Cut passages that an earlier document has.",
        remove_repeated_passages,
    )
    passages.add_argument("--window", type=int, help="the fewest words of a passage")

    near_dedup = add_command(
        "near-dedup",
        "Keep one of each group of near copies.",
        drop_near_duplicates,
        near_duplicate_groups,
    )
    near_dedup.add_argument("--shingle-words", type=int, help="the words per shingle")
    near_dedup.add_argument(
        "--max-distance", type=int, help="in how many bits two fingerprints may differ"
    )

    decontaminate = add_command(
        "decontaminate",
        "Drop documents with benchmark questions.",
        drop_contaminated,
        find_contamination,
    )
    decontaminate.add_argument(
        "--benchmark", required=True, help="Parquet table with item_id and text"
    )
    decontaminate.add_argument("--window", type=int, help="the tokens per window")

    toxicity = add_command(
        "toxicity",
        "Score documents by their nearest labelled examples.",
        score_toxicity,
    )
    for fit_parser in (
        toxicity,
        add_command(
            "fit-toxicity", "Store a model of the labelled examples.", fit_toxicity
        ),
    ):
        fit_parser.add_argument(
            "--labels", required=True, help="Parquet table with doc_id and toxic"
        )
        fit_parser.add_argument("--neighbours", type=int, help="how many examples vote")
        fit_parser.add_argument(
            "--max-examples", type=int, help="the most labelled documents to learn from"
        )
    apply_toxicity = add_command(
        "apply-toxicity", "Score documents by a stored model.", _score_with_model
    )
    apply_toxicity.add_argument(
        "--model", required=True, help="folder that fit-toxicity wrote"
    )
    for score_parser in (toxicity, apply_toxicity):
        score_parser.add_argument(
            "--passage-words",
            type=int,
            help="score overlapping passages of so many words",
        )

    search = add_command(
        "search", "Rank all documents for each of a table of items.", rank_documents
    )
    search.add_argument(
        "--items", required=True, help="Parquet table with item_id and text"
    )
    search.add_argument("--count", type=int, help="how many documents to give per item")

    align = add_command(
        "align", "Line up two tokenizations of each document.", score_alignments
    )
    map_vocabulary = add_command(
        "map-vocabulary", "Count the links between two tokenizers' ids.", vocabulary_map
    )
    index_links = add_command(
        "index-links",
        "Store which documents link which ids of two tokenizers.",
        store_pair_index,
    )
    align_against = add_command(
        "align-against",
        "Judge each document's links by those of a stored corpus.",
        score_against,
    )
    align_against.add_argument(
        "--corpus", required=True, help="folder that index-links wrote"
    )
    for align_parser in (align, map_vocabulary, index_links, align_against):
        align_parser.add_argument(
            "--tokenizers",
            nargs=2,
            help="a byte-level tokenizer file and a SentencePiece model",
        )

    chat = add_command(
        "chat", "Format conversations with a loss mask.", format_conversations
    )
    chat.add_argument(
        "--trained-roles", nargs="+", help="the roles whose texts lie under the mask"
    )

    token_counts = add_command(
        "count-tokens", "Count the tokens of each line or sentence.", count_tokens
    )
    token_counts.add_argument(
        "--sections", choices=("lines", "sentences"), help="what to count the tokens of"
    )
    token_counts.add_argument(
        "--rule", choices=BOUNDARY_RULES, help="where a token across a boundary counts"
    )
    pack = add_command(
        "pack", "Pack documents into training sequences.", _build_sequences
    )
    pack.add_argument("--capacity", type=int, help="the most ids in a sequence")
    for encode_parser in (
        token_counts,
        pack,
        add_command(
            "records", "Write token ids as indexed binary records.", write_records
        ),
    ):
        encode_parser.add_argument(
            "--tokenizer",
            dest="path",
            help="tokenizer file; by default, one in TOKENIZER_DIR",
        )
        encode_parser.add_argument(
            "--end-id", type=int, help="the id that closes each document"
        )
    return parser


def _build_sequences(documents: DataFrame, **options) -> DataFrame:
    return assemble_sequences(pack_documents(documents, **options))


def _score_with_model(
    documents: DataFrame, model: ToxicityModel, passage_words: int | None = None
) -> DataFrame:
    return model.score(documents, passage_words)
