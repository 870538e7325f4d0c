"""Pipeline that converts raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir), where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory containing ``labels`` and ``benchmark``. All stages except the last preserve their input columns,
regardless of name. Every stage accepts empty input. See each operator's docstring for how it handles null,
empty and very long texts, and null or duplicate ids. A stage's output is backed by files in ``scratch``,
so a caller that supplies one should delete it only after the output has been written.

    spark-submit corpus_pipeline.py CORPUS OUTPUT

writes each stage's output under OUTPUT, followed by the assembled sequences. Restarting an interrupted run
skips the completed stages.
"""

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, when

from crawlgauge.llm.decontamination import drop_contaminated
from crawlgauge.llm.line_dedup import dedup_lines
from crawlgauge.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from crawlgauge.llm.queries import PACKING_TOKENIZER, fit_toxicity_model, read_table
from crawlgauge.llm.simhash import drop_near_duplicates
from crawlgauge.llm.stages import StagedRun
from crawlgauge.llm.tokenizer import get_tokenizer_path
from crawlgauge.llm.toxicity import drop_toxic
from crawlgauge.session import build_session
from crawlgauge.sources.scratch import Scratch


def remove_toxic(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop documents flagged by a toxicity model fitted on the labelled documents. Without labels, drop nothing."""
    model = fit_toxicity_model(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model, ["toxic"])


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Remove boilerplate lines and update ``n_chars``. Rows are retained even if their text becomes empty."""
    cleaned = dedup_lines(docs, scratch or Scratch(spark))
    document = col("document")
    if "n_chars" in docs.columns:
        length = when(col("n_dropped") > 0, F.length(document.text)).otherwise(
            document.n_chars
        )
        cleaned = cleaned.withColumn("document", document.withField("n_chars", length))
    return cleaned.select("document.*")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Keep the row with the smallest id in each SimHash cluster. Texts without words form a single cluster."""
    return drop_near_duplicates(
        docs, scratch or Scratch(spark), shingle_words=3, max_distance=2
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item's five-word shingles, or all of a shorter item."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), scratch or Scratch(spark)
    )


def pack_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str, scratch: Scratch | None = None
) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and its position in a 2048-token sequence.

    Null or empty text yields one piece containing only the EOS token; long text is split. All rows are packed,
    including those with null or duplicate ids. Input columns other than ``doc_id`` and ``text`` are dropped.
    """
    pieces = tokenize_and_split(docs, get_tokenizer_path(PACKING_TOKENIZER))
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")), scratch or Scratch(spark)
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in a scratch directory."""
    staged_run = StagedRun(spark, Scratch(spark).folder("corpus"))
    return staged_run.complete(STAGES, read_table(spark, sf_dir, "documents"), sf_dir)


def build(spark: SparkSession, sf_dir: str, output_dir: str) -> DataFrame:
    """Run all stages and assemble training sequences under ``output_dir``, skipping completed stages."""
    assembly_stage = (
        "sequences",
        lambda spark, pieces, sf_dir, scratch: assemble_sequences(pieces),
    )
    return StagedRun(spark, output_dir).complete(
        [*STAGES, assembly_stage], read_table(spark, sf_dir, "documents"), sf_dir
    )


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "output",
        help="the folder for the results; name it again to resume a stopped run",
    )
    args = parser.parse_args(argv)
    spark = build_session()
    build(spark, args.corpus, args.output)
    for stage, table, row_count in StagedRun(spark, args.output).finished():
        print(f"{stage}: {row_count} rows in {args.output}/{table}")


if __name__ == "__main__":
    main()
