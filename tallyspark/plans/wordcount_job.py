"""Command-line word count: text files in, every word by descending count out.

Usage::

    python -m tallyspark.plans.wordcount_job --input DIR --output DIR [--format csv]

Both paths are required and checked before Spark starts. The output is the
whole vocabulary ordered by count descending, ties by word, as Parquet by
default (``--format csv`` writes ``word<TAB>count`` lines).
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from tallyspark.operators.text import word_frequencies
from tallyspark.sources.files import read_lines


def parse_args(argv: list[str]) -> argparse.Namespace:
    p = argparse.ArgumentParser(prog="wordcount_job", description=__doc__.splitlines()[0])
    p.add_argument("--input", required=True, help="folder of text files (read recursively)")
    p.add_argument("--output", required=True, help="folder to write the ordered counts to")
    p.add_argument("--format", default="parquet", help="output format (csv writes word<TAB>count)")
    return p.parse_args(argv)


def run(spark: SparkSession, input_path: str, output_path: str, format: str = "parquet") -> DataFrame:
    """Count words under ``input_path`` and write them, ordered, to ``output_path``."""
    if not input_path or not output_path:
        raise ValueError("both an input and an output path are required")
    counts = word_frequencies(read_lines(spark, input_path))
    writer = counts.write.mode("overwrite").format(format)
    if format == "csv":
        writer = writer.option("sep", "\t").option("header", "false")
    writer.save(output_path)
    return counts


def main(argv: list[str] | None = None) -> int:
    try:
        args = parse_args(sys.argv[1:] if argv is None else argv)
    except SystemExit as exc:
        return int(exc.code or 2)
    from tallyspark.session import build_session

    try:
        spark = build_session("wordcount_job")
        run(spark, args.input, args.output, args.format)
    except Exception as exc:  # report and exit non-zero, as a batch scheduler expects
        print(f"wordcount_job failed: {exc}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())
