"""Command line: run the stock report job.

    spark-submit --py-files stockledger.zip stockledger/__main__.py --tables DIR --out DIR
    python -m stockledger --statements-csv DIR --catalog-csv FILE --out DIR

The session comes from ``spark-submit`` (or local defaults); the printed
table gives each report folder's row count and the matched row count.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from stockledger.plans import report_run


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="stockledger", description="Write the eight stock reports.")
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--tables", help="folder holding statement_files, statement_lines and product_list (Parquet)")
    source.add_argument("--statements-csv", help="folder of monthly CSV statements")
    parser.add_argument("--catalog-csv", help="product catalog CSV with a header (with --statements-csv)")
    parser.add_argument("--out", required=True, help="folder that receives the report folders")
    args = parser.parse_args(argv)
    if args.statements_csv and not args.catalog_csv:
        parser.error("--statements-csv needs --catalog-csv")
    spark = SparkSession.builder.appName("stockledger-reports").getOrCreate()
    if args.tables:
        manifest = report_run.run_reports(spark, args.tables, args.out)
    else:
        manifest = report_run.run_reports_from_csv(spark, args.statements_csv, args.catalog_csv, args.out)
    manifest.show(truncate=False)


if __name__ == "__main__":
    main()
