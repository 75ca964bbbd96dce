"""Command line for the batch loads.

    python -m starcatalog full-refresh TABLES_DIR OUT_DIR [--as-of YYYY-MM-DD]
    python -m starcatalog load-tables TABLES_DIR DATABASE [--as-of YYYY-MM-DD]
    python -m starcatalog merge-changes TABLES_DIR TABLE_DIR
    python -m starcatalog update-star TABLES_DIR STORE_DIR [--as-of YYYY-MM-DD]
    python -m starcatalog load-csv CSV_DIR OUT_DIR [--as-of YYYY-MM-DD]
    python -m starcatalog load-csv-file CSV_FILE OUT_DIR

The loads of tables print the row count of every table they wrote, the others one count. The Spark session comes from the
environment (``spark-submit`` settings, or a local session when run directly).
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from starcatalog import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="starcatalog")
    sub = parser.add_subparsers(dest="command", required=True)
    for name, target in (("full-refresh", "out_dir"), ("load-tables", "database"), ("merge-changes", "table_dir"), ("update-star", "store_dir"), ("load-csv", "out_dir"), ("load-csv-file", "raw_dir")):
        p = sub.add_parser(name)
        p.add_argument("tables_dir")
        p.add_argument(target)
        if target not in ("table_dir", "raw_dir"):
            p.add_argument("--as-of", default=None)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"starcatalog-{args.command}").getOrCreate()
    if args.command == "full-refresh":
        result = jobs.catalog_etl_full_refresh(spark, args.tables_dir, args.out_dir, args.as_of)
    elif args.command == "load-tables":
        result = jobs.star_schema_table_load(spark, args.tables_dir, args.database, args.as_of)
    elif args.command == "merge-changes":
        result = jobs.catalog_change_upsert(spark, args.tables_dir, args.table_dir).groupBy().count()
    elif args.command == "update-star":
        result = jobs.star_schema_incremental_load(spark, args.tables_dir, args.store_dir, args.as_of).groupBy("dimensao").count()
    elif args.command == "load-csv":
        result = jobs.csv_folder_to_star_schema(spark, args.tables_dir, args.out_dir, args.as_of).groupBy().count()
    else:
        result = jobs.csv_file_to_raw_layer(spark, args.tables_dir, args.raw_dir).groupBy().count()
    result.show(truncate=False)


if __name__ == "__main__":
    main()
