"""Build, update and query a retail sales warehouse on Spark."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import schemas
from tallyhouse.analytics.audits import table_row_counts
from tallyhouse.operators.categories import (
    DEFAULT_RULE_SET,
    DEFAULT_RULES,
    Rule,
    load_rules,
)
from tallyhouse.operators.star import StoredStar
from tallyhouse.plans import (
    analyses,
    bi_export,
    datasets,
    deliveries,
    layers,
    refresh,
    report,
    restatements,
    sql,
)
from tallyhouse.queries.catalog import named_queries
from tallyhouse.session import batched_listing, build_session
from tallyhouse.sources.warehouse import Warehouse
from tallyhouse.streaming import cancellations, ingest, totals
from tallyhouse.streaming.feed import Feed

Options = argparse.Namespace

FEED_JOBS = {
    "clean-feed": ingest.clean_feed,
    "daily-kpis": totals.daily_kpis,
    "star-revenue": totals.star_revenue,
    "customer-spend": totals.customer_spend,
    "cancellation-alerts": cancellations.cancellation_alerts,
    "cancellation-matches": cancellations.cancellation_matches,
}

PREVIEW_ROWS = 25


def _read_category_rules(spark: SparkSession, options: Options) -> Sequence[Rule]:
    if options.rules is None:
        return DEFAULT_RULES
    return load_rules(spark.read.parquet(options.rules), options.rule_set)


def _write_or_show(rows: DataFrame, output: str | None = None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(PREVIEW_ROWS, truncate=60)


def _refresh(warehouse: Warehouse, options: Options) -> None:
    """Rebuild all tables from CSV exports and publish them together."""
    spark = warehouse.spark
    rules = _read_category_rules(spark, options)
    _write_or_show(
        refresh.build_warehouse(spark, options.exports, options.warehouse, rules)
    )


def _resume(warehouse: Warehouse, options: Options) -> None:
    """Finish a refresh that stopped midway."""
    refresh.resume_refresh(warehouse)


def _load(warehouse: Warehouse, options: Options) -> None:
    """Replace only staging, from CSV exports."""
    layers.load(warehouse, options.exports)


def _attach(warehouse: Warehouse, options: Options) -> None:
    """Use a Parquet table of raw lines, purchase orders or stock lots, without copying it."""
    layers.attach(warehouse, options.path, options.table)


def _clean(warehouse: Warehouse, options: Options) -> None:
    """Replace only the cleaned sales, from staging."""
    layers.clean(warehouse)


def _model(warehouse: Warehouse, options: Options) -> None:
    """Replace only the star schema, from the cleaned sales."""
    layers.model(warehouse, _read_category_rules(warehouse.spark, options))


def _append(warehouse: Warehouse, options: Options) -> None:
    """Add a delivery of feed lines without a full refresh."""
    delivery = warehouse.spark.read.schema(schemas.INVOICE_FEED).parquet(options.path)
    deliveries.apply_delivery(warehouse, delivery)


def _restate(warehouse: Warehouse, options: Options) -> None:
    """Merge corrected, withdrawn and missed invoices."""
    rows = warehouse.spark.read.schema(schemas.INVOICE_RESTATEMENTS).parquet(
        options.path
    )
    restatements.merge_restatements(warehouse, rows)


def _stream(warehouse: Warehouse, options: Options) -> None:
    """Run a streaming job over the files that arrive in a folder."""
    if options.job == "load-files":
        job = ingest.load_files(warehouse, options.path, options.interval)
    else:
        feed = Feed(warehouse.spark, options.path, max_delay=options.max_delay)
        job = FEED_JOBS[options.job](feed, warehouse, options.interval)
    job.awaitTermination()


def _analyse(warehouse: Warehouse, options: Options) -> None:
    """Store and show the five supply-chain analyses."""
    for name, rows in analyses.run_supply_chain_analyses(warehouse).items():
        print(name)
        _write_or_show(rows)


def _show(warehouse: Warehouse, options: Options) -> None:
    """Run one analysis or model over the stored tables."""
    rows = datasets.compute_dataset(
        warehouse.snapshot(), options.name, **(options.args or {})
    )
    _write_or_show(rows, options.output)


def _report(warehouse: Warehouse, options: Options) -> None:
    """Write all dashboard datasets as one JSON file."""
    report.write_report(warehouse.snapshot(), options.path)


def _publish(warehouse: Warehouse, options: Options) -> None:
    """Check the star's relationships and export it for a BI tool."""
    star = StoredStar.read(warehouse.snapshot())
    bi_export.publish_bi_model(star, options.path, options.database)


def _sql(warehouse: Warehouse, options: Options) -> None:
    """Answer one SQL query."""
    tables = warehouse.snapshot().all_tables()
    rows = sql.query_warehouse(warehouse.spark, tables, options.text, options.args)
    _write_or_show(rows, options.output)


def _script(warehouse: Warehouse, options: Options) -> None:
    """Run a file of SQL statements in order."""

    def show(result: sql.StatementResult) -> None:
        if result.rows is not None:
            _write_or_show(
                result.rows,
                options.output and f"{options.output}/statement_{result.number}",
            )

    sql.run_sql_script(warehouse, options.path, show)


def _tables(warehouse: Warehouse, options: Options) -> None:
    """List the stored tables with their row counts."""
    snapshot = warehouse.snapshot()
    if not snapshot.tables:
        raise SystemExit(f"There are no tables at {warehouse.root.path}")
    counts = table_row_counts(snapshot.all_tables())
    counts.orderBy("table_name").show(len(snapshot.tables), truncate=False)


def _compact(warehouse: Warehouse, options: Options) -> None:
    """Rewrite a table that many appends have scattered over small files."""
    warehouse.compact(options.table)


def _unused(warehouse: Warehouse, options: Options) -> None:
    """Print the folders that no current table uses, for a retention job to remove."""
    for folder in warehouse.unused_folders():
        print(folder)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, if spark-submit does not set it"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda setting: setting.partition("=")[::2],
        metavar="KEY=VALUE",
        help="a Spark setting, which can also replace one of the recommended ones",
    )
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")

    def command(run: Callable[[Warehouse, Options], None], **arguments: str):
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name, meaning in {
            "warehouse": "location of the warehouse",
            **arguments,
        }.items():
            sub.add_argument(name, help=meaning)
        return sub

    exports = "a CSV file, a folder of them or a glob"
    for sub in (command(_refresh, exports=exports), command(_model)):
        sub.add_argument(
            "--rules", help="Parquet table of keyword rules; default: the built-in"
        )
        sub.add_argument(
            "--rule-set", default=DEFAULT_RULE_SET, help="which set of that table"
        )
    command(_load, exports=exports)
    for run in (_clean, _resume, _analyse, _tables, _unused):
        command(run)
    attach = command(_attach, path="the table's Parquet files")
    attach.add_argument("--table", choices=schemas.ATTACHABLE, default=schemas.STAGING)
    command(_append, path="Parquet files of feed lines")
    command(_restate, path="Parquet files of restatements")
    command(_compact, table="name of the table")
    command(_report, path="the JSON file to write")
    publish = command(_publish, path="location of the export")
    publish.add_argument("--database", help="catalog database in which to create views")

    stream = command(_stream)
    stream.add_argument("job", choices=["load-files", *FEED_JOBS])
    stream.add_argument("path", help="folder in which the files arrive")
    stream.add_argument(
        "--interval", help="such as '1 minute'; default: stop when caught up"
    )
    stream.add_argument(
        "--max-delay", help="such as '90 days'; default: accept any delay"
    )

    query = commands.add_parser(
        "query", help="Run a named query over a folder of input tables."
    )
    query.add_argument(
        "name", choices=named_queries(), metavar="name", help="see 'queries'"
    )
    query.add_argument("data_dir", help="folder that holds the input tables")
    commands.add_parser("queries", help="List the named queries.")

    show = command(_show)
    single = command(_sql, text="the query")
    names = sorted(datasets.DATASETS)
    show.add_argument("name", choices=names, metavar="name", help=", ".join(names))
    for sub in (show, single):
        sub.add_argument("--args", type=json.loads, help="parameter values as JSON")
    for sub in (query, show, single, command(_script, path="the SQL file")):
        sub.add_argument(
            "--output", help="new folder for all rows as Parquet; default: a preview"
        )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(arguments)
    if options.command == "queries":
        for name, query in named_queries().items():
            print(f"{name:30} {query.purpose}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(
        options.master, dict(options.conf)
    )
    with batched_listing(spark):
        if options.command == "query":
            _write_or_show(
                named_queries()[options.name].run(spark, options.data_dir),
                options.output,
            )
        else:
            options.run(Warehouse(spark, options.warehouse), options)
