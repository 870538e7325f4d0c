"""The command line: one command per job. A failed check or comparison exits with status 1."""

import inspect
import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.sql import DataFrame

from crawlgauge.backfill import histograms, timeseries, verify
from crawlgauge.backfill.tables import HISTOGRAMS, timeseries_table
from crawlgauge.crawl.catalog import NEWEST_CRAWL_SUMMARY, open_catalog
from crawlgauge.crawl.repair import repair_stored_pages
from crawlgauge.crawl.tables import REQUESTS, STAGED
from crawlgauge.functions.dates import EVERY_MONTH
from crawlgauge.insights import bodies
from crawlgauge.metrics import history
from crawlgauge.metrics.registry import Registry
from crawlgauge.metrics.tables import get_report_table
from crawlgauge.plans.crawl_month import run_crawl_month
from crawlgauge.plans.metric_reports import run_metric_reports
from crawlgauge.plans.tech_report import run_tech_report
from crawlgauge.quality.gate import CheckFailed, Gate
from crawlgauge.queries import QUERIES
from crawlgauge.session import build_session
from crawlgauge.sources.inputs import Inputs
from crawlgauge.sources.report_files import (
    Archive,
    find_ignored_paths,
    read_report_folder,
)
from crawlgauge.sources.schemas import (
    REPORT_FILES,
    STAGED_PAGES,
    STAGED_REQUESTS,
    TECH_CATALOG,
)
from crawlgauge.sources.scratch import Scratch
from crawlgauge.sources.site import IS_DAMAGED
from crawlgauge.sources.store import MixedRanks, Store
from crawlgauge.streaming import live
from crawlgauge.streaming.arrivals import Arrivals
from crawlgauge.technologies.periods import apply_crawl
from crawlgauge.technologies.reports import AUDITS, MONTHLY_REPORTS

log = logging.getLogger("crawlgauge")

ROWS_SHOWN = 50

STREAMS = {
    "requests": (STAGED_REQUESTS, live.live_requests),
    "latest-tests": (STAGED_PAGES, live.latest_page_tests),
    "progress": (STAGED_PAGES, live.crawl_progress),
    "page-weight": (STAGED_PAGES, live.page_weight_histogram),
}


def crawl_month(args: Namespace) -> None:
    """Check and publish a finished crawl, and build the tables derived from it."""
    gate = Gate(not args.warn_only, args.min_pages_per_client, args.max_corrupted_pages)
    run_crawl_month(_inputs(args), _store(args), args.exports, args.month, gate)


def repair(args: Namespace) -> None:
    """Repair the technology detections of a published month from the current catalog."""
    _show(
        repair_stored_pages(
            _store(args), _inputs(args).read(TECH_CATALOG), [args.month]
        )
    )


def metric_reports(args: Namespace) -> None:
    """Compute, store and export the histograms and timeseries of one or more crawls."""
    first, last = args.since or args.month, args.month
    files = run_metric_reports(
        _report_inputs(args), _store(args), args.exports, first, last, _registry(args)
    )
    log.info("Exported %d files", len(files))


def list_reports(args: Namespace) -> None:
    """List the reports and lenses that metric-reports would publish."""
    registry = _registry(args)
    for report in registry.reports:
        print(f"{report.kind:<12}{report.metric:<34}{report.source.name}")
    for lens in registry.lenses:
        print(f"{'lens':<12}{lens.name:<34}{lens.condition}")


def tech_report(args: Namespace) -> None:
    """Check a month's field data, and publish the technology cube and all its reports."""
    gate = Gate(
        not args.warn_only,
        min_countries=args.min_countries,
        devices=args.devices,
        ranks=args.ranks,
    )
    reports = (*MONTHLY_REPORTS, AUDITS) if args.audits else MONTHLY_REPORTS
    run_tech_report(
        _report_inputs(args), _store(args), args.exports, args.month, gate, reports
    )


def backfill_histograms(args: Namespace) -> None:
    """Load old histogram files, skipping the metrics that are already loaded."""
    files = _report_files(args)
    store = _store(args)
    archive = _archive(args)
    if args.retry_backlog:
        outcome = histograms.retry_backlog(files, store, archive)
    else:
        outcome = histograms.load_histograms(
            files, store, args.metrics, args.bin_type, args.force, archive
        )
    _show(outcome.groupBy("status").count())


def backfill_timeseries(args: Namespace) -> None:
    """Load old timeseries files, replacing the archived history of their metrics."""
    _show(
        timeseries.load_timeseries(
            _report_files(args), _store(args), args.metrics, _archive(args)
        )
    )


def publish_history(args: Namespace) -> None:
    """Export every histogram, backfilled or computed, and list the old files that cannot be parsed."""
    sources = _report_files(args), _report_inputs(args)
    _show(
        history.publish_history(
            _registry(args), *sources, _store(args), args.exports, _archive(args)
        )
    )


def republish(args: Namespace) -> None:
    """Bring the published histograms up to date with the late or corrected crawls in a folder."""
    log.info(
        "Exported %d files",
        history.republish(_registry(args), _inputs(args), _store(args), args.exports),
    )


def publish_timeseries(args: Namespace) -> None:
    """Continue the timeseries, after loading any old files given, and export each with its whole history."""
    sources = _report_files(args) if args.files else None, _report_inputs(args)
    options = [args.month] if args.month else EVERY_MONTH, _archive(args)
    _show(
        history.publish_timeseries_history(
            _registry(args), *sources, _store(args), args.exports, *options
        )
    )


def fill_gaps(args: Namespace) -> None:
    """Compute the histograms that the history lacks in a range of crawls, and list those it still lacks."""
    _show(
        history.fill_gaps(
            _registry(args),
            _report_inputs(args),
            _store(args),
            args.exports,
            args.since,
            args.month,
        )
    )


def verify_backfill(args: Namespace) -> None:
    """Compare the archive with the files it was loaded from."""
    failures = []
    for kind, differences in verify.archive_differences(
        _report_files(args), _store(args), _archive(args)
    ).items():
        if not differences.isEmpty():
            _show(differences)
            failures.append(f"archived {kind} differ from their files")
    if failures:
        raise CheckFailed(failures)


def verify_site(args: Namespace) -> None:
    """Compare the exported report files with the tables, and list those that are missing or differ."""
    store = _store(args)
    if not any(
        store.exists(table) for table in (*HISTOGRAMS.values(), timeseries_table())
    ):
        raise CheckFailed([f"{store.root} has no report tables"])
    if args.mend:
        log.info("Exported %d files", history.repair_site(store, args.exports))
    with Scratch(store.spark) as scratch:
        files = scratch.keep(history.audit_site(store, args.exports), "audit")
        _show(files.groupBy("status").count())
        if not files.where(IS_DAMAGED).isEmpty():
            _show(files.where(IS_DAMAGED))
            raise CheckFailed(["published files differ from their tables"])


def latest(args: Namespace) -> None:
    """Run SQL over crawl_pages, crawl_requests and crawl_css, and over latest_pages and its like."""
    spark = build_session()
    open_catalog(spark, args.store, args.today)
    _write_or_show(spark.sql(args.sql), args)


def site_history(args: Namespace) -> None:
    """Enter one crawl, new, late or corrected, into the history of every site's technologies."""
    apply_crawl(_report_inputs(args), _store(args), args.month)


def search_bodies(args: Namespace) -> None:
    """Count the response bodies and sites of a published month that match some regular expressions."""
    searches = [
        bodies.Search(**search) for search in json.loads(args.searches.read_text())
    ]
    _write_or_show(
        bodies.search_bodies(_store(args).read(REQUESTS, date=[args.month]), searches),
        args,
    )


def stream(args: Namespace) -> None:
    """Keep a live table current from the files of a running crawl."""
    store, (staged, job) = _store(args), STREAMS[args.table]
    job(Arrivals(store.spark, staged, args.arrivals), store).start(
        args.every
    ).awaitTermination()


def query(args: Namespace) -> None:
    """Run a ready-made query, and show its result or save it as Parquet."""
    _write_or_show(QUERIES[args.name](build_session(), args.input), args)


def list_queries(args: Namespace) -> None:
    """List the ready-made queries."""
    for name, function in QUERIES.items():
        print(f"{name:<32}{_docstring_summary(function)}")


def _docstring_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _show(rows: DataFrame) -> None:
    rows.show(ROWS_SHOWN, truncate=80)


def _write_or_show(rows: DataFrame, args: Namespace) -> None:
    if args.output:
        rows.write.parquet(args.output)
    else:
        _show(rows)


def _inputs(args: Namespace) -> Inputs:
    return Inputs(build_session(), args.input, args.max_rank)


def _store(args: Namespace) -> Store:
    return Store(build_session(), args.store)


def _report_inputs(args: Namespace) -> Inputs:
    """Reports describe the published, repaired crawl, with its rank ceiling, unless told to read staging."""
    if args.from_staging:
        return _inputs(args)
    store = _store(args)
    published = {staged.name: store.path(table) for table, staged in STAGED.items()}
    return Inputs(store.spark, args.input, args.max_rank or store.max_rank, published)


def _report_files(args: Namespace) -> DataFrame:
    spark = build_session()
    files = (
        read_report_folder(spark, args.files)
        if args.files
        else Inputs(spark, args.input).read(REPORT_FILES)
    )
    count, example = (
        find_ignored_paths(files, _archive(args))
        .selectExpr("count(*)", "min(path)")
        .first()
    )
    if count:
        log.warning(
            "Ignoring %d files of no known lens or crawl date, such as %s",
            count,
            example,
        )
    return files


def _archive(args: Namespace) -> Archive:
    """The published lenses and metrics, and the declared ones."""
    registry = _load_declared_registry(args)
    lenses = dict.fromkeys([*Archive.lenses, *(lens.name for lens in registry.lenses)])
    whole = (
        report.metric
        for report in registry.reports
        if get_report_table(report) == HISTOGRAMS["whole"]
    )
    return Archive(tuple(lenses), last=args.until, whole_bin_metrics=tuple(whole))


def _load_declared_registry(args: Namespace) -> Registry:
    return Registry().with_declarations(
        json.loads(args.declarations.read_text()) if args.declarations else {}
    )


def _registry(args: Namespace) -> Registry:
    return (
        _load_declared_registry(args).only(args.metrics)
        if args.metrics
        else _load_declared_registry(args)
    )


def _build_parser() -> ArgumentParser:
    (
        inputs,
        store,
        month,
        exports,
        warn,
        staging,
        metrics,
        declarations,
        files,
        until,
        output,
    ) = (ArgumentParser(add_help=False) for _ in range(11))
    inputs.add_argument("--input", required=True, help="folder of input tables")
    inputs.add_argument(
        "--max-rank", type=int, help="keep only sites of this rank or better"
    )
    store.add_argument("--store", required=True, help="folder of published tables")
    month.add_argument(
        "--month", required=True, type=date.fromisoformat, help="YYYY-MM-DD"
    )
    exports.add_argument("--exports", required=True, help="folder of exported files")
    warn.add_argument(
        "--warn-only", action="store_true", help="go on even if a check fails"
    )
    staging.add_argument(
        "--from-staging", action="store_true", help="read the crawl from --input"
    )
    metrics.add_argument("--metrics", nargs="+", help="only these metrics")
    declarations.add_argument(
        "--declarations", type=Path, help="JSON file of further reports and lenses"
    )
    origin = files.add_mutually_exclusive_group(required=True)
    origin.add_argument("--files", help="folder that holds the reports/ tree")
    origin.add_argument("--input", help="folder that holds the report_files table")
    until.add_argument(
        "--until",
        type=date.fromisoformat,
        default=Archive.last,
        help="the last date of old files",
    )
    output.add_argument("--output", help="a new folder to write the result to")

    parser = ArgumentParser(prog="crawlgauge", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Namespace], None], *options: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.replace("_", "-")
        about = _docstring_summary(run)
        added = commands.add_parser(
            name, parents=options, help=about, description=about
        )
        added.set_defaults(run=run)
        return added

    crawl = command(crawl_month, inputs, store, exports, month, warn)
    crawl.add_argument(
        "--min-pages-per-client", type=int, default=Gate.min_pages_per_client
    )
    crawl.add_argument(
        "--max-corrupted-pages", type=int, default=Gate.max_corrupted_pages
    )

    command(repair, inputs, store, month)

    reports = command(
        metric_reports, inputs, store, exports, month, staging, metrics, declarations
    )
    reports.add_argument(
        "--since", type=date.fromisoformat, help="start at this earlier month"
    )
    command(list_reports, metrics, declarations)

    technologies = command(tech_report, inputs, store, exports, month, staging, warn)
    technologies.add_argument("--min-countries", type=int, default=Gate.min_countries)
    technologies.add_argument("--devices", type=int, default=Gate.devices)
    technologies.add_argument("--ranks", type=int, default=Gate.ranks)
    technologies.add_argument(
        "--audits", action="store_true", help="publish the audits report too"
    )

    backfill = command(backfill_histograms, files, store, metrics, declarations, until)
    backfill.add_argument(
        "--bin-type", choices=HISTOGRAMS, help="only metrics with such bins"
    )
    backfill.add_argument(
        "--force", nargs="+", default=(), help="load these metrics again"
    )
    backfill.add_argument(
        "--retry-backlog", action="store_true", help="try only the files that failed"
    )
    command(backfill_timeseries, files, store, metrics, declarations, until)
    command(verify_backfill, files, store, declarations, until)
    whole = command(
        publish_history, inputs, store, exports, staging, metrics, declarations, until
    )
    whole.add_argument(
        "--files",
        help="folder that holds the old reports/ tree, if not the report_files table",
    )
    command(republish, inputs, store, exports, metrics, declarations)
    series = command(
        publish_timeseries,
        inputs,
        store,
        exports,
        staging,
        metrics,
        declarations,
        until,
    )
    series.add_argument("--files", help="folder that holds the old reports/ tree")
    series.add_argument(
        "--month", type=date.fromisoformat, help="compute only this month"
    )
    gaps = command(
        fill_gaps, inputs, store, exports, month, staging, metrics, declarations
    )
    gaps.add_argument(
        "--since", required=True, type=date.fromisoformat, help="the first crawl date"
    )
    site = command(verify_site, store, exports)
    site.add_argument(
        "--mend", action="store_true", help="write those files again first"
    )

    views = command(latest, store, output)
    views.add_argument(
        "sql",
        nargs="?",
        default=NEWEST_CRAWL_SUMMARY,
        help="a query; by default a summary",
    )
    views.add_argument("--today", type=date.fromisoformat, help="read as of this day")
    command(site_history, inputs, store, month, staging)
    search = command(search_bodies, store, month, output)
    search.add_argument(
        "--searches",
        required=True,
        type=Path,
        help="JSON list of name, pattern and optional type",
    )

    streams = command(stream, store)
    streams.add_argument("table", choices=STREAMS)
    streams.add_argument(
        "--arrivals", required=True, help="folder in which staged files appear"
    )
    streams.add_argument(
        "--every", help="keep running, with a batch this often, such as '10 minutes'"
    )

    queries = command(query, output)
    queries.add_argument(
        "name", choices=QUERIES, metavar="name", help="see list-queries"
    )
    queries.add_argument("--input", required=True, help="folder of input tables")
    command(list_queries)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except CheckFailed as failure:
        log.error("Stopped by failed checks: %s", failure)
        return 1
    except MixedRanks as refusal:
        log.error("Refused: %s", refusal)
        return 1
    return 0
