"""Command-line interface with one subcommand per job. Cluster settings are configured through spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from panelcast.catalog import get_named_queries
from panelcast.functions.dates import WEEKDAYS
from panelcast.jobs import forecast, ingest, models, prepare, publish
from panelcast.jobs.refresh import PanelStore
from panelcast.jobs.resumable import ResumableForecastRun
from panelcast.layout import DEFAULT_HORIZON, DEFAULT_SEED, STORE_LAYOUT
from panelcast.operators.forecast_log import get_latest_runs
from panelcast.session import start_job_session
from panelcast.sources.csv import read_input
from panelcast.sources.tables import SCHEMAS, write_table
from panelcast.sources.workspace import require_disjoint_paths
from panelcast.streaming.closed_weeks import close_weeks
from panelcast.streaming.forecast_monitor import monitor_forecasts
from panelcast.streaming.forecast_update import update_forecasts
from panelcast.streaming.runner import read_parquet_stream
from panelcast.streaming.store_spells import track_spells
from panelcast.streaming.weekly_totals import maintain_weekly_totals

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    spark = start_job_session(f"panelcast {options.pop('command')}")
    require_disjoint_paths(
        spark,
        [options[name] for name in _INPUT_ARGS if name in options],
        [options.get("output")],
    )
    options.pop("job")(spark, **options)


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


_INPUT_ARGS = ("panel", "fitted", "runs", "tables")
_OPTIONS = {
    "horizon": {
        "type": _positive_int,
        "default": DEFAULT_HORIZON,
        "help": "weeks to forecast",
    },
    "seed": {
        "type": int,
        "default": DEFAULT_SEED,
        "help": "seed of the noise regressor",
    },
    "first": {"type": _positive_int, "help": "make a trial run over this many series"},
    "start": {
        "choices": ("last", "next"),
        "default": "last",
        "help": "the week whose date the first forecast carries",
    },
    "week-start": {
        "choices": WEEKDAYS,
        "default": "sunday",
        "help": "the first day of a week",
    },
    "fill-noise": {
        "choices": ("shared", "per_row"),
        "default": "shared",
        "help": "the noise of zero-filled weeks",
    },
    "regressors": {
        "nargs": "*",
        "choices": STORE_LAYOUT.regressors,
        "help": "use only these regressors",
    },
    "unsound": {
        "metavar": "LOCATION",
        "help": "list defective series here instead of stopping at them",
    },
    "chunks": {
        "type": _positive_int,
        "default": 16,
        "help": "number of parts in which results are stored",
    },
    "every": {
        "help": "keep running at this interval, such as '10 minutes'; by default stop when caught up"
    },
    "max-files": {
        "type": _positive_int,
        "help": "take in at most this many files per batch",
    },
    "single-line": {
        "dest": "multiline",
        "action": "store_false",
        "help": "promise that no CSV field holds a line break, which saves a pass over the files",
    },
    "cache": {
        "action": "store_true",
        "help": "hold the panel in memory while it is checked and forecast",
    },
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Prepare and forecast weekly sales series."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, job: Callable, path_args: str, options: str = ""
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0], description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args.split():
            subparser.add_argument(f"--{path_arg}", required=True, metavar="LOCATION")
        for option in options.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    model_options = "horizon first regressors seed"
    add_command(
        "prepare-stores",
        prepare.prepare_stores,
        "lines output",
        "week-start fill-noise seed single-line",
    )
    add_command(
        "prepare-products",
        prepare.prepare_products,
        "lines catalog output",
        "week-start fill-noise seed single-line",
    )
    add_command(
        "forecast-stores",
        forecast.forecast_store_panel,
        "panel output",
        f"{model_options} start unsound cache",
    )
    add_command(
        "forecast-products",
        forecast.forecast_product_panel,
        "panel output unsound",
        f"{model_options} single-line cache",
    )
    add_command(
        "invoices-to-forecast",
        forecast.prepare_and_forecast,
        "lines panel output",
        "horizon seed single-line",
    )
    add_command(
        "forecast-items", forecast.forecast_items, "lines output", "single-line"
    )
    add_command("load-sales", ingest.load_sales, "file table")
    add_command("ingest-exports", ingest.ingest_folder, "exports table quarantine")
    add_command(
        "refresh-panel", _run_resumable_forecast, "lines root", "seed single-line"
    )
    add_command(
        "resumable-forecast", _resumable_forecast, "panel root", "horizon chunks"
    )
    add_command("fit-models", _fit_models, "panel output")
    add_command(
        "forecast-from-models", _forecast_from_models, "panel fitted output", "horizon"
    )
    add_command("merge-runs", _merge_runs, "runs root", "horizon")
    add_command("export-forecasts", _export_forecasts, "runs output")
    add_command(
        "stream-totals",
        _make_stream_command(maintain_weekly_totals, "invoice_lines"),
        "arrivals root",
        "every max-files",
    )
    add_command(
        "stream-closed-weeks",
        _make_stream_command(close_weeks, "invoice_lines"),
        "arrivals root",
        "every max-files",
    )
    add_command(
        "stream-spells",
        _make_stream_command(track_spells, "invoice_lines"),
        "arrivals root",
        "every max-files",
    )
    add_command(
        "stream-forecasts",
        _make_stream_command(update_forecasts, "store_weeks"),
        "arrivals root",
        "every max-files",
    )
    add_command(
        "stream-monitor", _run_stream_monitor, "arrivals runs root", "every max-files"
    )
    add_command("query", _run_query, "tables output").add_argument(
        "name", choices=list(get_named_queries())
    )
    return parser


def _run_resumable_forecast(
    spark: SparkSession, lines: str, root: str, seed: int, multiline: bool
) -> None:
    """Merge the invoice lines loaded since the last refresh into the stored panel."""
    schema = (
        "date string, store_number bigint, sale_dollars double, loaded_at timestamp_ntz"
    )
    panel_store = PanelStore(spark, root, seed)
    changes = panel_store.refresh(read_input(spark, lines, schema, multiline))
    log.info(
        "%d store-weeks changed; lines are loaded through %s",
        changes.count(),
        panel_store.loaded_through(),
    )


def _resumable_forecast(
    spark: SparkSession, panel: str, root: str, horizon: int, chunks: int
) -> None:
    """Forecast all stores in chunks; rerun to resume after an interruption."""
    ResumableForecastRun(spark, root, STORE_LAYOUT, horizon, chunks).start(
        read_input(spark, panel, SCHEMAS["store_weeks"])
    )


def _fit_models(spark: SparkSession, panel: str, output: str) -> None:
    """Fit a model for each store and write the models to a table."""
    models.save_models(
        read_input(spark, panel, SCHEMAS["store_weeks"]), STORE_LAYOUT, output
    )


def _forecast_from_models(
    spark: SparkSession, panel: str, fitted: str, output: str, horizon: int
) -> None:
    """Forecast the stores from a table of fitted models, without refitting."""
    panel_df = read_input(spark, panel, SCHEMAS["store_weeks"])
    forecasts = write_table(
        models.forecast_from_models(panel_df, STORE_LAYOUT, fitted, horizon), output
    )
    if n_missing_models := forecasts.filter("basis = 'no_model'").count() // horizon:
        log.warning(
            "%d stores have no model in %s; their forecasts are null",
            n_missing_models,
            fitted,
        )


def _merge_runs(spark: SparkSession, runs: str, root: str, horizon: int) -> None:
    """Merge logged forecast runs into the table of current forecasts."""
    publish.merge_runs(read_input(spark, runs, SCHEMAS["forecast_log"]), root, horizon)


def _export_forecasts(spark: SparkSession, runs: str, output: str) -> None:
    """Export each store's latest logged run in the forecast jobs' output format."""
    publish.write_forecasts(
        get_latest_runs(read_input(spark, runs, SCHEMAS["forecast_log"])),
        STORE_LAYOUT,
        output,
    )


def _make_stream_command(job: Callable, table: str) -> Callable:
    def run(
        spark: SparkSession,
        arrivals: str,
        root: str,
        every: str | None,
        max_files: int | None,
    ) -> None:
        job(read_parquet_stream(spark, arrivals, table, max_files), root, every=every)

    run.__doc__ = job.__doc__
    return run


def _run_stream_monitor(
    spark: SparkSession,
    arrivals: str,
    runs: str,
    root: str,
    every: str | None,
    max_files: int | None,
) -> None:
    """Compare incoming weekly sales with the logged forecasts and update each store's tracking signal."""
    actuals = read_parquet_stream(spark, arrivals, "store_weeks", max_files)
    monitor_forecasts(
        actuals, read_input(spark, runs, SCHEMAS["forecast_log"]), root, every
    )


def _run_query(spark: SparkSession, name: str, tables: str, output: str) -> None:
    """Run a named query against a directory of tables and write the result as Parquet."""
    write_table(get_named_queries()[name](spark, tables), output)
