"""The command line: one command per job, each working on a lake folder."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from morrowatt.catalog import all_queries, run_query
from morrowatt.forecasts.evaluation import evaluate
from morrowatt.forecasts.issuing import predict
from morrowatt.forecasts.log import publish
from morrowatt.ingest.arrivals import forget_arrivals
from morrowatt.ingest.job import SourcesFailed, ingest
from morrowatt.models.backtests import BACKTEST_START, backtest
from morrowatt.models.gate import with_gate
from morrowatt.models.registry import Registry
from morrowatt.models.spec import ModelSpec
from morrowatt.models.store import UnusableModel
from morrowatt.models.training import train
from morrowatt.plans.daily import run_daily
from morrowatt.plans.intraday import run_intraday
from morrowatt.plans.weekly import run_weekly
from morrowatt.quality.suite import DataTestsFailed, run_suite
from morrowatt.reporting.dashboard import publish_dashboard
from morrowatt.runtime import build_session
from morrowatt.sources.city_list import InvalidCityList, read_city_list
from morrowatt.sources.lake import STORED_TABLES, Lake
from morrowatt.sources.table import MissingTable, by_day
from morrowatt.streaming.forecasts import FreezeActualsJob, PublishOnceJob
from morrowatt.streaming.job import StreamJob
from morrowatt.streaming.measurements import (
    FeedGapDetectionJob,
    HourlyConsumptionJob,
    RealtimeUpsert,
    RollingLevelJob,
)
from morrowatt.streaming.weather import AreaTemperatureJob, TemperatureSmoothingJob
from morrowatt.warehouse.marts import Marts
from morrowatt.warehouse.staging import Staged
from morrowatt.warehouse.store import Warehouse, build_warehouse

logger = logging.getLogger(__name__)

# Failures that an operator can act on. They end the command with a message instead of a traceback.
EXPECTED_FAILURES = (
    DataTestsFailed,
    FileExistsError,
    InvalidCityList,
    MissingTable,
    SourcesFailed,
    UnusableModel,
)

# Each streaming job, made for a lake and the folder that holds its tables.
STREAM_JOBS: dict[str, Callable[[Lake, str], StreamJob]] = {
    "realtime": lambda lake, folder: RealtimeUpsert(
        lake.spark, folder, by_day
    ).starting_from(lake.grid_realtime),
    "hourly-demand": lambda lake, folder: HourlyConsumptionJob(
        lake.spark, folder, by_day
    ),
    "level": lambda lake, folder: RollingLevelJob(lake.spark, folder, by_day),
    "silences": lambda lake, folder: FeedGapDetectionJob(
        lake.spark, folder, clock=lambda: datetime.now(UTC)
    ),
    "temperature": lambda lake, folder: AreaTemperatureJob(
        lake.spark, folder, lake.cities.read(), by_day
    ),
    "smoothing": lambda lake, folder: TemperatureSmoothingJob(lake.spark, folder),
    "publishing": lambda lake, folder: PublishOnceJob(lake.spark, folder),
    "actuals": lambda lake, folder: FreezeActualsJob(
        lake.spark, folder, lake.forecast_log, by_day
    ),
}


@dataclass(frozen=True)
class Commands:
    """The commands, bound to a session and to the parsed options. The first rows of what they return are shown."""

    spark: SparkSession
    lake: Lake
    options: argparse.Namespace

    @property
    def _marts(self) -> Marts:
        return Warehouse(self.spark, self.lake.warehouse_dir).marts()

    @property
    def _registry(self) -> Registry:
        return Registry(self.spark, self.lake.models_dir)

    @property
    def _spec(self) -> ModelSpec:
        return ModelSpec(rounds=self.options.trees)

    def init(self) -> None:
        """Start the lake from the tables that a snapshot folder holds."""
        snapshot = Lake(self.spark, self.options.snapshot)
        if not snapshot.zones.exists():
            raise MissingTable(f"{snapshot.folder} holds no zones")
        if self.lake.forecast_log.exists() and not self.options.replace:
            raise FileExistsError(
                f"{self.lake.folder} has published forecasts: pass --replace to start over"
            )
        forget_arrivals(self.lake)
        self.lake.import_tables(snapshot, STORED_TABLES)
        if snapshot.model_runs.exists():
            self._registry.record(with_gate(snapshot.model_runs.read()))

    def cities(self) -> None:
        """Replace the weighted cities with a validated CSV list."""
        self.lake.cities.overwrite(read_city_list(self.spark, self.options.csv))

    def ingest(self) -> None:
        """Merge landed downloads into the lake."""
        options = self.options
        ingest(
            self.spark,
            options.lake,
            options.now,
            landing_dir=options.landing,
            full_history=options.full_history,
        )

    def build(self) -> None:
        """Rebuild both hourly tables."""
        build_warehouse(self.spark, self.lake.folder, self.lake.warehouse_dir)

    def test(self) -> None:
        """Run the data tests, and fail if any does."""
        report_dir = f"{self.lake.reports_dir}/data_tests"
        staged = Staged.unstored(self.lake)
        run_suite(
            staged, self._marts, self.options.now, report_dir, self.options.freshness
        ).raise_on_failure()

    def backtest(self) -> DataFrame:
        """Train before a date, score everything after it and write the report."""
        options = self.options
        report_dir = f"{self.lake.reports_dir}/backtest"
        switches = {"start": options.start, "if_stale": options.if_stale}
        return backtest(
            self._marts, self._spec, options.now, report_dir, **switches
        ).select("zone_id", "overall.*")

    def train(self) -> DataFrame | None:
        """Train a candidate and promote it where it passes the gate. Fails if no zone has a model afterwards."""
        options = self.options
        registry = self._registry
        reports = self.lake.reports_dir
        outcome = train(
            self._marts,
            registry,
            self._spec,
            options.now,
            reports,
            if_stale=options.if_stale,
        )
        if registry.current.read_or_empty().isEmpty():
            raise UnusableModel("no zone has a promoted model")
        return outcome

    def predict(self) -> DataFrame:
        """Forecast the day after the issue date and add it to the log."""
        options, lake = self.options, self.lake
        registry = Registry(self.spark, lake.models_dir, options.promoted_only)
        inputs = self._marts, registry, self._spec, lake.forecast_log
        return predict(
            *inputs,
            options.now,
            lake.reports_dir,
            issue_date=options.date,
            replace=options.replace,
        )

    def publish(self) -> DataFrame:
        """Add the forecasts that were handed in through the landing folder to the log."""
        submitted = Lake(
            self.spark, self.options.landing or self.lake.landing_dir
        ).forecast_batches.read()
        return publish(
            self.lake.forecast_log,
            submitted,
            f"{self.lake.reports_dir}/replaced_issues",
        )

    def evaluate(self) -> DataFrame:
        """Freeze measured values in the log and write the live scores."""
        lake = self.lake
        report_dir = f"{self.lake.reports_dir}/live"
        report = evaluate(
            self.spark,
            lake.forecast_log.path,
            lake.warehouse_dir,
            report_dir,
            self.options.now,
        )
        return report.select("zone_id", F.inline("trailing"))

    def dashboard(self) -> None:
        """Write each zone's dashboard document."""
        output_dir = self.options.out or self.lake.dashboard_dir
        publish_dashboard(
            self.spark, self.lake.folder, output_dir, self.options.now, spec=self._spec
        )

    def intraday(self) -> DataFrame:
        """Merge real-time downloads and refresh only the hours that they change."""
        return run_intraday(
            self.spark,
            self.lake.folder,
            self.options.now,
            landing_dir=self.options.landing,
        )

    def daily(self) -> DataFrame:
        """Ingest, rebuild, test, forecast, evaluate and write the dashboard."""
        options = self.options
        settings = {
            "landing_dir": options.landing,
            "spec": self._spec,
            "promoted_only": options.promoted_only,
        }
        return run_daily(self.spark, options.lake, options.now, **settings)

    def weekly(self) -> DataFrame:
        """Reload the history, rebuild, test, backtest and retrain."""
        options = self.options
        return run_weekly(
            self.spark,
            options.lake,
            options.now,
            landing_dir=options.landing,
            spec=self._spec,
        )

    def stream(self) -> DataFrame:
        """Run a streaming job on the lake and its landing folder. It keeps its tables under LAKE/streams."""
        options = self.options
        job = STREAM_JOBS[options.job](
            self.lake, f"{self.lake.folder}/streams/{options.job}"
        )
        job.follow(self.lake.folder, options.landing, options.every).awaitTermination()
        return job.result()

    def query(self) -> DataFrame:
        """Run a ready-made query over the folder, and save its result if asked to."""
        options = self.options
        result = run_query(
            options.name, self.spark, options.lake, now=options.now, spec=self._spec
        )
        if not options.out:
            return result
        result.write.parquet(options.out)
        return self.spark.read.parquet(options.out)


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    common, landed, model, skippable, serving = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "lake", help="the lake folder, on any file system that Spark can reach"
    )
    common.add_argument(
        "--now",
        type=_instant,
        default=datetime.now(UTC),
        help="the run time (ISO, UTC by default)",
    )
    landed.add_argument(
        "--landing", help="the folder of landed downloads (default: LAKE/landing)"
    )
    model.add_argument(
        "--trees",
        type=int,
        default=ModelSpec.rounds,
        help="boosted trees (default: %(default)s)",
    )
    skippable.add_argument(
        "--if-stale",
        action="store_true",
        help="skip unless the model definition has changed",
    )
    serving.add_argument(
        "--promoted-only",
        action="store_true",
        help="no forecast for a zone without a promoted model",
    )

    parser = argparse.ArgumentParser(
        prog="morrowatt",
        description="Day-ahead electricity demand forecasting on Spark.",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[Commands], None], *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = subparsers.add_parser(
            run.__name__, parents=[common, *shared], help=run.__doc__
        )
        added.set_defaults(run=run)
        return added

    starting = command(Commands.init)
    starting.add_argument("snapshot", help="a folder with one NAME.parquet per table")
    starting.add_argument(
        "--replace",
        action="store_true",
        help="even if the lake already has a forecast log",
    )
    command(Commands.cities).add_argument("csv", help="the list, with a header")
    command(Commands.ingest, landed).add_argument(
        "--full-history", action="store_true", help="reload the history"
    )
    command(Commands.build)
    command(Commands.test).add_argument(
        "--no-freshness", dest="freshness", action="store_false", help="for old data"
    )
    backtesting = command(Commands.backtest, model, skippable)
    backtesting.add_argument(
        "--start",
        type=date.fromisoformat,
        default=BACKTEST_START,
        help="the first tested day",
    )
    command(Commands.train, model, skippable)
    predicting = command(Commands.predict, model, serving)
    predicting.add_argument(
        "--date", type=date.fromisoformat, help="the issue date (default: today)"
    )
    predicting.add_argument(
        "--replace",
        action="store_true",
        help="repair an issue that is published already",
    )
    command(Commands.publish, landed)
    command(Commands.evaluate)
    command(Commands.dashboard, model).add_argument(
        "--out", help="the output folder (default: LAKE/dashboard)"
    )
    command(Commands.intraday, landed)
    command(Commands.daily, landed, model, serving)
    command(Commands.weekly, landed, model)
    streaming = command(Commands.stream, landed)
    streaming.add_argument("job", choices=STREAM_JOBS)
    streaming.add_argument(
        "--every",
        help="keep running at this interval, such as '15 minutes' (default: catch up)",
    )
    querying = command(Commands.query, model)
    querying.add_argument(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    querying.add_argument(
        "--out", help="a new folder in which to save the whole result as Parquet"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return its exit status."""
    options = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("morrowatt").setLevel(logging.INFO)
    spark = spark or build_session()
    try:
        outcome = options.run(Commands(spark, Lake(spark, options.lake), options))
    except EXPECTED_FAILURES as failure:
        logger.error("%s", failure)
        return 1
    if outcome is not None:
        outcome.show(truncate=False)
    return 0


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)
