"""The command line: one subcommand per job, each taking a source and an output folder."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import replace
from functools import partial
from pathlib import Path
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tablewright.operators.columns import MissingColumnsError
from tablewright.plans import cleaner, figures
from tablewright.plans.complaints import encoded, incremental, ragged, warehouse
from tablewright.plans.conversion import books, documents, export, users
from tablewright.plans.debt import (
    agencies,
    amounts,
    cases,
    countries,
    facts,
    progress,
    snapshot,
)
from tablewright.plans.debt.tables import SCHEMAS, DebtTables
from tablewright.plans.survey import (
    behavior,
    cycles,
    diabetes,
    exploration,
    sleep,
    sleep_models,
)
from tablewright.plans.survey.figures import write_study_figures
from tablewright.plans.survey.source import read_survey
from tablewright.session import build_session, sized_shuffles
from tablewright.sources import json_files
from tablewright.sources.csv_files import read_csv, write_csv, write_reports
from tablewright.sources.csv_records import UTF8, UnreadableCsvError
from tablewright.sources.databases import Database, DatabaseWarehouse
from tablewright.sources.deliveries import LandingZone
from tablewright.sources.filesystem import get_total_bytes
from tablewright.sources.sql_dump import MalformedDumpError
from tablewright.sources.tables import Warehouse
from tablewright.sources.text_files import list_documents
from tablewright.streaming import status_log
from tablewright.streaming.books import convert_catalogs
from tablewright.streaming.complaints import count_complaints
from tablewright.streaming.survey import profile_columns, track_respondents
from tablewright.workspace import step

NAME_KINDS = ("country", "type", "currency")
CLEANING_OPTIONS = (
    "min_ratio",
    "mixed_dates",
    "null_tokens",
    "max_null_share",
    "fence_factor",
)

OPTIONS = {
    "--encoding": {
        "default": UTF8,
        "help": "the encoding of the CSV files; any byte that is not in it is an error",
    },
    "--also": {
        "nargs": 2,
        "action": "append",
        "metavar": ("PATH", "ENCODING"),
        "help": "a further delivery",
    },
    "--set-aside": {
        "action": "store_true",
        "help": "report an unreadable delivery and load the others",
    },
    "--codebook": {"help": "a headed CSV file of column names and their descriptions"},
    "--envelope": {
        "help": "the key under which a JSON object holds its array of records"
    },
    "--key": {
        "action": "append",
        "default": [],
        "help": "a column that identifies rows and is not cleaned",
    },
    "--min-ratio": {
        "type": float,
        "help": "the share of cells that must be dates or numbers for their column to be",
    },
    "--ignore-missing": {
        "action": "store_true",
        "help": "leave missing cells out of that share",
    },
    "--mixed-dates": {
        "action": "store_true",
        "help": "guess each date's form where no one layout prevails",
    },
    "--null-token": {
        "action": "append",
        "dest": "null_tokens",
        "help": "a word for no answer, instead of the usual",
    },
    "--max-null-share": {
        "type": float,
        "help": "drop the columns with a larger share of nulls",
    },
    "--fence-factor": {
        "type": float,
        "help": "cap numbers this many interquartile ranges beyond the quartiles",
    },
    "--sleep": {"required": True, "help": "the written sleep cohort"},
    "--diabetes": {"required": True, "help": "the written diabetes view"},
    "--names": {
        "nargs": 3,
        "metavar": NAME_KINDS,
        "help": "the tables of these names, if they are not in catalogos",
    },
    "--by": {"required": True, "help": "the column whose classes are compared"},
    "--measure": {
        "action": "append",
        "default": [],
        "help": "a numeric column to show; by default all that vary",
    },
    "--bins": {
        "type": int,
        "help": "the number of histogram bins; by default chosen from the data",
    },
    "--schema": {
        "default": "tablewright",
        "help": "the catalog schema that gets the tables",
    },
    "--keep-going": {
        "action": "store_true",
        "help": "load the other tables when one fails",
    },
    "--connection": {
        "help": "a local JSON file of JDBC properties, such as user and password"
    },
    "--layout": {
        "choices": json_files.LAYOUTS,
        "default": "compact",
        "help": "how the JSON is laid out",
    },
    "--label": {
        "default": DebtTables.agency_label,
        "help": "the column that names an agency",
    },
    "--balance": {
        "action": "store_true",
        "help": "redraw the smaller class of the training rows",
    },
    "--model": {"required": True, "help": "the folder that train-screening wrote"},
    "--number": {
        "type": int,
        "required": True,
        "help": "the delivery's number; one that was merged is skipped",
    },
    "--name": {"default": "rows", "help": "the name of the files and of the XML root"},
    "--row-tag": {"default": "row", "help": "the XML element of one row"},
    "--columns": {
        "required": True,
        "help": "the schema of the arriving files, such as 'id bigint, age string'",
    },
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "the format of the arriving files",
    },
    "--tables": {
        "required": True,
        "help": "the folder of the other collections tables",
    },
    "--every": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}


class JobContext(argparse.Namespace):
    """Parsed CLI arguments and the SparkSession, with helpers for accessing a job's sources and sinks."""

    spark: SparkSession
    source: str
    output: str

    @property
    def debts(self) -> DebtTables:
        name_tables = dict(zip(NAME_KINDS, getattr(self, "names", None) or ()))
        return replace(
            DebtTables.in_folder(self.spark, self.source), name_tables=name_tables
        )

    @property
    def warehouse(self) -> Warehouse:
        return Warehouse(self.spark, self.schema, self.output)

    def database(self, url: str) -> Database | None:
        """Return a ``Database`` for ``url``, or None if it is not a JDBC URL."""
        properties = (
            json.loads(Path(self.connection).read_text()) if self.connection else {}
        )
        return Database(url, properties) if url.startswith("jdbc:") else None

    def read(self, reader: Callable[..., DataFrame]) -> DataFrame:
        return reader(
            self.spark,
            self.source,
            **({"encoding": self.encoding} if "encoding" in self else {}),
        )


class Job(NamedTuple):
    """A subcommand definition: its help summary, runner and supported ``OPTIONS``."""

    summary: str
    run: Callable[[JobContext], Any]
    options: Sequence[str] = ()


def _path_runner(
    job: Callable[[SparkSession, str, str], Any],
) -> Callable[[JobContext], Any]:
    return lambda call: job(call.spark, call.source, call.output)


def _dataframe_runner(
    job: Callable[[DataFrame, str], Any], reader: Callable[..., DataFrame]
) -> Callable[[JobContext], Any]:
    return lambda call: job(call.read(reader), call.output)


def _debts_runner(job: Callable[[DebtTables, str], Any]) -> Callable[[JobContext], Any]:
    return lambda call: job(call.debts, call.output)


def _streaming_job(summary: str, job: Callable[..., StreamingQuery]) -> Job:
    def run(call: JobContext) -> None:
        job(
            call.spark,
            LandingZone(call.source, call.columns, call.format),
            call.output,
            call.every,
        ).awaitTermination()

    return Job(summary, run, ["--columns", "--format", "--every"])


def _log_streaming_job(summary: str, job: Callable[..., StreamingQuery]) -> Job:
    def run(call: JobContext) -> None:
        landing_zone = LandingZone(call.source, SCHEMAS["bitacora"], call.format)
        job(
            DebtTables.in_folder(call.spark, call.tables),
            landing_zone,
            call.output,
            call.every,
        ).awaitTermination()

    return Job(summary, run, ["--tables", "--format", "--every"])


def _clean(call: JobContext) -> None:
    overrides = {
        name: getattr(call, name)
        for name in CLEANING_OPTIONS
        if getattr(call, name) is not None
    }
    rules = cleaner.CleaningRules(count_missing=not call.ignore_missing, **overrides)
    cleaner.clean_csv(
        call.spark, call.source, call.output, call.key, rules, call.encoding
    )


def _case_progress(call: JobContext) -> None:
    reports = {
        "transitions": progress.transitions,
        "recovery_curves": progress.recovery_curves,
    }
    write_reports(
        call.spark,
        call.output,
        {name: partial(report, call.debts) for name, report in reports.items()},
    )


def _exit_on_load_failure(result: snapshot.LoadResult) -> None:
    if result.failed:
        raise SystemExit(f"Not loaded: {', '.join(result.failed)}")


def _load_collections(call: JobContext) -> None:
    _exit_on_load_failure(
        snapshot.load_snapshot(
            call.database(call.source) or call.source, call.warehouse, call.keep_going
        )
    )


def _load_complaints(call: JobContext) -> None:
    database = call.database(call.output)
    target = DatabaseWarehouse(call.spark, database) if database else call.warehouse
    warehouse.load_csv(call.source, target, call.encoding)


def _load_deliveries(call: JobContext) -> None:
    deliveries = [
        encoded.Delivery(*spec)
        for spec in [(call.source, call.encoding), *(call.also or ())]
    ]
    encoded.load_deliveries(deliveries, call.warehouse, call.set_aside)


def _merge_complaints(call: JobContext) -> None:
    incremental.IncrementalStarSchema(call.spark, call.output).merge_csv(
        call.source, call.number, call.encoding
    )


def _explore(call: JobContext) -> None:
    exploration.explore_csv(
        call.spark,
        call.source,
        call.output,
        codebook=call.codebook,
        encoding=call.encoding,
    )


def _compare_cycles(call: JobContext) -> None:
    if not call.codebook:
        raise SystemExit("compare-cycles needs a --codebook")
    cycles.write_cycle_report(
        call.spark, call.source, call.codebook, call.output, call.encoding
    )


def _stream_books(call: JobContext) -> None:
    convert_catalogs(
        call.spark, LandingZone.of_documents(call.source), call.output, call.every
    ).awaitTermination()


def _score_screening(call: JobContext) -> None:
    write_csv(
        diabetes.score_survey(call.read(read_survey), call.model),
        f"{call.output}/scores.csv",
    )


JOBS = {
    "clean": Job(
        "type, fill, deduplicate and cap any headed CSV",
        _clean,
        [
            "--encoding",
            "--key",
            "--min-ratio",
            "--ignore-missing",
            "--mixed-dates",
            "--null-token",
        ]
        + ["--max-null-share", "--fence-factor"],
    ),
    "explore": Job(
        "profile the columns of the survey CSV", _explore, ["--codebook", "--encoding"]
    ),
    "compare-cycles": Job(
        "report how the columns of the survey CSV differ between cycles",
        _compare_cycles,
        ["--codebook", "--encoding"],
    ),
    "figures": Job(
        "write the tables behind the usual figures of any headed CSV",
        lambda call: figures.write_figure_tables(
            call.read(read_csv), call.output, call.by, call.measure, call.bins
        ),
        ["--by", "--measure", "--bins", "--encoding"],
    ),
    "behavior-cohort": Job(
        "build the behaviour cohort from the survey CSV",
        _path_runner(behavior.write_cohort),
    ),
    "behavior-models": Job(
        "analyse a written behaviour cohort", _path_runner(behavior.analyse_cohort)
    ),
    "sleep-cohort": Job(
        "build the sleep cohort from the survey CSV", _path_runner(sleep.write_cohort)
    ),
    "sleep-features": Job(
        "derive the model-ready view of a written sleep cohort",
        _dataframe_runner(sleep_models.write_feature_view, sleep.read_cohort),
    ),
    "sleep-model": Job(
        "analyse a written sleep cohort",
        _dataframe_runner(sleep_models.analyse_cohort, sleep.read_cohort),
    ),
    "sleep-burden": Job(
        "classify high burden in a written sleep cohort",
        _dataframe_runner(sleep_models.classify_burden, sleep.read_cohort),
    ),
    "sleep-segments": Job(
        "segment a written sleep cohort",
        _dataframe_runner(sleep_models.segment_cohort, sleep.read_cohort),
    ),
    "diabetes-features": Job(
        "build the diabetes view from the survey CSV", _path_runner(diabetes.write_view)
    ),
    "diabetes-model": Job(
        "analyse a written diabetes view",
        lambda call: diabetes.analyse_view(
            call.read(diabetes.read_view), call.output, call.balance
        ),
        ["--balance"],
    ),
    "diabetes-compare": Job(
        "compare three classifiers on a written diabetes view",
        _dataframe_runner(diabetes.compare_models, diabetes.read_view),
    ),
    "train-screening": Job(
        "store a diabetes model of the survey CSV's first cycle",
        _dataframe_runner(diabetes.train_screening_model, read_survey),
    ),
    "score-screening": Job(
        "score a survey CSV by a stored model", _score_screening, ["--model"]
    ),
    "study-figures": Job(
        "write the tables behind the studies' curves and plots; the source is the written behaviour cohort",
        lambda call: write_study_figures(
            call.spark, call.source, call.sleep, call.diabetes, call.output
        ),
        ["--sleep", "--diabetes"],
    ),
    "load-collections": Job(
        "load the collections tables from a Parquet folder or a JDBC address",
        _load_collections,
        ["--schema", "--keep-going", "--connection"],
    ),
    "restore-dump": Job(
        "restore the tables of a plain SQL dump, without a database",
        lambda call: _exit_on_load_failure(
            snapshot.restore_dump(call.source, call.warehouse, call.keep_going)
        ),
        ["--schema", "--keep-going"],
    ),
    "country-reports": Job(
        "write the three debtor-country reports",
        _debts_runner(countries.write_country_reports),
        ["--names"],
    ),
    "agency-report": Job(
        "write the agency efficiency report",
        lambda call: agencies.write_agency_report(
            replace(call.debts, agency_label=call.label), call.output
        ),
        ["--label"],
    ),
    "case-ledger": Job(
        "export every case as JSON",
        lambda call: cases.write_ledger(call.debts, call.output, call.layout),
        ["--layout", "--names"],
    ),
    "case-progress": Job(
        "write the status transitions and each agency's recovery curve", _case_progress
    ),
    "component-facts": Job(
        "store every component with its type, currency and countries",
        lambda call: facts.store_component_facts(call.debts, call.warehouse),
        ["--schema", "--names"],
    ),
    "case-features": Job(
        "store one row per case",
        lambda call: cases.store_features(call.debts, call.warehouse),
        ["--schema"],
    ),
    "sorted-components": Job(
        "export all components in one order",
        _debts_runner(amounts.write_sorted_components),
        ["--names"],
    ),
    "load-complaints": Job(
        "load the complaints CSV into a star schema, in a folder or at a JDBC address",
        _load_complaints,
        ["--schema", "--connection", "--encoding"],
    ),
    "load-deliveries": Job(
        "load CSV deliveries that each have their own encoding and line ends",
        _load_deliveries,
        ["--schema", "--encoding", "--also", "--set-aside"],
    ),
    "load-ragged": Job(
        "load CSV files with columns in any order, padding short records and setting overlong ones aside",
        lambda call: ragged.load_ragged_csv(call.source, call.warehouse, call.encoding),
        ["--schema", "--encoding"],
    ),
    "merge-complaints": Job(
        "merge one CSV delivery into a stored star schema",
        _merge_complaints,
        ["--number", "--encoding"],
    ),
    "convert-documents": Job(
        "convert JSON and XML documents of any size to CSV",
        lambda call: documents.convert_documents(
            call.spark, [call.source], call.output, call.row_tag, call.envelope
        ),
        ["--row-tag", "--envelope"],
    ),
    "convert-users": Job(
        "convert JSON user files",
        _dataframe_runner(users.convert_users, list_documents),
    ),
    "convert-books": Job(
        "convert XML book catalogs",
        _dataframe_runner(books.convert_books, list_documents),
    ),
    "export": Job(
        "export a Parquet table as CSV, JSON and XML",
        lambda call: export.export_table(
            call.spark.read.parquet(call.source), call.output, call.name, call.row_tag
        ),
        ["--name", "--row-tag"],
    ),
    "stream-complaints": _streaming_job(
        "count arriving complaints by product and channel", count_complaints
    ),
    "stream-respondents": _streaming_job(
        "keep each respondent's first row", track_respondents
    ),
    "stream-profile": _streaming_job(
        "keep a profile of the arriving survey's columns", profile_columns
    ),
    "stream-books": Job(
        "convert arriving XML book catalogs", _stream_books, ["--every"]
    ),
    "stream-cases": _log_streaming_job(
        "track each case's status from the arriving log", status_log.track_cases
    ),
    "stream-agencies": _log_streaming_job(
        "track each agency's closing time", status_log.track_closing_times
    ),
    "stream-months": _log_streaming_job(
        "count log entries and cases by month", status_log.count_by_month
    ),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per entry in ``JOBS``."""
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.summary, description=job.summary
        )
        subparser.add_argument("source", help="the input file, folder or address")
        subparser.add_argument(
            "output", help="the folder in which the job's own outputs are replaced"
        )
        for option in job.options:
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit status."""
    context = build_parser().parse_args(argv, namespace=JobContext())
    job = JOBS[context.job]
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    context.spark = SparkSession.getActiveSession() or build_session(
        f"tablewright {context.job}"
    )
    # A JDBC source has no file size, and a stream's volume cannot be estimated from its first files.
    size_known = not context.source.startswith("jdbc:") and "--every" not in job.options
    try:
        shuffle_sizing = (
            sized_shuffles(
                context.spark, get_total_bytes(context.spark, context.source)
            )
            if size_known
            else nullcontext()
        )
        with shuffle_sizing, step(context.spark):
            job.run(context)
    except (
        FileNotFoundError,
        MissingColumnsError,
        UnreadableCsvError,
        MalformedDumpError,
    ) as error:
        print(error, file=sys.stderr)
        return 1
    return 0
