"""Load, check and report on immune-cell counts with Apache Spark."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cytotally.errors import PublicationConflict, SheetError, StoreDamaged
from cytotally.jobs.audit import Limits
from cytotally.jobs.load import ensure_loaded, load_csv, merge_sheet, refused_files
from cytotally.jobs.load_files import load_folder
from cytotally.jobs.report import (
    ReportSettings,
    findings_first,
    report_folder,
    write_report,
)
from cytotally.operators.frequencies import analysis_view
from cytotally.operators.picks import frequencies_for_samples
from cytotally.operators.summaries import row_counts
from cytotally.plans.catalog import all_queries
from cytotally.schema import POPULATIONS, Study, sheet_fields
from cytotally.session import start_session
from cytotally.sources.csv_files import read_sheet, write_csv
from cytotally.sources.csv_records import CsvFiles
from cytotally.sources.lines import require_ascii_superset
from cytotally.sources.store import StudyStore, open_study
from cytotally.sources.tables import small_table, stream_table
from cytotally.streaming.alerts import OutlierAlerts, SubjectConflicts
from cytotally.streaming.ingest import LatestSamples, SampleFrequencies, SheetIngest
from cytotally.streaming.job import StreamJob
from cytotally.streaming.monitors import (
    DailyIntakeMonitor,
    EnrolmentMonitor,
    ResponderComparisonMonitor,
)

# Job name -> (job class, input table, optional function returning the study DataFrames it needs).
_STREAM_JOBS: dict[
    str, tuple[type[StreamJob], str, Callable[[Study], list[DataFrame]] | None]
] = {
    "ingest": (SheetIngest, "sheet_rows", None),
    "latest": (LatestSamples, "sheet_rows", None),
    "intake": (DailyIntakeMonitor, "sheet_rows", None),
    "comparison": (ResponderComparisonMonitor, "sheet_rows", None),
    "conflicts": (SubjectConflicts, "sheet_rows", None),
    "outliers": (OutlierAlerts, "sheet_rows", lambda study: [analysis_view(study)]),
    "frequencies": (
        SampleFrequencies,
        "cell_counts",
        lambda study: [study.cell_populations],
    ),
    "enrolment": (
        EnrolmentMonitor,
        "samples",
        lambda study: [study.subjects, study.projects],
    ),
}

_ARGUMENTS = {
    "sheets": {"help": "a CSV file, a folder of them, or a glob"},
    "store": {"help": "the folder of the stored study"},
    "output": {"help": "the folder for the report"},
    "name": {
        "choices": list(all_queries()),
        "metavar": "name",
        "help": "one of %(choices)s",
    },
    "data": {"help": "a store, or a folder of <table>.parquet"},
    "job": {"choices": list(_STREAM_JOBS)},
    "inbox": {"help": "the folder in which Parquet files arrive"},
    "folder": {"help": "the folder for the job's progress and output"},
    "number": {
        "type": int,
        "help": "a version's number, as the versions command shows it",
    },
    "keep": {"type": int, "help": "how many of the newest versions stay readable"},
    "samples": {"nargs": "*", "help": "sample ids; without any, all samples"},
    "--populations": {
        "nargs": "+",
        "default": POPULATIONS,
        "help": "the columns with counts",
    },
    "--order-by": {
        "help": "a column of unique numbers that gives the order of the rows"
    },
    "--fallback-encoding": {
        "type": require_ascii_superset,
        "help": "how to read files that are not UTF-8, such as cp1252; else they are refused",
    },
    "--quarantine": {
        "action": "store_true",
        "help": "set faulty rows aside and load the rest",
    },
    "--if-empty": {
        "action": "store_true",
        "help": "leave a store that is whole and has counts",
    },
    "--allow-empty": {
        "action": "store_true",
        "help": "let a load without samples replace a study",
    },
    "--max-set-aside": {
        "type": float,
        "default": 1.0,
        "help": "the share of rows that may fail",
    },
    "--max-shrinkage": {
        "type": float,
        "default": 1.0,
        "help": "the share of samples that may go",
    },
    "--buckets": {"type": int, "help": "the buckets of samples and counts; 0 for none"},
    "--lengths-only": {
        "action": "store_true",
        "help": "compare lengths, and read no data file",
    },
    "--output": {
        "help": "a folder for the result as CSV, and for what the query writes"
    },
    "--store": {"help": "the folder of the stored study, for the jobs that need one"},
    "--shards": {
        "type": int,
        "default": 0,
        "help": "for a comparison of large batches: about a thousandth of the expected samples",
    },
    "--every": {"help": 'keep running at this interval, such as "1 minute"'},
}


def _load(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate CSV sheets and store them as a study, replacing the previous one."""
    store = StudyStore(spark, args.store, buckets=args.buckets)
    limits = Limits(args.max_set_aside, args.max_shrinkage, args.allow_empty)
    read_files = partial(CsvFiles, spark, args.sheets, args.fallback_encoding)

    def load_study(files: CsvFiles, target_store: StudyStore) -> Study:
        study = load_csv(
            files,
            target_store,
            args.populations,
            args.quarantine,
            args.order_by,
            limits,
        )
        if (
            args.quarantine
            and not (rejected_df := refused_files(target_store)).isEmpty()
        ):
            rejected_df.select("status", "message").show(args.show, truncate=False)
        return study

    if args.if_empty:
        ensure_loaded(store, read_files, load_study)
    else:
        load_study(read_files(), store)
    quarantine_df = store.quarantine()
    return row_counts(
        store.read().tables() | ({"quarantine": quarantine_df} if quarantine_df else {})
    )


def _load_files(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store each valid CSV file as a separate study and report why the others were rejected."""
    limits = Limits(max_shrinkage=args.max_shrinkage, allow_empty=args.allow_empty)
    encoding = args.fallback_encoding
    report_df = load_folder(
        spark, args.sheets, args.store, args.populations, limits, encoding
    )
    return report_df.orderBy(report_df["status"] == "loaded", "file_name")


def _merge(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge new and corrected samples into the stored study."""
    fields = sheet_fields(args.populations)
    sheet = read_sheet(
        spark, args.sheets, fields, args.order_by, args.fallback_encoding
    )
    actions_df = merge_sheet(sheet, StudyStore(spark, args.store), args.populations)
    return actions_df.groupBy("action").count()


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the frequency, comparison, box plot, baseline and summary tables of a study."""
    summary_df = write_report(
        spark, args.store, args.output, ReportSettings(args.populations)
    )
    print(f"The report is in {report_folder(spark, args.output)}")
    return findings_first(summary_df)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a study and write its report."""
    _load(spark, args)
    return _report(spark, args)


def _frequencies(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show cell population frequencies for the selected samples."""
    return frequencies_for_samples(open_study(spark, args.store), args.samples)


def _verify(spark: SparkSession, args: Namespace) -> DataFrame:
    """Verify the current study's data files and list any that are missing or corrupt."""
    store = StudyStore(spark, args.store)
    read_bytes = not args.lengths_only
    table_status_df = store.verify(read_bytes=read_bytes)
    if corrupt_tables := [
        row.table_name for row in table_status_df.where("status != 'intact'").collect()
    ]:
        failed_files_df = store.check_files(read_bytes=read_bytes).where(
            "status != 'intact'"
        )
        failed_files_df.orderBy("table_name", "file").show(args.show, truncate=False)
        raise StoreDamaged(
            f"{', '.join(corrupt_tables)}: not whole. Recover, or load the study again."
        )
    return table_status_df


def _versions(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the versions of a store, newest first."""
    return (
        StudyStore(spark, args.store).history().orderBy("version_no", ascending=False)
    )


def _rollback(spark: SparkSession, args: Namespace) -> DataFrame:
    """Roll back to an earlier version."""
    return row_counts(StudyStore(spark, args.store).switch_to(args.number).tables())


def _recover(spark: SparkSession, args: Namespace) -> DataFrame:
    """Restore the latest intact version if the current one is corrupt."""
    StudyStore(spark, args.store).recover()
    return _versions(spark, args)


def _expire(spark: SparkSession, args: Namespace) -> DataFrame:
    """Expire old versions and unfinished loads, and list the folders that can then be deleted."""
    cleanup = StudyStore(spark, args.store).expire(args.keep)
    folders = [
        (folder, state) for state, paths in asdict(cleanup).items() for folder in paths
    ]
    return small_table(spark, folders, "expired_folder string, state string")


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query."""
    query = all_queries()[args.name]
    writes_output = "output" in inspect.signature(query).parameters
    result_df = (
        query(spark, args.data, args.output)
        if writes_output
        else query(spark, args.data)
    )
    return write_csv(result_df, args.output, "result") if args.output else result_df


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run or resume a streaming job."""
    make_job, table_name, get_static_inputs = _STREAM_JOBS[args.job]
    if get_static_inputs and not args.store:
        raise FileNotFoundError(
            f"The {args.job} job needs a stored study; give --store."
        )
    if make_job is ResponderComparisonMonitor:
        make_job = partial(make_job, n_shards=args.shards)
    job = make_job(
        spark,
        args.folder,
        *(
            get_static_inputs(open_study(spark, args.store))
            if get_static_inputs
            else []
        ),
    )
    job.start(
        stream_table(spark, args.inbox, table_name), args.every
    ).awaitTermination()
    return job.result()


_SHEET_OPTIONS = ("--populations", "--order-by", "--fallback-encoding")
_LOAD_OPTIONS = (
    *_SHEET_OPTIONS,
    "--quarantine",
    "--if-empty",
    "--allow-empty",
    "--max-set-aside",
    "--max-shrinkage",
    "--buckets",
)
_FILE_OPTIONS = (
    "--populations",
    "--fallback-encoding",
    "--allow-empty",
    "--max-shrinkage",
)
_COMMANDS = {
    "load": (_load, "sheets", "store", *_LOAD_OPTIONS),
    "report": (_report, "store", "output", "--populations"),
    "run": (_run, "sheets", "store", "output", *_LOAD_OPTIONS),
    "merge": (_merge, "sheets", "store", *_SHEET_OPTIONS),
    "load-files": (_load_files, "sheets", "store", *_FILE_OPTIONS),
    "frequencies": (_frequencies, "store", "samples"),
    "verify": (_verify, "store", "--lengths-only"),
    "versions": (_versions, "store"),
    "rollback": (_rollback, "store", "number"),
    "recover": (_recover, "store"),
    "expire": (_expire, "store", "keep"),
    "query": (_query, "name", "data", "--output"),
    "stream": (_stream, "job", "inbox", "folder", "--store", "--every", "--shards"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cytotally", description=__doc__)
    parser.add_argument(
        "--show", type=int, default=250, help="rows to print; files hold them all"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, *arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(action=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if the input is missing or rejected."""
    args = _build_parser().parse_args(argv)
    try:
        args.action(start_session(), args).show(args.show, truncate=False)
    except (SheetError, FileNotFoundError, PublicationConflict) as error:
        print(f"cytotally: {error}", file=sys.stderr)
        return 1
    return 0
