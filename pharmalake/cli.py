"""The command line: load sources, run single jobs, build, export and publish marts, follow streams."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from pharmalake.directory.listings import LISTINGS, load_listings, use_loaded_listings
from pharmalake.households.persons import load_persons
from pharmalake.labels.documents import (
    list_label_bundles,
    list_label_folders,
    load_label_archives,
)
from pharmalake.operators.profile import profile_columns
from pharmalake.payers import release as plan_release
from pharmalake.plans.build import MART_FAMILIES, MARTS, WEEKLY_FAMILIES, build
from pharmalake.plans.catalog import (
    discover_jobs,
    discover_layouts,
    discover_models,
    discover_sheets,
)
from pharmalake.plans.export import EXPORTED_MARTS, export
from pharmalake.plans.lake import Lake
from pharmalake.plans.publish import publish_with_ancestors
from pharmalake.plans.refresh import refresh
from pharmalake.plans.views import run_sql
from pharmalake.pricing.acquisition import load_prices, read_price_files
from pharmalake.pricing.delivery import deliver_pricing
from pharmalake.pricing.updates import apply_release
from pharmalake.safety.recalls import load_reports
from pharmalake.session import build_session
from pharmalake.sources.fixed_width import parse_sas_input_fields
from pharmalake.sources.releases import load_files, load_release
from pharmalake.sources.text_files import (
    UTF_8,
    WINDOWS_1252,
    land_files,
    read_numbered_lines,
)
from pharmalake.streaming.inbox import Inbox
from pharmalake.streaming.labels import follow_label_updates
from pharmalake.streaming.prices import follow_price_releases
from pharmalake.streaming.recalls import follow_recall_reports
from pharmalake.terminology import release as terminology_release

FILE_SOURCES = "terminology drug-plans directory prices price-release recalls labels label-bundles".split()
STREAMS = {
    "prices": follow_price_releases,
    "labels": follow_label_updates,
    "recalls": follow_recall_reports,
}


def _run(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Run one job over the landed tables, and over what has been loaded into the warehouse."""
    job = discover_jobs()[args.job]
    now = datetime.now(UTC)
    offered = {
        "warehouse_dir": args.warehouse,
        "now": now,
        "today": now.date(),
        "run_date": now.date(),
    }
    accepted = inspect.signature(job).parameters
    return job(
        lake.spark,
        args.data,
        **{name: value for name, value in offered.items() if name in accepted},
    )


def _model(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Work out any one model from the loaded and the landed tables."""
    return use_loaded_listings(lake).get(discover_models()[args.model])


def _land(lake: Lake, args: argparse.Namespace) -> None:
    """Make downloaded text files a dataset's landed lines."""
    land_files(lake, args.path, args.dataset, args.charset, args.add)


def _load_text(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Replace the raw table of a delimited dataset or a sheet with the files of its new release."""
    sheet = discover_sheets().get(args.dataset)
    if sheet is None:
        return load_release(
            lake.warehouse, discover_layouts()[args.dataset], args.path, args.charset
        )
    return profile_columns(
        {
            sheet.dataset: load_files(
                lake.warehouse, sheet, args.path, args.charset
            ).get(sheet.table)
        }
    )


def _load(lake: Lake, args: argparse.Namespace) -> DataFrame | None:
    """Load a source's downloads into the warehouse."""
    match args.source:
        case "terminology":
            return terminology_release.load_release(lake, args.path)
        case "drug-plans":
            return plan_release.load_release(lake, args.path)
        case "directory":
            load_listings(lake, args.path, args.listings)
        case "prices":
            load_prices(lake, args.path)
        case "price-release":
            apply_release(lake.warehouse, read_price_files(lake.spark, args.path))
        case "recalls":
            load_reports(lake, args.path)
        case "labels":
            load_label_archives(lake, list_label_folders(lake.spark, args.path))
        case "label-bundles":
            load_label_archives(lake, list_label_bundles(lake.spark, args.path))
    return None


def _load_persons(lake: Lake, args: argparse.Namespace) -> None:
    """Load a year's file of persons, laid out as its SAS program says."""
    fields = parse_sas_input_fields(args.program.read_text(WINDOWS_1252))
    load_persons(
        lake, read_numbered_lines(lake.spark, args.path, "meps_persons"), fields
    )


def _build(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Build families of marts with everything they need."""
    return build(lake, args.families, run_id=args.run_id)


def _refresh(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Reload the stale sources and rebuild the marts that they feed."""
    return refresh(lake, datetime.now(UTC))


def _sql(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Answer a query that names tables, models and marts."""
    return run_sql(lake.warehouse, args.query, args.data)


def _deliver_pricing(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Build the pricing marts and replace their last delivery."""
    return deliver_pricing(use_loaded_listings(lake), args.to).groupBy("mart").count()


def _export(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Export built marts as CSV and Parquet."""
    return export(lake.warehouse, args.to, args.date, args.marts)


def _publish(lake: Lake, args: argparse.Namespace) -> DataFrame:
    """Rebuild and audit all marts and their ancestors, and publish the tables that hold data."""
    return publish_with_ancestors(
        use_loaded_listings(lake), args.to, list(MARTS.values())
    )


def _stream(lake: Lake, args: argparse.Namespace) -> None:
    """Take in the Parquet files that arrive in a folder."""
    STREAMS[args.source](
        lake.warehouse, Inbox(args.inbox, interval=args.interval)
    ).awaitTermination()


def _superseded(lake: Lake, args: argparse.Namespace) -> None:
    """Print the warehouse folders that no table needs any more."""
    print("\n".join(lake.warehouse.superseded()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("pharmalake", description=__doc__)
    commands = parser.add_subparsers(required=True, dest="name")
    commands.add_parser("list", help="List the jobs and the models.")

    def add(command: Callable, needs: str = "") -> Callable[..., argparse.Action]:
        sub = commands.add_parser(
            command.__name__.strip("_").replace("_", "-"), help=command.__doc__
        )
        sub.set_defaults(command=command)
        sub.add_argument(
            "--data", required=needs == "data", help="folder of landed tables"
        )
        sub.add_argument(
            "--warehouse", required=needs == "warehouse", help="folder of stored tables"
        )
        sub.add_argument(
            "--output",
            help="new folder for the result, as Parquet; otherwise its first rows are shown",
        )
        return sub.add_argument

    option = add(_run, needs="data")
    option("job", choices=discover_jobs(), metavar="job")

    option = add(_model)
    option("model", choices=discover_models(), metavar="model")

    option = add(_land, needs="data")
    option("dataset")
    option("path")
    option("--charset", choices=(UTF_8, WINDOWS_1252), default=UTF_8)
    option(
        "--add",
        action="store_true",
        help="keep the dataset's other files, as parts of the same release",
    )

    option = add(_load_text, needs="warehouse")
    option(
        "dataset", choices=[*discover_layouts(), *discover_sheets()], metavar="dataset"
    )
    option("path")
    option("--charset", choices=(UTF_8, WINDOWS_1252), default=UTF_8)

    option = add(_load, needs="warehouse")
    option("source", choices=FILE_SOURCES)
    option("path")
    option(
        "--listings",
        nargs="+",
        choices=LISTINGS,
        default=LISTINGS,
        help="which directories to load",
    )

    option = add(_load_persons, needs="warehouse")
    option("path")
    option("program", type=Path)

    option = add(_build, needs="warehouse")
    option("--families", nargs="+", choices=MART_FAMILIES, default=WEEKLY_FAMILIES)
    option(
        "--run-id", help="a new id starts over instead of resuming a build that stopped"
    )

    add(_refresh, needs="warehouse")

    option = add(_sql, needs="warehouse")
    option("query")

    option = add(_deliver_pricing, needs="warehouse")
    option("--to", required=True)

    option = add(_export, needs="warehouse")
    option("--to", required=True)
    option("--date", type=date.fromisoformat, default=datetime.now(UTC).date())
    option("--marts", nargs="+", default=EXPORTED_MARTS)

    option = add(_publish, needs="warehouse")
    option("--to", required=True)

    option = add(_stream, needs="warehouse")
    option("source", choices=STREAMS)
    option("inbox")
    option("--interval", help="keep polling this often, such as '10 minutes'")

    add(_superseded, needs="warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.name == "list":
        print(
            "Jobs",
            *(
                f"  {name:37}{job.__doc__.splitlines()[0]}"
                for name, job in discover_jobs().items()
            ),
            sep="\n",
        )
        print(
            "Models",
            *(
                f"  {name:37}{model.description}"
                for name, model in sorted(discover_models().items())
            ),
            sep="\n",
        )
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pharmalake").setLevel(logging.INFO)
    report = args.command(
        Lake(build_session(f"pharmalake {args.name}"), args.data, args.warehouse), args
    )
    if report is not None and args.output:
        report.write.parquet(args.output)
    elif report is not None:
        report.show(100, truncate=60)
