"""The command line: `python -m cardrisk COMMAND`, or this package's `__main__.py` under spark-submit."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import fields, replace

from pyspark.sql import SparkSession

from cardrisk.catalog import get_named_queries
from cardrisk.features.shares import CUTOFF_DAY
from cardrisk.features.table import FeatureSettings
from cardrisk.modeling.boosting import load_stages
from cardrisk.modeling.inputs import ModelInputs
from cardrisk.modeling.model import ModelStore
from cardrisk.modeling.stages import best_stage
from cardrisk.modeling.trees import BoostingSettings
from cardrisk.plans.build import build_feature_tables
from cardrisk.plans.detect import detect_fraud
from cardrisk.plans.history import FeaturedHistory
from cardrisk.plans.ingest import Intake
from cardrisk.plans.predict import predict_from_ingest_store
from cardrisk.plans.score import score_table
from cardrisk.plans.service import DecisionLog, score_delivery
from cardrisk.plans.train import train_and_save
from cardrisk.schema import TABLE_TYPES, to_ddl
from cardrisk.session import create_session
from cardrisk.sources.csv_files import Batch, CsvFormat, predictions_path
from cardrisk.sources.store import Versions


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("cardrisk").setLevel(logging.INFO)
    if options.run is _list:
        _list()
    else:
        options.run(
            create_session(
                options.master, dict(setting.split("=", 1) for setting in options.conf)
            ),
            options,
        )


def _features(spark: SparkSession, options: argparse.Namespace) -> None:
    """Build the training and scoring feature tables from CSV batches and a key template."""
    how = {
        "layout": _build_csv_format(options),
        "settings": _build_feature_settings(options),
        "strict": options.strict,
    }
    tables = build_feature_tables(
        spark, _build_batches(options), options.template, options.output, **how
    )
    print(tables.path("training"), tables.path("scoring"), sep="\n")


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    """Train a model on a stored training table, tune its threshold and save both. A stopped fit is continued."""
    store = ModelStore(spark, options.model)
    train_and_save(
        spark.read.parquet(options.table),
        store,
        _build_boosting_settings(options),
        _build_model_inputs(options),
    )
    saved = store.describe()
    print(
        f"threshold {saved['threshold']!r}",
        *[f"{name} {value}" for name, value in saved["metrics"].items()],
        sep="\n",
    )


def _progress(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show how far the running, stopped or last fit of a model has come."""
    stages = load_stages(spark, ModelStore(spark, options.model).progress_dir)
    if not stages:
        raise SystemExit(f"no fit has finished a leg in {options.model}")
    for name, stage in (("last", stages[-1]), ("best", best_stage(stages))):
        print(f"{name} round {stage.trees} holdout F1 {stage.f1:.4f}")


def _score(spark: SparkSession, options: argparse.Namespace) -> None:
    """Score a stored scoring table with a saved model and write one prediction per requested key."""
    paths = (options.model, options.table, options.template, options.output)
    print(
        score_table(
            spark,
            *paths,
            options.threshold,
            layout=_build_csv_format(options),
            single_file=options.single_file,
        ).path
    )


def _detect(spark: SparkSession, options: argparse.Namespace) -> None:
    """Do all three in one run, which resumes after a stop."""
    detect_fraud(
        spark,
        _build_batches(options),
        options.template,
        options.output,
        layout=_build_csv_format(options),
        features=_build_feature_settings(options),
        boosting=_build_boosting_settings(options),
        inputs=_build_model_inputs(options),
        strict=options.strict,
        single_file=options.single_file,
    )
    print(predictions_path(spark, f"{options.output}/predictions"))


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load CSV files of doubtful quality, quarantine their bad lines and, on request, build the feature tables."""
    intake = Intake(spark, options.output)
    intake.load_files(options.files)
    intake.report.read().orderBy("file_id").show()
    if options.features:
        tables = intake.build_features(options.features)
        print(tables.path("training"), tables.path("scoring"), sep="\n")


def _predict(spark: SparkSession, options: argparse.Namespace) -> None:
    """Load such files, train on the labelled ones with all their extra columns, and predict the others."""
    intake = Intake(spark, options.output)
    intake.load_files(options.files)
    predict_from_ingest_store(intake, options.output, _build_boosting_settings(options))
    print(predictions_path(spark, f"{options.output}/predictions"))


def _deliver(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge one delivery of the feed into a stored history, score it with a saved model and log the decisions."""
    history = FeaturedHistory(spark, options.history)
    if not history.exists():
        if not options.start_from:
            raise SystemExit(
                f"there is no history in {options.history} yet; give --start-from"
            )
        history.create(
            spark.read.schema(to_ddl(TABLE_TYPES["card_txns"])).parquet(
                options.start_from
            )
        )
    feed = spark.read.schema(to_ddl(TABLE_TYPES["txn_feed"])).parquet(options.feed)
    models = ModelStore(spark, options.model)
    log = DecisionLog(spark, options.log)
    print(score_delivery(models, history, log, options.number, feed))


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query over a folder of Parquet tables."""
    query = get_named_queries()[options.name]
    if options.keep and "output_dir" not in inspect.signature(query).parameters:
        raise SystemExit(f"{options.name} stores nothing that --keep could keep")
    result = query(
        spark, options.data, **({"output_dir": options.keep} if options.keep else {})
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _superseded(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the subfolders of a stored table that it no longer needs. Nothing is removed."""
    for path in Versions(spark, options.folder).superseded():
        print(path)


def _list() -> None:
    """List the named queries."""
    for name, query in sorted(get_named_queries().items()):
        print(f"{name:30}{inspect.getdoc(query).splitlines()[0]}")


def _build_batches(options: argparse.Namespace) -> list[Batch]:
    paths = [*options.labelled, *options.unlabelled]
    return [
        Batch(number, path, number < len(options.labelled))
        for number, path in enumerate(paths)
    ]


def _build_csv_format(options: argparse.Namespace) -> CsvFormat:
    return CsvFormat(order_column=options.order_column, multiline=options.multiline)


def _build_feature_settings(options: argparse.Namespace) -> FeatureSettings:
    return FeatureSettings(options.cutoff_day, options.merchant_count_from_mcc)


def _build_boosting_settings(options: argparse.Namespace) -> BoostingSettings:
    return BoostingSettings(
        **{
            setting.name: getattr(options, setting.name)
            for setting in fields(BoostingSettings)
        }
    )


def _build_model_inputs(options: argparse.Namespace) -> ModelInputs:
    inputs = ModelInputs().with_crosses(name.split("+") for name in options.categorical)
    return replace(
        inputs, numeric=tuple(dict.fromkeys([*inputs.numeric, *options.numeric]))
    ).without(options.without)


def _build_parser() -> argparse.ArgumentParser:
    session, template, batches, trees, inputs, delivery = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    session.add_argument("--master", help="Spark master, unless spark-submit gives one")
    session.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )

    template.add_argument(
        "--template",
        required=True,
        help="CSV with the keys to predict, in output order",
    )
    template.add_argument(
        "--order-column",
        help="column that gives the input order, instead of the line order",
    )
    template.add_argument(
        "--multiline", action="store_true", help="quoted fields may hold line breaks"
    )

    batches.add_argument(
        "--labelled",
        nargs="+",
        required=True,
        metavar="PATH",
        help="batches to train on, oldest first",
    )
    batches.add_argument(
        "--unlabelled", nargs="*", default=[], metavar="PATH", help="later batches"
    )
    batches.add_argument(
        "--strict",
        action="store_true",
        help="stop on repeated keys, bad times and bad numbers",
    )
    batches.add_argument(
        "--cutoff-day",
        type=int,
        default=CUTOFF_DAY,
        help="last day of the earlier share period",
    )
    batches.add_argument(
        "--merchant-count-from-mcc",
        action="store_true",
        help="count merchant use by category",
    )

    for setting in fields(BoostingSettings):
        flag = f"--{setting.name.replace('_', '-')}"
        how = (
            {"action": argparse.BooleanOptionalAction}
            if setting.type is bool
            else {"type": setting.type}
        )
        trees.add_argument(
            flag, **how, default=setting.default, help="default: %(default)s"
        )
    inputs.add_argument(
        "--categorical",
        nargs="*",
        default=[],
        metavar="A[+B]",
        help="more categorical inputs",
    )
    inputs.add_argument(
        "--numeric", nargs="*", default=[], metavar="COLUMN", help="more numeric inputs"
    )
    inputs.add_argument(
        "--without", nargs="*", default=[], metavar="INPUT", help="inputs to leave out"
    )

    delivery.add_argument(
        "--single-file", action="store_true", help="write the predictions as one file"
    )

    parser = argparse.ArgumentParser(
        prog="cardrisk", description="Card fraud analytics on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run, *parents: argparse.ArgumentParser, **paths: str
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"),
            parents=parents,
            help=run.__doc__,
            description=run.__doc__,
        )
        added.set_defaults(run=run)
        for name, meaning in paths.items():
            added.add_argument(f"--{name}", required=True, help=meaning)
        return added

    command(
        _features, session, batches, template, output="folder for the feature tables"
    )
    command(
        _train,
        session,
        trees,
        inputs,
        table="the training table",
        model="folder for the model",
    )
    command(_progress, session, model="folder of the model")
    score = command(
        _score,
        session,
        template,
        delivery,
        table="the scoring table",
        model="the model",
        output="folder for the predictions",
    )
    score.add_argument(
        "--threshold", type=float, help="default: the model's tuned threshold"
    )
    command(
        _detect,
        session,
        batches,
        template,
        trees,
        inputs,
        delivery,
        output="folder for all that the run makes",
    )
    ingest = command(
        _ingest,
        session,
        files="a file, folder or glob pattern",
        output="folder for the loaded lines",
    )
    ingest.add_argument("--features", help="folder for the feature tables")
    command(
        _predict,
        session,
        trees,
        files="a file, folder or glob pattern",
        output="folder for all that it makes",
    )
    deliver = command(
        _deliver,
        session,
        model="the model",
        history="folder of the history with its features",
        feed="the delivery, as Parquet with the columns of txn_feed",
        log="folder for the decisions and predictions",
    )
    deliver.add_argument(
        "--number", type=int, required=True, help="the delivery's number"
    )
    deliver.add_argument(
        "--start-from",
        help="Parquet with the columns of card_txns, if there is no history yet",
    )
    query = command(_query, session, data="folder with the tables as NAME.parquet")
    query.add_argument(
        "name",
        choices=sorted(get_named_queries()),
        metavar="NAME",
        help="see the list command",
    )
    query.add_argument(
        "--output",
        help="new folder for the result as Parquet; default: show its first rows",
    )
    query.add_argument(
        "--keep",
        help="folder for the tables, models and checkpoints that the query stores",
    )
    command(_superseded, session, folder="a folder that holds a _commits folder")
    command(_list)
    return parser
