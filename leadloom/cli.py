"""Train lead models from ad logs, score visitors, and report on both."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, trim

from leadloom import queries
from leadloom.config import Descent, LogOptions, Sampling, SegmentRules, Settings
from leadloom.operators.metros import listed_metros
from leadloom.operators.profiles import PROFILE, build_points
from leadloom.operators.quality import extend_master_list
from leadloom.operators.scoring import with_national_id
from leadloom.operators.segments import remap_weights
from leadloom.plans.archive import Archive
from leadloom.plans.predict import (
    backfill_scores,
    score_and_export,
    predict_from_json,
    predict_from_logs,
    rescore_profiles,
)
from leadloom.plans.prepare import ingest_logs, store_features
from leadloom.plans.publish import publish_models, publish_from_json
from leadloom.plans.retrain import (
    promote_better_models,
    refit_from_saved,
    retrain_with_new_segments,
)
from leadloom.plans.stores import ProfileStore, ReachStore, ScoreStore
from leadloom.plans.train import train_from_logs, train_in_stages
from leadloom.session import build_session
from leadloom.sources.coefficients import write_coefficient_files
from leadloom.sources.logs import LogError
from leadloom.sources.master_list import write_master_list
from leadloom.sources.releases import ModelSet, Release
from leadloom.sources.scratch import materialize
from leadloom.sources.tables import DailyTable, SnapshotTable
from leadloom.sources.warehouse import Warehouse
from leadloom.streaming import views
from leadloom.streaming.ingest import LogIngest
from leadloom.streaming.refresh import ModelRefresh
from leadloom.streaming.runner import StreamingUpsertTable, read_impression_stream
from leadloom.streaming.traffic import HourlyTraffic

logger = logging.getLogger(__name__)

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
# Streaming state retains every profile ever seen, so it would soon outgrow the executor heap.
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_MAX_DISPLAYED_MODELS = 1000
_RELEASE_HELP = (
    "a release, or a folder of them, for the weights, master list and segment rules"
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.settings = _build_settings(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("leadloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session(args.local)
    try:
        args.run(spark, args)
    except (LogError, FileExistsError, FileNotFoundError, AnalysisException) as error:
        logger.error(error)
        return 1
    return 0


def get_available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the functions in `leadloom.queries` that take ``(spark, folder)``, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        for name, function in inspect.getmembers(
            importlib.import_module(module_info.name)
        ):
            defined_in_module = (
                inspect.isfunction(function) and function.__module__ == module_info.name
            )
            if defined_in_module and list(inspect.signature(function).parameters) == [
                "spark",
                "folder",
            ]:
                queries_by_name[name] = function
    return queries_by_name


def _train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Train and publish models from raw logs."""
    metro_names = _read_metro_names(spark, args.metros)
    report = train_from_logs(
        spark, args.logs, args.master_list, metro_names, args.prefix, args.settings
    )
    report.drop("weights").orderBy(desc("n_users")).show(_MAX_DISPLAYED_MODELS)
    top_variables = Release(spark, args.prefix).report("top_variables").read()
    top_variables.orderBy("model_id", "place").show(
        15 * _MAX_DISPLAYED_MODELS, truncate=False
    )


def _predict(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the visitors in raw logs."""
    serving_args = _load_served_metros(spark, args), args.settings
    if args.json:
        scores = predict_from_json(
            spark, args.json, args.prefix, args.logs, args.output, *serving_args
        )
    else:
        paths = args.logs, args.prefix, args.output, args.master_list
        scores = predict_from_logs(spark, *paths, *serving_args)
    scores.show(truncate=False)


def _score_list(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deliver the tags and scores of raw logs as text, with the models used."""
    metro_names = _load_served_metros(spark, args)
    score_and_export(
        spark, args.logs, args.prefix, args.output, metro_names, args.settings
    )


def _rescore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score all stored profiles with the release in service."""
    store = ProfileStore(spark, args.profiles)
    rescore_profiles(store.table.read(), args.prefix, args.output)


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add new raw log files to the archive."""
    logger.info(
        "loaded %d new files", len(Archive(spark, args.archive).load(args.logs))
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the rows of raw logs as a table."""
    ingest_logs(spark, args.logs, args.output, args.settings)


def _features(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the features of raw logs."""
    store_features(spark, args.logs, args.master_list, args.output, args.settings)


def _import_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish JSON coefficient files as a release."""
    publish_from_json(spark, args.files, args.prefix, args.settings.segments)


def _export_json(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the models as JSON coefficient files."""
    master, models, _ = _load_model_set(spark, args)
    write_coefficient_files(models, master, args.output)


def _extend_list(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a master list that also has the ids newly seen in the archive."""
    warehouse = Warehouse(spark, args.tables)
    write_master_list(
        extend_master_list(warehouse.master, warehouse.impressions), args.output
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the saved models and their master list as a release."""
    publish_models(Release(spark, args.prefix), _load_model_set(spark, args))


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a release out of service."""
    Release(spark, args.prefix).withdraw()


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the archive day by day."""
    master, models, rules = _load_model_set(spark, args)
    impressions = Warehouse(spark, args.tables).impressions
    scores = DailyTable(spark, args.output)
    date_range = args.first_day, args.last_day
    backfill_scores(
        impressions, master, models, scores, *date_range, args.redo, rules=rules
    )


def _retrain(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish models trained on the archive."""
    warehouse = Warehouse(spark, args.tables)
    release = Release(spark, args.prefix)
    impressions = warehouse.impressions
    settings = replace(args.settings, segments=_load_segment_rules(spark, args))
    if args.method == "promote":
        master, models, _ = _load_model_set(spark, args)
        report = promote_better_models(impressions, master, models, release, settings)
        report.orderBy(desc("n_test")).show(_MAX_DISPLAYED_MODELS)
        return
    master = materialize(warehouse.master)
    points = build_points(impressions, master, settings.segments)
    if args.method == "fresh":
        model_ids = with_national_id(listed_metros(impressions, warehouse.major_metros))
        train_in_stages(points, master, model_ids, release, settings)
    else:
        saved = _load_model_set(spark, args)
        initial_models = (
            remap_weights(saved.models, saved.master, master)
            if args.models
            else saved.models
        )
        refit_from_saved(points, master, initial_models, release, settings)


def _extend(spark: SparkSession, args: argparse.Namespace) -> None:
    """Retrain a release with the segments newly seen in the archive."""
    impressions = Warehouse(spark, args.tables).impressions
    retrain_with_new_segments(impressions, args.models, args.prefix, args.settings)


def _store(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the archive's new days to a store."""
    impressions = Warehouse(spark, args.tables).impressions
    match args.store:
        case "profiles":
            ProfileStore(spark, args.output).catch_up(
                impressions, _load_segment_rules(spark, args)
            )
        case "reach":
            ReachStore(spark, args.output).catch_up(
                impressions, _load_segment_rules(spark, args)
            )
        case "scores":
            master, models, rules = _load_model_set(spark, args)
            daily_scores = DailyTable(spark, f"{args.output}/daily")
            backfill_scores(impressions, master, models, daily_scores, rules=rules)
            ScoreStore(spark, f"{args.output}/latest").catch_up(daily_scores)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made report on the input tables."""
    result = get_available_queries()[args.name](spark, args.tables)
    if args.output:
        SnapshotTable(spark, args.output).replace(result)
    else:
        result.show(args.rows, truncate=80)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current as files land in a folder."""
    spark.conf.set(STATE_STORE, spark.conf.get(STATE_STORE, _ROCKSDB_STATE_STORE))
    if args.job == "logs":
        LogIngest(spark, args.output).start(args.landing, args.every).awaitTermination()
        return
    impressions = read_impression_stream(spark, args.landing)
    match args.job:
        case "model":
            master = materialize(Warehouse(spark, args.tables).master)
            job = ModelRefresh(spark, args.output, args.settings)
            query = job.start(impressions, master, args.every)
        case "scores":
            scores = views.build_streaming_scores(
                impressions, *_load_model_set(spark, args)
            )
            query = StreamingUpsertTable(spark, args.output, PROFILE).start(
                scores, args.every
            )
        case "profiles":
            profiles = views.build_streaming_profiles(
                impressions, _load_segment_rules(spark, args)
            )
            query = StreamingUpsertTable(spark, args.output, PROFILE).start(
                profiles, args.every
            )
        case "first-leads":
            leads = views.first_leads(impressions, _load_segment_rules(spark, args))
            query = StreamingUpsertTable(spark, args.output, ["user_tag"]).start(
                leads, args.every
            )
        case "traffic":
            job = HourlyTraffic(spark, args.output, args.close_after)
            query = job.start(impressions, args.every)
    query.awaitTermination()


def _load_model_set(spark: SparkSession, args: argparse.Namespace) -> ModelSet:
    """Load weights, master list and rules from a release if given, else from the input tables."""
    if args.models:
        return Release.in_service(spark, args.models).load()
    warehouse = Warehouse(spark, args.tables)
    return ModelSet(
        materialize(warehouse.master), warehouse.saved_models, args.settings.segments
    )


def _load_segment_rules(spark: SparkSession, args: argparse.Namespace) -> SegmentRules:
    return (
        Release.in_service(spark, args.models).rules()
        if args.models
        else args.settings.segments
    )


def _load_served_metros(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame | None:
    return (
        _read_metro_names(spark, args.metros)
        if args.metros or args.national_only
        else None
    )


def _read_metro_names(spark: SparkSession, path: str | None) -> DataFrame:
    if path is None:
        return spark.createDataFrame([], "metro_name STRING")
    return spark.read.text(path).toDF("metro_name").filter(trim("metro_name") != "")


def _build_settings(args: argparse.Namespace) -> Settings:
    """Build settings from CLI options matched by field name; omitted ones keep their defaults."""

    def build_config(config_cls: type, *nested_configs):
        fields = inspect.signature(config_cls).parameters
        overrides = {
            name: vars(args)[name]
            for name in list(fields)[len(nested_configs) :]
            if name in args
        }
        return config_cls(*nested_configs, **overrides)

    if getattr(args, "models", None) and ("lead_ids" in args or "ignored_ids" in args):
        raise ValueError("a release brings its own lead and ignored ids")
    return build_config(
        Settings, *map(build_config, (SegmentRules, Sampling, Descent, LogOptions))
    )


def _ids(text: str) -> tuple[int, ...]:
    return tuple(int(item) for item in text.split(",") if item)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leadloom", description=__doc__)
    parser.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_sets: Callable
    ) -> argparse.ArgumentParser:
        subparser = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_sets:
            add_options(subparser)
        return subparser

    train = add_command(
        "train", _train, _add_logs, _add_rules, _add_fitting, _add_sampling
    )
    _add_prefix(train)
    train.add_argument(
        "--master-list", required=True, help="the segment master list file"
    )
    train.add_argument("--metros", help="a file with one major metro's name per line")

    predict = add_command(
        "predict", _predict, _add_logs, _add_serving, _add_metro_choice
    )
    source_group = predict.add_mutually_exclusive_group()
    source_group.add_argument(
        "--master-list", help="report the segments that this list has moved"
    )
    source_group.add_argument(
        "--json", help="first publish these coefficient files under the prefix"
    )

    add_command("score-list", _score_list, _add_logs, _add_serving, _add_metro_choice)

    rescore = add_command("rescore", _rescore, _add_serving)
    rescore.add_argument(
        "--profiles", required=True, help="the folder of a profile store"
    )

    load = add_command("load", _load)
    load.add_argument("logs", nargs="+", help="log files or patterns")
    load.add_argument(
        "--archive", required=True, help="a Parquet folder divided by log_day"
    )

    add_command("ingest", _ingest, _add_logs, _add_output)

    features = add_command("features", _features, _add_logs, _add_rules, _add_output)
    features.add_argument(
        "--master-list", required=True, help="the segment master list file"
    )

    import_json = add_command("import-json", _import_json, _add_rules, _add_prefix)
    import_json.add_argument("files", help="a folder or a pattern")
    add_command("export-json", _export_json, _add_model_source, _add_output)

    extend_list = add_command("extend-list", _extend_list, _add_tables)
    extend_list.add_argument("--output", required=True, help="the new file")

    add_command("publish", _publish, _add_model_source, _add_prefix)
    add_command("withdraw", _withdraw).add_argument("prefix", help="the release")

    retrain = add_command(
        "retrain", _retrain, _add_tables, _add_models, _add_prefix, _add_fitting
    )
    retrain.add_argument(
        "method",
        choices=["fresh", "warm", "promote"],
        help="from zero and resumable; from the saved weights; or kept only where they do better",
    )

    extend = add_command("extend", _extend, _add_tables, _add_prefix, _add_fitting)
    extend.add_argument("--models", required=True, help=_RELEASE_HELP)

    backfill = add_command("backfill", _backfill, _add_tables, _add_models, _add_output)
    backfill.add_argument("--first-day", type=date.fromisoformat)
    backfill.add_argument("--last-day", type=date.fromisoformat)
    backfill.add_argument(
        "--redo", action="store_true", help="replace days that have scores"
    )

    store = add_command("store", _store, _add_tables, _add_models, _add_output)
    store.add_argument("store", choices=["profiles", "scores", "reach"])

    query = add_command("query", _query, _add_tables)
    query_names = sorted(get_available_queries())
    query.add_argument(
        "name", choices=query_names, metavar="NAME", help=", ".join(query_names)
    )
    query.add_argument(
        "--output", help="store the result as a table instead of showing it"
    )
    query.add_argument("--rows", type=int, default=20, help="how many rows to show")

    stream = add_command("stream", _stream)
    jobs = stream.add_subparsers(required=True, dest="job")
    for name, option_sets in {
        "logs": [],
        "profiles": [_add_models],
        "first-leads": [_add_models],
        "traffic": [_add_closing],
        "scores": [_add_model_source],
        "model": [_add_tables, _add_rules, _add_fitting],
    }.items():
        job = jobs.add_parser(name)
        job.add_argument("landing", help="the folder to watch")
        job.add_argument(
            "--every", help="such as '5 minutes'; by default stop when caught up"
        )
        _add_output(job)
        for add_options in option_sets:
            add_options(job)
    return parser


def _add_tables(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--tables", required=True, help="the folder of input tables")


def _add_models(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--models", help=_RELEASE_HELP)
    _add_rules(parser)


def _add_model_source(parser: argparse.ArgumentParser) -> None:
    source_group = parser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--tables", help="the folder with saved_models and master_lines"
    )
    source_group.add_argument("--models", help=_RELEASE_HELP)
    _add_rules(parser)


def _add_rules(parser: argparse.ArgumentParser) -> None:
    options = parser.add_argument_group("segments", argument_default=argparse.SUPPRESS)
    options.add_argument(
        "--lead-ids", type=_ids, help="the segments that mark a lead: ID,ID"
    )
    options.add_argument(
        "--ignored-ids", type=_ids, help="other segments that are no features"
    )


def _add_prefix(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--prefix", required=True, help="a new folder for the release")


def _add_serving(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--prefix", required=True, help=_RELEASE_HELP)
    _add_output(parser)


def _add_metro_choice(parser: argparse.ArgumentParser) -> None:
    metro_group = parser.add_mutually_exclusive_group()
    metro_group.add_argument(
        "--metros", help="use only the models of the metros named in this file"
    )
    metro_group.add_argument(
        "--national-only", action="store_true", help="use no metro's model"
    )


def _add_closing(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--close-after", help="such as '10 days': ignore rows that come later"
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="the folder that the job writes in"
    )


def _add_logs(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("logs", nargs="+", help="log files or patterns")
    options = parser.add_argument_group(
        "reading the logs", argument_default=argparse.SUPPRESS
    )
    options.add_argument(
        "--own-headers", action="store_true", help="read each file by its header"
    )
    options.add_argument(
        "--stop-on-malformed", action="store_true", help="fail on any bad line"
    )
    options.add_argument(
        "--skip-bad-headers",
        action="store_false",
        dest="stop_on_bad_header",
        help="go on when a header lacks a needed name",
    )
    options.add_argument(
        "--drop-untagged", action="store_true", help="skip rows without a tag"
    )
    options.add_argument(
        "--prefer-exact-names", action="store_true", help="in finding metros"
    )


def _add_fitting(parser: argparse.ArgumentParser) -> None:
    options = parser.add_argument_group("fitting", argument_default=argparse.SUPPRESS)
    options.add_argument(
        "--penalty", type=float, help=f"L1 penalty ({Descent.penalty})"
    )
    options.add_argument(
        "--max-steps", type=int, help=f"steps per fit ({Descent.max_steps})"
    )
    options.add_argument(
        "--lead-share", type=float, help=f"to balance to ({Sampling.lead_share})"
    )
    options.add_argument(
        "--exact-ratio", action="store_true", help="balance by the exact ratio"
    )


def _add_sampling(parser: argparse.ArgumentParser) -> None:
    options = parser.add_argument_group("sampling", argument_default=argparse.SUPPRESS)
    options.add_argument(
        "--seed", type=int, help=f"of the sample and split ({Sampling.seed})"
    )
    options.add_argument(
        "--train-share", type=float, help=f"of copies ({Sampling.train_share})"
    )
    options.add_argument(
        "--split-by-visitor", action="store_true", help="test on unseen visitors"
    )
