"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Sequence
from functools import partial

from tonegauge.errors import DataQualityError, FormatError, LocationError
from tonegauge.jobs import (
    aspects,
    audit,
    end_to_end,
    evaluate,
    features,
    prepare,
    refresh,
    report,
    score,
    train,
    tune,
)
from tonegauge.models.scoring import with_network
from tonegauge.models.settings import CnnSettings, EarlyStopping, Sharding
from tonegauge.models.tuning import Grid
from tonegauge.operators.aspects import DEFAULT_ASPECT_KEYWORDS
from tonegauge.operators.splits import SHARDS, TEST, VALIDATION
from tonegauge.plans.catalog import all_queries
from tonegauge.session import build_session
from tonegauge.sources import versions
from tonegauge.sources.inputs import Inputs
from tonegauge.sources.keyed import KeyedTable
from tonegauge.sources.schemas import INPUT_SCHEMAS
from tonegauge.sources.tables import (
    DEFAULT_FORMAT,
    overwrite_table,
    restore_table,
    side_table_path,
    get_current_table_version,
)
from tonegauge.streaming import export, scored
from tonegauge.streaming.running import StreamOptions

log = logging.getLogger("tonegauge")

_STREAM_JOBS = {
    "prepare": lambda inputs, output, options: export.prepare_stream(
        inputs, f"{output}/prepared", f"{output}/rejected", options
    ),
    "score": export.score_stream,
    "rankings": export.rankings_stream,
    "daily-scores": export.daily_scores_stream,
    "entity-stats": scored.entity_stats_stream,
    "alerts": scored.alerts_stream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit status 1 on a data quality, format or location error."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        args.run(args)
    except (DataQualityError, FormatError, LocationError) as error:
        log.error("%s", error)
        return 1
    return 0


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``run`` to its handler."""
    parser = ArgumentParser(
        prog="tonegauge", description="Customer-feedback analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    tables = _add_table_arguments
    fmt = _add_format_argument
    training = _add_training_arguments
    for name, handler, *argument_groups in (
        ("prepare", _cmd_prepare, tables, fmt),
        ("screen", _cmd_screen, tables, fmt),
        ("audit", _cmd_audit, tables, fmt),
        ("merge-latest", _cmd_merge_latest, tables),
        ("refresh", _cmd_refresh, tables, _add_trees_argument),
        (
            "rescore",
            _cmd_rescore,
            tables,
            _add_refresh_folder_argument,
            _add_trees_argument,
        ),
        ("moves", _cmd_moves, _add_refresh_folder_argument, _add_moves_arguments),
        ("shards", _cmd_shards, tables, fmt, _add_shard_arguments),
        ("encode", _cmd_encode, tables, _add_vocabulary_argument),
        ("vectors", _vectors, tables),
        ("train", _cmd_train, tables, fmt, training),
        ("record", _cmd_record, _add_record_arguments),
        ("fit", _cmd_fit, tables, training),
        ("fit-trees", _cmd_fit_trees, tables),
        ("score", _score, tables, fmt, _add_trees_argument),
        (
            "score-export",
            _cmd_score_export,
            tables,
            fmt,
            partial(_add_trees_argument, required=True),
        ),
        ("aspects", _cmd_aspects, tables, fmt, _add_cue_arguments),
        ("tune", _cmd_tune, tables, fmt, _add_search_arguments, _add_state_argument),
        (
            "tune-and-fit",
            _cmd_tune_and_fit,
            tables,
            _add_search_arguments,
            _add_stopping_arguments,
        ),
        (
            "cross-validate",
            _cmd_cross_validate,
            tables,
            _add_grid_arguments,
            _add_folds_argument,
        ),
        ("publish", _cmd_publish, tables, fmt),
        ("evaluate", _cmd_evaluate, tables, fmt),
        ("report", _cmd_report, tables, fmt),
        ("run-all", _cmd_run_all, tables, training, _add_stage_arguments),
        ("stream", _cmd_stream, tables, _add_stream_arguments, _add_trees_argument),
        ("locate", _cmd_locate, _add_location_argument, _add_side_table_argument),
        ("versions", _versions, _add_location_argument, _add_retention_arguments),
        ("restore", _cmd_restore, _add_location_argument, _add_version_argument),
        ("compact", _cmd_compact, _add_location_argument),
        ("list", _cmd_list_queries),
        ("query", _cmd_query, _add_input_arguments, fmt, _add_query_arguments),
    ):
        command = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for add_arguments in argument_groups:
            add_arguments(command)
    return parser


def _cmd_prepare(args: Namespace) -> None:
    """Transform the raw export into the prepared table."""
    prepare.prepare(_inputs(args), args.output, args.output_format)


def _cmd_screen(args: Namespace) -> None:
    """Write the export's valid and rejected rows separately."""
    prepare.set_rejects_aside(_inputs(args), args.output, args.output_format)


def _cmd_audit(args: Namespace) -> None:
    """Write an audit of rejected responses by entity, with rejection reasons in side tables."""
    audit.write_audit(_inputs(args), args.output, args.output_format)


def _cmd_merge_latest(args: Namespace) -> None:
    """Upsert an export batch into the table of current responses."""
    prepare.merge_export(_inputs(args), args.output)


def _cmd_refresh(args: Namespace) -> None:
    """Score the new and updated responses in an export batch, and refresh the rankings."""
    refresh.refresh_rankings(_inputs(args), args.output, trees=args.trees)


def _cmd_rescore(args: Namespace) -> None:
    """Rescore a refresh folder's responses with different models. Reruns pick up new changes."""
    refresh.rescore_rankings(_inputs(args), args.folder, args.output, trees=args.trees)


def _cmd_moves(args: Namespace) -> None:
    """Write the entity rank changes in the refreshed rankings."""
    if args.against:
        rank_changes_df = refresh.moves_between(
            build_session(), args.against, args.folder
        )
    else:
        rank_changes_df = refresh.moves_since(build_session(), args.folder, args.since)
    overwrite_table(rank_changes_df, args.output)


def _cmd_shards(args: Namespace) -> None:
    """Write the prepared texts and labels as shards."""
    train.write_shards(_inputs(args), args.output, args.shards, args.output_format)


def _cmd_encode(args: Namespace) -> None:
    """Write the network's vocabulary and the token IDs of each prepared response."""
    features.write_sequences(_inputs(args), args.vocabulary, args.output)


def _vectors(args: Namespace) -> None:
    """Write each prepared response's sparse TF-IDF vector for use with Spark ML."""
    features.write_vectors(_inputs(args), args.output)


def _cmd_train(args: Namespace) -> None:
    """Train the network and the tree baseline, and score the test set."""
    train.train_and_score(
        _inputs(args), args.output, _build_training_options(args), args.output_format
    )


def _cmd_record(args: Namespace) -> None:
    """Show the test error metrics and learning curve saved by a training run."""
    train.read_run_record(build_session(), args.scored).show(
        truncate=False, vertical=True
    )


def _cmd_fit(args: Namespace) -> None:
    """Train the network and save it."""
    train.fit_and_save(_inputs(args), args.output, _build_training_options(args))


def _cmd_fit_trees(args: Namespace) -> None:
    """Train the tree baseline and save it as a Spark ML pipeline."""
    train.fit_and_save_trees(_inputs(args), args.output)


def _score(args: Namespace) -> None:
    """Score every prepared response with a saved network and, optionally, a saved tree baseline."""
    score.score_all(_inputs(args), args.output, args.trees, fmt=args.output_format)


def _cmd_score_export(args: Namespace) -> None:
    """Transform a raw export into a scored table using the saved network and tree baseline."""
    score.score_export(_inputs(args), args.trees, args.output, args.output_format)


def _cmd_aspects(args: Namespace) -> None:
    """Score each comment's sentiment by aspect using a saved network."""
    aspect_keywords = dict(args.aspect) or DEFAULT_ASPECT_KEYWORDS
    aspects.rate_aspects(
        _inputs(args), args.output, aspect_keywords, args.output_format
    )


def _cmd_tune(args: Namespace) -> None:
    """Run a grid search over the network's hyperparameters."""
    search_args = (
        _build_grid(args),
        args.evaluate_on,
        args.output_format,
        _build_sharding(args),
        args.state,
    )
    tune.tune(_inputs(args), args.output, *search_args)


def _cmd_tune_and_fit(args: Namespace) -> None:
    """Run a grid search, then train and save the best network. A rerun resumes the previous run."""
    search_args = (
        _build_grid(args),
        args.evaluate_on,
        _build_early_stopping(args),
        _build_sharding(args),
    )
    tune.tune_then_train(_inputs(args), args.output, *search_args).filter(
        "is_best"
    ).show(vertical=True)


def _cmd_cross_validate(args: Namespace) -> None:
    """Evaluate a grid of network hyperparameters with k-fold cross-validation."""
    tune.cross_validate(
        _inputs(args), args.output, _build_grid(args), args.folds, args.wave_shards
    )


def _cmd_publish(args: Namespace) -> None:
    """Write the scored table with its derived columns."""
    report.publish_scored(_inputs(args), args.output, args.output_format)


def _cmd_evaluate(args: Namespace) -> None:
    """Evaluate both models on a scored table, and write the scorecard and its side tables."""
    evaluate.write_evaluation(_inputs(args), args.output, args.output_format)


def _cmd_report(args: Namespace) -> None:
    """Write the scorecard and its side tables."""
    report.write_report(_inputs(args), args.output, args.output_format)


def _cmd_run_all(args: Namespace) -> None:
    """Prepare, train, score and rank, resuming after the last completed stage."""
    end_to_end.raw_to_rankings(
        _inputs(args), args.output, args.start_at, _build_training_options(args)
    )


def _cmd_stream(args: Namespace) -> None:
    """Run a streaming job that updates a table as files arrive."""
    options = StreamOptions(args.checkpoint, args.interval, args.files_per_batch)
    start_stream = _STREAM_JOBS[args.kind]
    if args.trees:
        if start_stream is not export.rankings_stream:
            raise SystemExit("only the stream of rankings takes --trees")
        start_stream = partial(start_stream, trees=args.trees)
    start_stream(_inputs(args), args.output, options).query.awaitTermination()


def _cmd_locate(args: Namespace) -> None:
    """Print the data folder of a table's current version, for external tools to read."""
    version = get_current_table_version(build_session(), args.location)
    if "keys" in version.notes and version.needs:
        raise LocationError(
            f"the rows of {args.location} lie in several folders; compact it first"
        )
    print(side_table_path(version.folder, args.side) if args.side else version.folder)


def _versions(args: Namespace) -> None:
    """List a table's version history, or the folders not referenced by its latest versions."""
    spark = build_session()
    path = get_current_table_version(spark, args.location).location
    if args.unused_beyond:
        lines = versions.find_unused_folders(spark, path, args.unused_beyond)
    else:
        lines = [
            f"{v.number}\t{v.committed_at}\t{v.folder}"
            for v in versions.history(spark, path)
        ]
    for line in lines:
        print(line)


def _cmd_restore(args: Namespace) -> None:
    """Restore a table, report or model to an earlier version."""
    restore_table(build_session(), args.location, args.version)


def _cmd_compact(args: Namespace) -> None:
    """Compact a keyed table into one folder of plain data files with only its current rows."""
    KeyedTable.open(build_session(), args.location).compact()


def _cmd_list_queries(_: Namespace) -> None:
    """List the built-in queries."""
    for name, query in all_queries().items():
        print(f"{name:32}{query.__doc__.splitlines()[0]}")


def _cmd_query(args: Namespace) -> None:
    """Show or write the result of a built-in query."""
    inputs = _inputs(args)
    query = all_queries()[args.name]
    if not args.output:
        query(inputs.spark, inputs).show(truncate=60)
        return
    inputs.protect(
        *(INPUT_SCHEMAS if inputs.folder else inputs.locations), output=args.output
    )
    overwrite_table(query(inputs.spark, inputs), args.output, args.output_format)


def _add_table_arguments(command: ArgumentParser) -> None:
    _add_input_arguments(command)
    command.add_argument(
        "--output",
        required=True,
        metavar="LOCATION",
        help="a path; for one table, also a name",
    )


def _add_input_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--inputs", metavar="FOLDER", help="holds each table as <name>.<format>"
    )
    command.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_table_location,
        metavar="NAME=LOCATION",
        help="the path or catalog name of one input table",
    )
    command.add_argument(
        "--network", metavar="FOLDER", help="output of fit, for both its tables"
    )
    command.add_argument("--input-format", default=DEFAULT_FORMAT, metavar="FORMAT")


def _add_format_argument(command: ArgumentParser) -> None:
    command.add_argument("--output-format", default=DEFAULT_FORMAT, metavar="FORMAT")


def _add_location_argument(command: ArgumentParser) -> None:
    command.add_argument(
        "location", help="the path or catalog name of a table that a job stored"
    )


def _add_side_table_argument(command: ArgumentParser) -> None:
    command.add_argument(
        "--side", metavar="NAME", help="one of the table's side tables"
    )


def _add_retention_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--unused-beyond",
        type=int,
        metavar="N",
        help="list what the last N versions do not use",
    )


def _add_version_argument(command: ArgumentParser) -> None:
    command.add_argument(
        "version", type=int, help="its number, as the versions command lists it"
    )


def _add_refresh_folder_argument(command: ArgumentParser) -> None:
    command.add_argument("folder", help="the output of the refresh command")


def _add_moves_arguments(command: ArgumentParser) -> None:
    baseline_group = command.add_mutually_exclusive_group()
    baseline_group.add_argument(
        "--since", type=int, metavar="REVISION", help="by default, the one before"
    )
    baseline_group.add_argument(
        "--against", metavar="FOLDER", help="another folder to compare with"
    )
    command.add_argument("--output", required=True, metavar="LOCATION")


def _add_vocabulary_argument(command: ArgumentParser) -> None:
    command.add_argument(
        "--vocabulary", required=True, metavar="LOCATION", help="a path or a name"
    )


def _add_trees_argument(command: ArgumentParser, required: bool = False) -> None:
    command.add_argument(
        "--trees", required=required, metavar="PATH", help="output of fit-trees"
    )


def _add_record_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "scored", metavar="PATH", help="the output of the train command"
    )


def _add_cue_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--aspect",
        action="append",
        default=[],
        type=_parse_aspect_cues,
        metavar="NAME=CUE,CUE",
        help="an aspect and the base forms that mention it",
    )


def _add_wave_argument(command: ArgumentParser) -> None:
    command.add_argument(
        "--wave-shards",
        type=int,
        default=Sharding.min_tasks,
        help="shards that train side by side; waves widen from there as the data grows",
    )


def _add_shard_arguments(command: ArgumentParser) -> None:
    command.add_argument("--shards", type=int, default=SHARDS)


def _add_stage_arguments(command: ArgumentParser) -> None:
    command.add_argument(
        "--start-at", choices=end_to_end.STAGES, help="redo from this stage on"
    )


def _add_query_arguments(command: ArgumentParser) -> None:
    command.add_argument("name", choices=all_queries(), metavar="name")
    command.add_argument(
        "--output", metavar="PATH", help="store the result instead of showing it"
    )


def _add_training_arguments(command: ArgumentParser) -> None:
    defaults = CnnSettings()
    command.add_argument(
        "--filter-sizes", type=_parse_filter_widths, default=defaults.filter_sizes
    )
    command.add_argument("--num-filters", type=int, default=defaults.num_filters)
    command.add_argument("--dropout-rate", type=float, default=defaults.dropout_rate)
    command.add_argument("--batch-size", type=int, default=defaults.batch_size)
    _add_stopping_arguments(command)
    _add_state_argument(command)
    _add_wave_argument(command)


def _add_stopping_arguments(command: ArgumentParser) -> None:
    command.add_argument("--patience", type=int, default=EarlyStopping.patience)
    command.add_argument("--max-epochs", type=int, default=EarlyStopping.max_epochs)


def _add_state_argument(command: ArgumentParser) -> None:
    command.add_argument(
        "--state", metavar="FOLDER", help="store each epoch, and resume from it"
    )


def _add_grid_arguments(command: ArgumentParser) -> None:
    grid = Grid()
    command.add_argument(
        "--filter-sizes",
        type=_parse_filter_widths,
        nargs="+",
        default=grid.filter_sizes,
    )
    command.add_argument("--num-filters", type=int, nargs="+", default=grid.num_filters)
    command.add_argument(
        "--dropout-rates", type=float, nargs="+", default=grid.dropout_rates
    )
    command.add_argument("--batch-sizes", type=int, nargs="+", default=grid.batch_sizes)
    command.add_argument("--epochs", type=int, default=grid.epochs)
    _add_wave_argument(command)


def _add_search_arguments(command: ArgumentParser) -> None:
    _add_grid_arguments(command)
    command.add_argument("--evaluate-on", choices=(TEST, VALIDATION), default=TEST)


def _add_folds_argument(command: ArgumentParser) -> None:
    command.add_argument("--folds", type=int, default=tune.FOLDS)


def _add_stream_arguments(command: ArgumentParser) -> None:
    command.add_argument("kind", choices=_STREAM_JOBS)
    command.add_argument("--checkpoint", required=True, metavar="FOLDER")
    command.add_argument(
        "--interval", help='such as "1 minute"; by default, catch up and end'
    )
    command.add_argument(
        "--files-per-batch", type=int, default=StreamOptions.files_per_batch
    )


def _parse_table_location(text: str) -> tuple[str, str]:
    name, _, location = text.partition("=")
    if name not in INPUT_SCHEMAS or not location:
        raise ArgumentTypeError(
            f"expected NAME=LOCATION, with NAME in {', '.join(INPUT_SCHEMAS)}"
        )
    return name, location


def _parse_aspect_cues(text: str) -> tuple[str, list[str]]:
    name, _, keywords = text.partition("=")
    if not name or not keywords:
        raise ArgumentTypeError("expected NAME=CUE,CUE")
    return name, keywords.split(",")


def _parse_filter_widths(text: str) -> tuple[int, ...]:
    return tuple(int(width) for width in text.split(","))


def _inputs(args: Namespace) -> Inputs:
    inputs = Inputs(build_session(), args.inputs, dict(args.table), args.input_format)
    return with_network(inputs, args.network) if args.network else inputs


def _build_training_options(args: Namespace) -> train.TrainingOptions:
    cnn_settings = CnnSettings(
        filter_sizes=args.filter_sizes,
        num_filters=args.num_filters,
        dropout_rate=args.dropout_rate,
        batch_size=args.batch_size,
    )
    early_stopping = _build_early_stopping(args)
    sharding = _build_sharding(args)
    return train.TrainingOptions(
        cnn_settings, early_stopping, state_folder=args.state, sharding=sharding
    )


def _build_grid(args: Namespace) -> Grid:
    param_values = (
        args.filter_sizes,
        args.num_filters,
        args.dropout_rates,
        args.batch_sizes,
    )
    return Grid(*param_values, args.epochs)


def _build_early_stopping(args: Namespace) -> EarlyStopping:
    return EarlyStopping(args.patience, args.max_epochs)


def _build_sharding(args: Namespace) -> Sharding:
    return Sharding(min_tasks=args.wave_shards)
