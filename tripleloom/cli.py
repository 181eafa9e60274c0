"""Command-line interface: `python -m tripleloom <command> ...` or `spark-submit __main__.py`."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Sequence
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from tripleloom.changes.releases import write_changes
from tripleloom.graph import load_graph
from tripleloom.plans.importer import ChangedInputError, Importer, deliver_release
from tripleloom.plans.landing import ingest
from tripleloom.plans.load_set import LoadSet
from tripleloom.plans.reconcile import ReconciliationError, reconcile
from tripleloom.plans.scores import SCORE_FIELDS, page_scores
from tripleloom.session import build_session
from tripleloom.sources.dumps import Dumps
from tripleloom.sources.files import Files
from tripleloom.streaming.follow import JOBS, follow
from tripleloom.vocabulary import DUMPS, REDIRECTS, SUBCATEGORY

_ANY_LANGUAGE = "any"
_QUERY_PACKAGES = (
    "operators",
    "plans",
    "quality",
    "analytics",
    "algorithms",
    "changes",
    "streaming",
    "learning",
)


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig()
    logging.getLogger("tripleloom").setLevel(logging.INFO)
    try:
        arguments.command(arguments)
    except (OSError, ChangedInputError, ReconciliationError) as error:
        raise SystemExit(f"tripleloom: {error}") from error


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tripleloom")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, reads_dumps: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        if reads_dumps:
            _add_dump_options(subparser)
        return subparser

    import_parser = add_command("import", _import, reads_dumps=True)
    mode = import_parser.add_mutually_exclusive_group()
    mode.add_argument(
        "--resume", action="store_true", help="finish an import that stopped"
    )
    mode.add_argument(
        "--replace", action="store_true", help="take the place of an earlier import"
    )
    import_parser.add_argument(
        "--archive", help="where earlier output is kept; default OUTPUT-archive"
    )
    import_parser.add_argument(
        "--distinct", action="store_true", help="write each relationship once"
    )
    import_parser.add_argument(
        "--subcategory-type",
        default=SUBCATEGORY.type,
        help="type of the hierarchy's relationships",
    )
    import_parser.add_argument(
        "--registry", help="a node registry whose ids the nodes are to keep"
    )
    import_parser.add_argument(
        "--fold-redirects",
        action="store_true",
        help="make all names of a page one node",
    )
    import_parser.add_argument(
        "--scores", action="store_true", help="add analyses as page properties"
    )
    check_parser = add_command("check", _check, reads_dumps=True)
    for flag in ("--scores", "--distinct", "--fold-redirects"):
        check_parser.add_argument(
            flag, action="store_true", help=f"the import ran with {flag}"
        )
    add_command("ingest", _ingest, reads_dumps=True)

    merge_parser = add_command("merge", _merge)
    merge_parser.add_argument("output", help="the folder of a finished import")
    merge_parser.add_argument(
        "--to", help="another folder or file system for the merged files"
    )

    deliver_parser = add_command("deliver", _deliver)
    deliver_parser.add_argument(
        "release", help="the folder of the dumps and their settings"
    )
    deliver_parser.add_argument("output", help="the folder of the import")
    deliver_parser.add_argument(
        "loader", help="the folder in which the bulk loader expects its files"
    )

    diff_parser = add_command("diff", _diff)
    diff_parser.add_argument("before", help="an import")
    diff_parser.add_argument(
        "after", help="a later import under the registry that the first left"
    )
    diff_parser.add_argument("output", help="a new folder for the changes")

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "query", choices=discover_queries(), metavar="query", help="a name from `list`"
    )
    run_parser.add_argument(
        "input", help="the folder of the dumps, change feed and node registry"
    )
    run_parser.add_argument(
        "output", help="a new folder for the result and all that the job writes"
    )
    add_command("list", _list)

    follow_parser = add_command("follow", _follow)
    follow_parser.add_argument("job", choices=JOBS)
    follow_parser.add_argument(
        "release", help="the folder of the dumps that the stream comes after"
    )
    follow_parser.add_argument(
        "inbox", help="where feed files land, or dump files by folder"
    )
    follow_parser.add_argument(
        "output", help="the folder of the job's tables and its progress"
    )
    follow_parser.add_argument(
        "--graph", help="for page_rels: the import whose page ids are used"
    )
    return parser


def _add_dump_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "input", help="the folder of the dumps: text, archives or tables"
    )
    parser.add_argument("output", help="the folder of the result")
    for dump in (*DUMPS, REDIRECTS):
        flag = f"--{dump.removeprefix('dump_')}"
        parser.add_argument(
            flag, dest=dump, metavar="NAME", help=f"file name, if not {dump}.nt"
        )
    parser.add_argument(
        "--base", help="base IRI of a knowledge base with the standard predicates"
    )
    parser.add_argument(
        "--language", help=f"language tag of page titles, or {_ANY_LANGUAGE}"
    )
    parser.add_argument(
        "--keep-plus", action="store_true", help="+ in a title is not a space"
    )


def _dumps(arguments: argparse.Namespace) -> Dumps:
    """Locate the input dumps. CLI options override the input directory's vocabulary file."""
    file_names = {
        dump: name for dump in (*DUMPS, REDIRECTS) if (name := getattr(arguments, dump))
    }
    spark = build_session()
    input_dir = arguments.input
    dumps = (
        Dumps.text(spark, input_dir, file_names)
        if file_names
        else Dumps.find(spark, input_dir)
    )
    overrides = {"plus_as_space": False} if arguments.keep_plus else {}
    if language := arguments.language:
        overrides["title_language"] = None if language == _ANY_LANGUAGE else language
    return dataclasses.replace(
        dumps, vocabulary=dumps.vocabulary.changed(arguments.base, **overrides)
    )


def _create_load_set(dumps: Dumps, arguments: argparse.Namespace) -> LoadSet:
    page_fields = SCORE_FIELDS if arguments.scores else ()
    return LoadSet(dumps.spark, arguments.output, dumps.headings, page_fields)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the `queries` modules, keyed by name."""
    modules = (
        import_module(f"tripleloom.{package}.queries") for package in _QUERY_PACKAGES
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _import(arguments: argparse.Namespace) -> None:
    """Turn six dumps into three node folders and three relationship folders."""
    dumps = _dumps(arguments)
    importer = Importer(
        dumps,
        _create_load_set(dumps, arguments),
        arguments.distinct,
        arguments.subcategory_type,
        arguments.registry,
        arguments.fold_redirects,
        page_scores if arguments.scores else None,
    )
    if arguments.resume:
        importer.resume(arguments.archive)
    elif arguments.replace:
        importer.replace(arguments.archive)
    else:
        importer.run()


def _check(arguments: argparse.Namespace) -> None:
    """Check a finished import against its dumps and account for every line."""
    dumps = _dumps(arguments)
    load_set = _create_load_set(dumps, arguments)
    outcomes = reconcile(dumps, load_set, arguments.distinct, arguments.fold_redirects)
    outcomes.orderBy("dump", "fate").show(100, truncate=False)


def _ingest(arguments: argparse.Namespace) -> None:
    """Store the parsed triples of six dumps as a table."""
    ingest(_dumps(arguments), arguments.output).show(truncate=False)


def _merge(arguments: argparse.Namespace) -> None:
    """Merge each folder of an import into one file."""
    print(
        *LoadSet(build_session(), arguments.output).merge_files(arguments.to).values(),
        sep="\n",
    )


def _deliver(arguments: argparse.Namespace) -> None:
    """Import a release and put its six merged files into a bulk loader's folder."""
    deliver_release(
        build_session(), arguments.release, arguments.loader, arguments.output
    )


def _diff(arguments: argparse.Namespace) -> None:
    """Write the nodes and relationships in which two imports differ."""
    spark = build_session()
    before = LoadSet(spark, arguments.before)
    after = LoadSet(spark, arguments.after)
    write_changes(before, after, arguments.output)


def _run(arguments: argparse.Namespace) -> None:
    """Run one query and store its result as Parquet."""
    query = discover_queries()[arguments.query]
    spark = build_session()
    Files(spark).require_absent([arguments.output])
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    query_kwargs = (
        {"output_dir": f"{arguments.output}/written"} if accepts_output_dir else {}
    )
    query(spark, arguments.input, **query_kwargs).write.parquet(
        f"{arguments.output}/result"
    )


def _follow(arguments: argparse.Namespace) -> None:
    """Let a streaming job catch up with the files that have landed since it last ran."""
    if arguments.job == "page_rels" and not arguments.graph:
        raise SystemExit(
            "tripleloom: page_rels takes its ids from an import; name it with --graph"
        )
    release_graph = load_graph(build_session(), arguments.release)
    follow(
        arguments.job, release_graph, arguments.inbox, arguments.output, arguments.graph
    )


def _list(arguments: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{query.__doc__}")
