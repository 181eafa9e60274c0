"""Import six dumps into a load set, in three stages that share one ID space.

Each dump's text is read once. In addition to the six load set folders, the output contains:

* `quarantine/<stage>`: malformed lines, tagged with their source dump,
* `ids/`: the updated registry and its rejected rows, if a registry is used,
* `redirects/`: aliases with their page IDs and unresolved redirects, if `fold_redirects` is set,
* `_finished/<step>`: a completion marker for each step, recording its inputs and options.

The import never overwrites or deletes data. `resume` and `replace` move conflicting output to an
archive folder, so a previous release can be restored.
"""

import dataclasses
import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property, partial
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripleloom.changes.registry import read_registry, update_registry
from tripleloom.graph import AliasResolvedGraph, KnowledgeGraph
from tripleloom.operators.frames import union_all
from tripleloom.operators.redirects import RESOLVED
from tripleloom.operators.triples import quarantined
from tripleloom.plans import load_set
from tripleloom.plans.landing import StagedDumps
from tripleloom.plans.load_set import LoadSet, Output
from tripleloom.session import run_concurrently
from tripleloom.sources.dumps import QUARANTINE_SCHEMA, Dumps
from tripleloom.sources.files import Files
from tripleloom.sources.scratch import Staged, temporary_scratch
from tripleloom.sources.single_file import STAGING_SUFFIX, working_folder
from tripleloom.vocabulary import (
    BROADER,
    CATEGORIES,
    CATEGORY,
    LABELS,
    LINKS,
    ONTOLOGY,
    PAGE,
    REDIRECTS,
    RELATIONSHIP_KINDS,
    SUBCATEGORY,
    TYPES,
    WIKI,
    RelationshipKind,
)

_IDS = "ids"
_REDIRECTS = "redirects"
_INCOMING = "_incoming"


class ChangedInputError(RuntimeError):
    """Raised when an import is resumed with dumps or options that differ from the original run."""


@dataclass(frozen=True)
class Stage:
    """An import stage, covering the nodes of one label and their outgoing relationships."""

    label: str
    dumps: tuple[str, ...]
    nodes: Output
    relationships: Output

    @property
    def name(self) -> str:
        return self.label.lower()

    @property
    def kinds(self) -> list[RelationshipKind]:
        return [kind for kind in RELATIONSHIP_KINDS if kind.start_label == self.label]

    @property
    def outputs(self) -> tuple[Output, Output]:
        return self.nodes, self.relationships

    @property
    def quarantine(self) -> str:
        return f"quarantine/{self.name}"

    @property
    def written(self) -> list[str]:
        """All paths this stage may write, relative to the output folder."""
        data_paths = [
            name
            for output in self.outputs
            for name in (output.folder, output.merged_file)
        ]
        return [_completion_marker_path(self.name), self.quarantine, *data_paths]


PAGE_STAGE = Stage(PAGE, (WIKI, LABELS, LINKS), load_set.PAGE_NODES, load_set.PAGE_RELS)
CATEGORY_STAGE = Stage(
    CATEGORY, (CATEGORIES, BROADER), load_set.CATEGORY_NODES, load_set.CATEGORY_RELS
)
ONTOLOGY_STAGE = Stage(
    ONTOLOGY, (TYPES,), load_set.ONTOLOGY_NODES, load_set.ONTOLOGY_RELS
)
STAGES = (PAGE_STAGE, CATEGORY_STAGE, ONTOLOGY_STAGE)


def _completion_marker_path(step: str) -> str:
    return f"_finished/{step}"


@dataclass(frozen=True)
class _IdSpace:
    """Node IDs for one run: preassigned in `given`, or sequential from `first_id` for `labels`."""

    graph: KnowledgeGraph
    given: Mapping[str, DataFrame]
    labels: list[str]
    first_id: int

    def id_after(self, label: str) -> int:
        end_index = self.labels.index(label) + 1 if label in self.labels else 0
        return self.first_id + sum(
            self.graph.node_counts(*self.labels[:end_index]).values()
        )

    def nodes(self, label: str) -> DataFrame:
        if label not in self.labels:
            return self.given[label]
        return self.graph.numbered(label).starting_at(self._first_of(label))

    def relationships(self, kind: RelationshipKind) -> DataFrame:
        """Return rows with `start_id` and `end_id`, reusing the graph's stored ID pairs if possible."""
        if not (self.graph.keeps_pairs and set(kind.labels) <= set(self.labels)):
            return self.graph.relationships(
                kind, {label: self.nodes(label) for label in kind.labels}
            )
        src_offset, dst_offset = map(self._first_of, kind.labels)
        pairs = self.graph.id_pairs(kind)
        return pairs.selectExpr(
            f"src + {src_offset} AS start_id", f"dst + {dst_offset} AS end_id"
        )

    def _first_of(self, label: str) -> int:
        return self.id_after(label) - self.graph.numbered(label).count


@dataclass
class Importer:
    """Imports `dumps` into `output`.

    * `distinct` deduplicates relationships.
    * `subcategory_type` distinguishes category hierarchy relationships from page memberships.
    * `registry` is the path of an ID registry that keeps node IDs stable across loads.
    * `fold_redirects` merges each URI that redirects to a page into that page: it gets no node of
      its own, and its triples apply to the target page.
    * `page_properties` builds a DataFrame, keyed by `uri`, of the output's extra page fields.
    """

    dumps: Dumps
    output: LoadSet
    distinct: bool = False
    subcategory_type: str = SUBCATEGORY.type
    registry: str | None = None
    fold_redirects: bool = False
    page_properties: Callable[[KnowledgeGraph], DataFrame] | None = None

    @property
    def spark(self) -> SparkSession:
        return self.dumps.spark

    @property
    def next_registry(self) -> str:
        """Path of the updated registry for the next release, written if `registry` is set."""
        return self._at(f"{_IDS}/registry")

    def run(
        self,
        stages: Sequence[Stage] = STAGES,
        pages: DataFrame | None = None,
        first_id: int = 0,
    ) -> None:
        """Run consecutive stages. Their output must not already exist.

        When skipping the page stage, pass `pages` as (uri, id) and the next unused ID as `first_id`.
        """
        if pages is None and stages[0] != PAGE_STAGE:
            raise ValueError(f"the {stages[0].name} stage needs the ids of the pages")
        self._files.require_absent(
            map(self._at, self._written_by(stages, with_ids=pages is None))
        )
        self._run(stages, pages, first_id)

    def resume(self, archive_dir: str | None = None) -> Sequence[Stage]:
        """Resume an interrupted import and return the stages that were run.

        Completed steps keep their files and IDs. The remaining steps are rerun from their dumps.
        """
        self._require_same_input()
        completed = list(takewhile(self._is_finished, STAGES))
        pending = STAGES[len(completed) :]
        if not pending:
            return pending
        self.dumps.require(self._dumps_of(*pending))
        self._set_aside(
            self._written_by(pending, with_ids=not self._record(_IDS)), archive_dir
        )
        if completed:
            first_id = self._record(completed[-1].name)["next_id"]
            self._run(pending, self.output.read(PAGE_STAGE.nodes), first_id)
        else:
            self._run(pending, None, 0)
        return pending

    def replace(self, archive_dir: str | None = None) -> None:
        """Replace a previous import, leaving unrelated files untouched.

        The previous import stays in place until the new one is complete.
        """
        self.dumps.require(self._dumps_of(*STAGES))
        names = self._written_by(STAGES, with_ids=True)
        stale_staging_dirs = self._leftovers_of([_INCOMING])
        with working_folder(self.spark, self._at(_INCOMING)) as staging_dir:
            dataclasses.replace(
                self, output=dataclasses.replace(self.output, path=staging_dir)
            ).run()
            self._set_aside([*names, *stale_staging_dirs], archive_dir)
            for name in reversed(names):
                if self._files.exists(f"{staging_dir}/{name}"):
                    self._files.rename(f"{staging_dir}/{name}", self._at(name))

    def quarantine(self) -> DataFrame:
        """Return (dump, value, reason) for the malformed lines quarantined by all stages."""
        reader = self.spark.read.schema(QUARANTINE_SCHEMA)
        return reader.parquet(self._at("quarantine"), recursiveFileLookup=True)

    def aliases(self) -> DataFrame:
        """Return (uri, final_uri, id) for the redirects merged into their target pages."""
        return self.spark.read.parquet(self._at(f"{_REDIRECTS}/aliases"))

    def _run(
        self, stages: Sequence[Stage], pages: DataFrame | None, first_id: int
    ) -> None:
        needs_registry_update = self.registry is not None and not self._record(_IDS)
        labels = [stage.label for stage in stages]
        preassigned_nodes = {PAGE: pages}
        with temporary_scratch(self.spark):
            dump_names = self._dumps_of(*(STAGES if needs_registry_update else stages))
            staged_dumps = StagedDumps(self.dumps, dump_names, used_only=True)
            graph = staged_dumps.graph()
            if self.fold_redirects:
                aliases = (
                    self._find_aliases(graph) if PAGE in labels else self.aliases()
                )
                graph = AliasResolvedGraph(graph, aliases)
            graph.keeps_pairs = self.page_properties is not None
            if needs_registry_update:
                previous_registry = read_registry(self.spark, self.registry)
                update_registry(previous_registry, graph.named_nodes(), self._at(_IDS))
                self._mark(_IDS)
            if self.registry is not None:
                labels, preassigned_nodes = (
                    [],
                    preassigned_nodes | self._registered_nodes(graph, labels),
                )
            id_space = _IdSpace(graph, preassigned_nodes, labels, first_id)
            # Stages can run concurrently: they depend on upstream stages' IDs, not their files.
            run_concurrently(
                self.spark,
                *(partial(self._run_stage, s, staged_dumps, id_space) for s in stages),
            )

    def _run_stage(
        self, stage: Stage, staged_dumps: StagedDumps, id_space: _IdSpace
    ) -> None:
        quarantine_path = self._at(stage.quarantine)
        run_concurrently(
            self.spark,
            lambda: self._write_nodes(stage, id_space),
            lambda: self.output.write(
                stage.relationships, self._relationships(stage, id_space)
            ),
            lambda: quarantined(
                staged_dumps.lines(*self._dumps_of(stage))
            ).write.parquet(quarantine_path),
        )
        self._mark(stage.name, next_id=id_space.id_after(stage.label))

    def _write_nodes(self, stage: Stage, id_space: _IdSpace) -> None:
        nodes = id_space.nodes(stage.label)
        if stage == PAGE_STAGE and self.fold_redirects:
            id_space.graph.aliases_with_ids(nodes).write.parquet(
                self._at(f"{_REDIRECTS}/aliases")
            )
        if stage == PAGE_STAGE and self.page_properties:
            nodes = nodes.join(self.page_properties(id_space.graph), "uri", "left")
        self.output.write(stage.nodes, nodes)

    def _relationships(self, stage: Stage, id_space: _IdSpace) -> DataFrame:
        def build_relationships(kind: RelationshipKind) -> DataFrame:
            type_col = lit(
                self.subcategory_type if kind == SUBCATEGORY else kind.type
            ).alias("type")
            return id_space.relationships(kind).select("start_id", "end_id", type_col)

        relationships = union_all(map(build_relationships, stage.kinds))
        return relationships.distinct() if self.distinct else relationships

    def _find_aliases(self, graph: KnowledgeGraph) -> DataFrame:
        """Return the redirects that resolve to a page and write the rest to `redirects/unresolved`."""
        is_resolved = col("status") == RESOLVED
        graph.redirect_targets.filter(~is_resolved).write.parquet(
            self._at(f"{_REDIRECTS}/unresolved")
        )
        return graph.redirect_targets.filter(is_resolved)

    def _registered_nodes(
        self, graph: KnowledgeGraph, labels: list[str]
    ) -> dict[str, DataFrame]:
        registry = read_registry(self.spark, self.next_registry)

        def attach_ids(label: str) -> tuple[str, DataFrame]:
            label_entries = registry.filter(col("label") == label)
            ids = label_entries.selectExpr("node_id AS id", "label", "uri")
            return label, Staged(graph.node_values(label).join(ids, "uri")).rows

        return dict(
            run_concurrently(
                self.spark, *(partial(attach_ids, label) for label in labels)
            )
        )

    def _dumps_of(self, *stages: Stage) -> list[str]:
        names = [dump for stage in stages for dump in stage.dumps]
        return (
            [*names, REDIRECTS]
            if self.fold_redirects and PAGE_STAGE in stages
            else names
        )

    @cached_property
    def _files(self) -> Files:
        return Files(self.spark)

    def _at(self, relative_path: str) -> str:
        return f"{self.output.path}/{relative_path}"

    @cached_property
    def _input(self) -> dict[str, Any]:
        """Fingerprint of what determines the output: input file names and sizes, and options."""
        paths = {dump: self.dumps.paths[dump] for dump in self._dumps_of(*STAGES)}
        existing_paths = {
            dump: path for dump, path in paths.items() if self._files.exists(path)
        }
        return {
            **{
                dump: self._files.signature(path)
                for dump, path in existing_paths.items()
            },
            "registry": self.registry and self._files.signature(self.registry),
            "vocabulary": vars(self.dumps.vocabulary),
            "headers": [
                self.output.layout(output).header for output in load_set.OUTPUTS
            ],
            "distinct": self.distinct,
            "subcategory_type": self.subcategory_type,
            "fold_redirects": self.fold_redirects,
        }

    def _require_same_input(self) -> None:
        markers = filter(
            None, map(self._record, [_IDS, *(stage.name for stage in STAGES)])
        )
        saved_inputs = (item for marker in markers for item in marker["input"].items())
        if changed := sorted(
            {name for name, value in saved_inputs if self._input.get(name) != value}
        ):
            raise ChangedInputError(
                f"the import began with other input: {', '.join(changed)}"
            )

    def _mark(self, step: str, **metadata: int) -> None:
        marker_json = json.dumps({**metadata, "input": self._input})
        self._files.create(self._at(_completion_marker_path(step)), marker_json + "\n")

    def _record(self, step: str) -> dict[str, Any] | None:
        """Return a step's parsed completion marker, or None if it is missing or truncated."""
        marker_path = self._at(_completion_marker_path(step))
        text = self._files.read(marker_path) if self._files.exists(marker_path) else ""
        return json.loads(text) if text.endswith("}\n") else None

    def _is_finished(self, stage: Stage) -> bool:
        folders = (self.output.folder(output) for output in stage.outputs)
        return self._record(stage.name) is not None and all(
            map(self._files.exists, folders)
        )

    def _written_by(self, stages: Sequence[Stage], with_ids: bool) -> list[str]:
        """List the relative paths this or the previous import writes for `stages` and the registry.

        Completion markers come first, so no step appears complete while its files are being moved.
        """
        names = [name for stage in stages for name in stage.written]
        previous_input = (self._record(PAGE_STAGE.name) or {}).get("input", {})
        if PAGE_STAGE in stages and (
            self.fold_redirects or previous_input.get("fold_redirects")
        ):
            names.append(_REDIRECTS)
        if with_ids and (self.registry is not None or self._record(_IDS)):
            names += [_completion_marker_path(_IDS), _IDS]
        return sorted(
            names, key=lambda name: not name.startswith(_completion_marker_path(""))
        )

    def _leftovers_of(self, names: Sequence[str]) -> list[str]:
        staging_prefixes = tuple(name + STAGING_SUFFIX for name in names)
        entries = self._files.children(self.output.path)
        return [
            entry.name for entry in entries if entry.name.startswith(staging_prefixes)
        ]

    def _set_aside(self, names: Sequence[str], archive_dir: str | None) -> None:
        """Archive the paths in `names` and any staging files left by incomplete writes to them."""
        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:8]}"
        archive_path = f"{archive_dir or self.output.path + '-archive'}/{run_id}"
        for name in [*names, *self._leftovers_of(names)]:
            if self._files.exists(self._at(name)):
                self._files.rename(self._at(name), f"{archive_path}/{name}")


def run_import(
    spark: SparkSession, input_dir: str, output_dir: str, **options: Any
) -> LoadSet:
    """Import the dumps in `input_dir` into `output_dir`, which must not already contain an import.

    `options` are passed to `Importer`.
    """
    dumps = Dumps.find(spark, input_dir)
    output = LoadSet(spark, output_dir, dumps.headings)
    Importer(dumps, output, **options).run()
    return output


def deliver_release(
    spark: SparkSession, release_dir: str, loader_dir: str, work_dir: str
) -> LoadSet:
    """Import a release into `work_dir` and merge it into six bulk load files in `loader_dir`.

    Fails before writing anything if a dump is missing or `loader_dir` is not a valid merge target.
    """
    Dumps.find(spark, release_dir).require()
    LoadSet(spark, work_dir).require_mergeable(loader_dir)
    output = run_import(spark, release_dir, work_dir)
    output.merge_files(loader_dir)
    return output
