"""Read and write load sets: three node folders and three relationship folders for bulk loading."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from tripleloom.operators.frames import union_all
from tripleloom.session import run_concurrently
from tripleloom.sources import tsv
from tripleloom.sources.files import Files
from tripleloom.sources.single_file import merge_folder, require_mergeable
from tripleloom.sources.tsv import Field, TsvLayout

# Output file schemas, with the column headers that the loader expects.
_ID = Field("id", "bigint")
_LABEL = Field("label", heading="l:label")
PAGE_LAYOUT = TsvLayout(
    Field("uri"),
    _ID,
    _LABEL,
    Field("wiki_url", optional=True),
    Field("title", optional=True),
)
TITLED_LAYOUT = TsvLayout(_ID, _LABEL, Field("uri"), Field("title"))
RELATIONSHIP_LAYOUT = TsvLayout(
    Field("start_id", "bigint", "start"),
    Field("end_id", "bigint", "end"),
    Field("type"),
)


@dataclass(frozen=True)
class Output:
    folder: str
    merged_file: str
    layout: TsvLayout


PAGE_NODES = Output("pagenodes", "page_nodes.csv", PAGE_LAYOUT)
PAGE_RELS = Output("pagerels", "page_rels.csv", RELATIONSHIP_LAYOUT)
CATEGORY_NODES = Output("categorynodes", "category_nodes.csv", TITLED_LAYOUT)
CATEGORY_RELS = Output("categoryrels", "category_rels.csv", RELATIONSHIP_LAYOUT)
ONTOLOGY_NODES = Output("ontologynodes", "ontology_nodes.csv", TITLED_LAYOUT)
ONTOLOGY_RELS = Output("ontologyrels", "ontology_rels.csv", RELATIONSHIP_LAYOUT)
NODE_OUTPUTS = (PAGE_NODES, CATEGORY_NODES, ONTOLOGY_NODES)
RELATIONSHIP_OUTPUTS = (PAGE_RELS, CATEGORY_RELS, ONTOLOGY_RELS)
OUTPUTS = NODE_OUTPUTS + RELATIONSHIP_OUTPUTS


@dataclass
class LoadSet:
    """The six node and relationship folders under `path`.

    `headings` maps default column headers to custom ones. `page_fields` are extra page columns,
    appended after `title`.
    """

    spark: SparkSession
    path: str
    headings: Mapping[str, str] = field(default_factory=dict)
    page_fields: Sequence[Field] = ()

    def __post_init__(self) -> None:
        self.path = self.path.rstrip("/")

    def folder(self, output: Output) -> str:
        return f"{self.path}/{output.folder}"

    def layout(self, output: Output) -> TsvLayout:
        extra_fields = self.page_fields if output == PAGE_NODES else ()
        return TsvLayout(*output.layout.fields, *extra_fields).renamed(self.headings)

    def write(self, output: Output, df: DataFrame) -> None:
        self.layout(output).write(df, self.folder(output))

    def read(self, output: Output) -> DataFrame:
        return self.layout(output).read(self.spark, self.folder(output))

    def nodes(self) -> DataFrame:
        """Read (label, uri, id) from all node folders."""
        return union_all(
            self.read(output).select("label", "uri", "id") for output in NODE_OUTPUTS
        )

    def relationships(self) -> DataFrame:
        """Read (start_id, end_id, type) from all relationship folders."""
        return RELATIONSHIP_LAYOUT.read(
            self.spark, *map(self.folder, RELATIONSHIP_OUTPUTS)
        )

    def row_counts(self) -> DataFrame:
        """Return (folder, row_count) for all six folders."""
        counts = (
            self.read(output).agg(lit(output.folder), count("*")) for output in OUTPUTS
        )
        return union_all(count_df.toDF("folder", "row_count") for count_df in counts)

    def describe(self) -> DataFrame:
        """Return one `tsv.describe` summary row per `folder`."""
        folders = {output.folder: self.folder(output) for output in OUTPUTS}
        return tsv.describe(self.spark, folders).withColumnRenamed("name", "folder")

    def merge_files(self, target_dir: str | None = None) -> dict[str, str]:
        """Merge each folder into a single file in `target_dir`, which defaults to `path`.

        The target may be on another file system, such as the one the loader reads. Returns the
        merged file paths, keyed by file name.
        """
        targets = self.require_mergeable(target_dir)
        merge_tasks = (
            partial(merge_folder, self.spark, self.folder(o), targets[o])
            for o in OUTPUTS
        )
        run_concurrently(self.spark, *merge_tasks)
        return {output.merged_file: path for output, path in targets.items()}

    def require_mergeable(self, target_dir: str | None = None) -> dict[Output, str]:
        """Validate and return the target paths of `merge_files`. Call before importing to fail fast."""
        folder = (target_dir or self.path).rstrip("/")
        require_mergeable(self.spark, folder)
        targets = {output: f"{folder}/{output.merged_file}" for output in OUTPUTS}
        Files(self.spark).require_absent(targets.values())
        return targets
