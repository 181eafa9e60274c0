"""Stage dumps so each is read only once, as decompression and parsing are the most expensive steps."""

import threading
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit

from tripleloom.functions.ntriples import MALFORMED, SKIPPED, TRIPLE
from tripleloom.graph import KnowledgeGraph
from tripleloom.operators.frames import (
    count_distinct_row_occurrences,
    totals_for,
    union_all,
)
from tripleloom.operators.rules import get_dump_rule
from tripleloom.operators.triples import (
    select_valid_triples,
    classify_lines,
    quarantined,
)
from tripleloom.session import run_concurrently
from tripleloom.sources.dumps import (
    QUARANTINE_SCHEMA,
    TRIPLE_SCHEMA,
    Dumps,
    write_release_metadata,
)
from tripleloom.sources.files import Files
from tripleloom.sources.scratch import Staged, temporary_scratch
from tripleloom.vocabulary import DUMPS

# URI columns compress much better with zstd than with the default Parquet codec.
_CODEC = "zstd"
_MEMORY_EXPANSION_FACTOR = 16


class StagedDumps:
    """Parses each dump on first use and stages it in columnar format for reuse.

    With `used_only`, only malformed lines and the triples used by the import are kept.
    An existing triple table is read in place.
    """

    def __init__(
        self, dumps: Dumps, names: Sequence[str] = DUMPS, used_only: bool = False
    ):
        dumps.require(names)
        self._dumps, self._used_only = dumps, used_only
        self._locks = {name: threading.Lock() for name in names}
        self._staged: dict[str, Staged] = {}

    def lines(self, *names: str) -> DataFrame:
        """Return the classified lines of the named dumps."""
        return union_all(
            run_concurrently(
                self._dumps.spark, *(partial(self._land, n) for n in names)
            )
        )

    def graph(self) -> KnowledgeGraph:
        spark = self._dumps.spark
        vocabulary = self._dumps.vocabulary
        return KnowledgeGraph(
            spark, lambda name: select_valid_triples(self._land(name)), vocabulary
        )

    def discard(self) -> None:
        for staged in self._staged.values():
            staged.discard()

    def _land(self, name: str) -> DataFrame:
        dumps = self._dumps
        if dumps.format == "triples":
            lines_by_kind = {
                TRIPLE: dumps.stored(name),
                MALFORMED: dumps.stored_quarantine(name),
            }
            return union_all(
                df.withColumn("line_kind", lit(k)) for k, df in lines_by_kind.items()
            )
        with self._locks[name]:
            if name not in self._staged:
                lines = classify_lines(dumps.lines(name))
                if self._used_only:
                    is_used = get_dump_rule(name, dumps.vocabulary).accepts()
                    lines = lines.filter(is_used | (col("line_kind") == MALFORMED))
                self._staged[name] = Staged(lines, compression=_CODEC)
            return self._staged[name].rows


def read_triples(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the triple table that `ingest` wrote under `input_dir`."""
    return spark.read.schema(TRIPLE_SCHEMA).parquet(f"{input_dir}/triples")


def ingest(dumps: Dumps, output_dir: str) -> DataFrame:
    """Write the `triples` (partitioned by dump), `quarantine` and `line_counts` tables.

    Any job can then read `output_dir` instead of the raw dumps. Nothing is written unless all six
    dumps exist. Returns line counts per dump, computed from the written tables.
    """
    spark = dumps.spark
    paths = {
        table: f"{output_dir}/{table}"
        for table in ("triples", "quarantine", "line_counts")
    }
    Files(spark).require_absent(paths.values())
    with temporary_scratch(spark):
        lines = StagedDumps(dumps).lines(*DUMPS)
        skipped_count = count_if(col("line_kind") == SKIPPED).alias("skipped")
        counts = lines.groupBy("dump").agg(
            count("*").alias("line_count"), skipped_count
        )
        triples_writer = select_valid_triples(lines).write.partitionBy("dump")
        run_concurrently(
            spark,
            partial(triples_writer.parquet, paths["triples"], compression=_CODEC),
            partial(quarantined(lines).write.parquet, paths["quarantine"]),
            partial(counts.write.parquet, paths["line_counts"]),
        )
    write_release_metadata(
        spark, output_dir, dumps.vocabulary, {"headers": dumps.headings}
    )
    triples = read_triples(spark, output_dir)
    quarantine = spark.read.schema(QUARANTINE_SCHEMA).parquet(paths["quarantine"])
    line_counts = spark.read.schema(counts.schema).parquet(paths["line_counts"])
    occurrence_counts = count_distinct_row_occurrences(
        triples, _MEMORY_EXPANSION_FACTOR
    )
    return totals_for(
        "dump",
        DUMPS,
        line_counts,
        quarantine.groupBy("dump").agg(count("*").alias("quarantined")),
        occurrence_counts.selectExpr(
            "dump", "count AS triples", "1 AS distinct_triples"
        ),
    )
