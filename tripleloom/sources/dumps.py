"""Access a release's dumps: plain or compressed text, Parquet tables of lines, or a triple table.

Two optional files alongside the dumps configure the release for all jobs. `vocabulary.json` holds
arguments for `Vocabulary.changed`. `settings.json` holds `files`, the published name of each dump,
and `headers`, which overrides the default property names in the load set.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tripleloom.functions.ntriples import TRIPLE_FIELDS, format_triple_line
from tripleloom.session import run_concurrently
from tripleloom.sources.archives import write_bzip2
from tripleloom.sources.files import Files
from tripleloom.vocabulary import DEFAULT_VOCABULARY, DUMPS, REDIRECTS, Vocabulary

TEXT_SUFFIXES = ("", ".nt", ".nt.bz2", ".nt.gz")
VOCABULARY_FILE = "vocabulary.json"
SETTINGS_FILE = "settings.json"
TRIPLE_SCHEMA = ", ".join(f"{column} STRING" for column in ("dump", *TRIPLE_FIELDS))
QUARANTINE_SCHEMA = "dump STRING, value STRING, reason STRING"

Settings = Mapping[str, Mapping[str, str]]
_ALL_DUMPS = (*DUMPS, REDIRECTS)
# Gzip is not splittable, so keep files small to allow parallel reads.
_GZIP_OPTIONS = {"maxRecordsPerFile": "100000", "zlib.compress.level": "THREE"}


@dataclass(frozen=True)
class Dumps:
    """A release's dump paths, vocabulary and load set header overrides (`headings`).

    `format` is 'text', 'parquet' for tables of lines, or 'triples' for the output of `ingest`.
    """

    spark: SparkSession
    paths: Mapping[str, str]
    format: str = "text"
    vocabulary: Vocabulary = DEFAULT_VOCABULARY
    headings: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> "Dumps":
        """Detect the dumps in `folder`: `<dump>.parquet` tables, a triple table, or else text."""
        files = Files(spark)
        if files.matches(f"{folder}/dump_*.parquet"):
            return cls._in(
                spark, folder, {d: f"{d}.parquet" for d in _ALL_DUMPS}, "parquet"
            )
        if files.exists(f"{folder}/triples") and files.exists(f"{folder}/line_counts"):
            return cls._in(spark, folder, dict.fromkeys(DUMPS, "triples"), "triples")
        return cls.text(spark, folder)

    @classmethod
    def text(
        cls,
        spark: SparkSession,
        folder: str,
        file_names: Mapping[str, str] | None = None,
    ) -> "Dumps":
        """Locate text dumps at `<folder>/<dump>`, as files or folders with any of `TEXT_SUFFIXES`.

        Dump names can be overridden in the settings or by `file_names`, which takes precedence.
        Archives are read directly and bzip2 is splittable, so there is no need to decompress first.
        """
        existing_names = {entry.name for entry in Files(spark).children(folder)}
        overrides = {
            **_read_json(spark, folder, SETTINGS_FILE).get("files", {}),
            **(file_names or {}),
        }
        if unknown := overrides.keys() - _ALL_DUMPS:
            raise ValueError(f"there is no dump called {', '.join(sorted(unknown))}")
        names = {
            dump: next(
                (
                    stem + suffix
                    for suffix in TEXT_SUFFIXES
                    if stem + suffix in existing_names
                ),
                stem,
            )
            for dump, stem in ({dump: dump for dump in _ALL_DUMPS} | overrides).items()
        }
        return cls._in(spark, folder, names, "text")

    @classmethod
    def _in(
        cls, spark: SparkSession, folder: str, names: Mapping[str, str], fmt: str
    ) -> "Dumps":
        paths = {dump: f"{folder}/{names.get(dump, dump)}" for dump in _ALL_DUMPS}
        header_overrides = _read_json(spark, folder, SETTINGS_FILE).get("headers", {})
        return cls(spark, paths, fmt, read_vocabulary(spark, folder), header_overrides)

    def require(self, dumps: Iterable[str] = DUMPS) -> None:
        """Raise `FileNotFoundError` if any of `dumps` is missing."""
        files = Files(self.spark)
        missing = [
            self.paths[dump] for dump in dumps if not files.exists(self.paths[dump])
        ]
        if missing:
            raise FileNotFoundError(f"missing dumps: {', '.join(missing)}")

    def lines(self, *dumps: str) -> DataFrame:
        """Return (dump, value) for every line of `dumps`, defaulting to all six.

        Lines from a triple table are re-serialized and include no blank lines or comments.
        """
        return reduce(DataFrame.unionByName, map(self._lines, dumps or DUMPS))

    def stored(self, dump: str) -> DataFrame:
        """Read a dump in its stored form: raw lines or parsed triples."""
        if self.format != "triples":
            return self._lines(dump)
        triples = self.spark.read.schema(TRIPLE_SCHEMA).parquet(self.paths[dump])
        return triples.filter(col("dump") == dump).select("dump", *TRIPLE_FIELDS)

    def stored_quarantine(self, dump: str) -> DataFrame:
        """Return (dump, value) for the malformed lines quarantined alongside a triple table."""
        path = f"{self.paths[dump].rpartition('/')[0]}/quarantine"
        malformed = self.spark.read.schema(QUARANTINE_SCHEMA).parquet(path)
        return malformed.filter(col("dump") == dump).drop("reason")

    def as_text(
        self, folder: str, dumps: Iterable[str] = DUMPS, compression: str = "gzip"
    ) -> "Dumps":
        """Export Parquet line tables verbatim as text in `folder`. A no-op for other formats."""
        if self.format != "parquet":
            return self
        lines = {dump: self.lines(dump) for dump in dumps}
        return write_dumps(
            lines, folder, compression, self.vocabulary, {"headers": self.headings}
        )

    def _lines(self, dump: str) -> DataFrame:
        if self.format == "triples":
            serialized = self.stored(dump).select(
                "dump", format_triple_line().alias("value")
            )
            return serialized.unionByName(self.stored_quarantine(dump))
        reader = self.spark.read.format(self.format).schema("value STRING")
        return reader.load(self.paths[dump]).select(lit(dump).alias("dump"), "value")


def read_vocabulary(spark: SparkSession, folder: str) -> Vocabulary:
    """What `<folder>/vocabulary.json` says, in the arguments of `Vocabulary.changed`, if any."""
    return DEFAULT_VOCABULARY.changed(**_read_json(spark, folder, VOCABULARY_FILE))


def write_dumps(
    lines: Mapping[str, DataFrame],
    folder: str,
    compression: str = "none",
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    settings: Settings | None = None,
) -> Dumps:
    """Write each dump's `value` column as UTF-8 text, under its name or the one in `settings`."""
    spark, settings = next(iter(lines.values())).sparkSession, settings or {}

    def write(dump: str) -> None:
        path = f"{folder}/{settings.get('files', {}).get(dump, dump)}"
        if compression == "bzip2":
            return write_bzip2(lines[dump], path)
        options = _GZIP_OPTIONS if compression == "gzip" else {}
        lines[dump].select("value").write.options(**options).text(path, compression)

    run_concurrently(spark, *(partial(write, dump) for dump in lines))
    write_release_metadata(spark, folder, vocabulary, settings)
    return Dumps.text(spark, folder)


def write_release_metadata(
    spark: SparkSession, folder: str, vocabulary: Vocabulary, settings: Settings
) -> None:
    """Write the vocabulary and settings files to `folder`, skipping any that already exist."""
    files = Files(spark)
    for name, content in (
        (VOCABULARY_FILE, vars(vocabulary)),
        (SETTINGS_FILE, settings),
    ):
        if not files.exists(f"{folder}/{name}"):
            files.create(f"{folder}/{name}", json.dumps(content, indent=2))


def _read_json(spark: SparkSession, folder: str, name: str) -> dict:
    files, path = Files(spark), f"{folder}/{name}"
    return json.loads(files.read(path)) if files.exists(path) else {}
