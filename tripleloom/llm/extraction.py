"""Extract the main text of web pages by classifying text blocks with a decision tree.

Python is only used to split pages into blocks. The tree is trained with Spark ML on labelled pages
and compiled into a single column expression. It classifies each block using markup hints and the
word counts and link densities of the block and its neighbours. Extraction is row-wise, so it needs
no shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    get,
    inline,
    lit,
    struct,
    transform,
    when,
    zeroifnull,
)

from tripleloom.llm.html_blocks import BLOCK_TYPE, Block, extract_text_blocks
from tripleloom.llm.tasks import with_arrow_columns

# Feature name -> (offset from the block being classified, Block field).
_FEATURES = {
    **{field: (0, field) for field in Block._fields[1:]},
    **{f"previous_{field}": (-1, field) for field in ("words", "link_density")},
    **{f"next_{field}": (1, field) for field in ("words", "link_density")},
}


class Split(NamedTuple):
    """An internal decision tree node. Leaves are True for main text and False otherwise."""

    feature: str
    threshold: float
    at_most: "Split | bool"
    above: "Split | bool"


def train_block_tree(labelled_df: DataFrame, max_depth: int = 7) -> Split | bool:
    """Fit a tree on a small (html, main_blocks) table. `main_blocks` lists the block texts to keep."""

    def build_example(block: Column, index: Column) -> Column:
        label = (
            array_contains("main_blocks", block["text"]).cast("double").alias("label")
        )
        return struct(
            label, *(_block_feature(name, index).alias(name) for name in _FEATURES)
        )

    examples_df = _with_blocks(
        labelled_df.select("html", "main_blocks").dropna()
    ).select(inline(transform("blocks", build_example)))
    train_df = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(examples_df)
    train_df = train_df.select("label", "features").persist()
    classifier = DecisionTreeClassifier(
        maxDepth=max_depth, maxBins=256, minInstancesPerNode=10, impurity="entropy"
    )
    try:
        return _parse_tree(
            iter(classifier.fit(train_df).toDebugString.splitlines()[1:])
        )
    finally:
        train_df.unpersist()


def extract_main_text(pages: DataFrame, tree: Split | bool) -> DataFrame:
    """Add a `text` column with all `html` blocks classified as main text, joined by single spaces.

    Null or empty HTML and pages without main text give an empty string. Malformed markup is parsed
    on a best-effort basis. Rows are processed independently, including duplicates. All columns are
    preserved, except that an existing `text` is overwritten.
    """
    packed_df = pages.drop("text").select("html", struct("*").alias("page"))
    main_blocks = F.filter("blocks", lambda _, index: _tree_to_column(tree, index))
    extracted_df = _with_blocks(packed_df).withColumn(
        "text", array_join(main_blocks["text"], " ")
    )
    return extracted_df.select("page.*", "text")


def _with_blocks(pages: DataFrame) -> DataFrame:
    def parse_blocks(html: pa.Array) -> dict[str, list[list[Block]]]:
        raw_pages = html.cast(pa.large_binary()).fill_null(b"").to_pylist()
        return {
            "blocks": [
                extract_text_blocks(page.decode(errors="replace")) for page in raw_pages
            ]
        }

    return with_arrow_columns(
        pages, f"blocks array<{BLOCK_TYPE}>", parse_blocks, "html"
    )


def _block_feature(name: str, index: Column) -> Column:
    """Return a feature of the block at `index` or of its neighbour, or 0 if out of bounds."""
    offset, field = _FEATURES[name]
    return zeroifnull(get("blocks", index + offset)[field].cast("double"))


def _tree_to_column(tree: Split | bool, index: Column) -> Column:
    if isinstance(tree, bool):
        return lit(tree)
    is_left = _block_feature(tree.feature, index) <= tree.threshold
    return when(is_left, _tree_to_column(tree.at_most, index)).otherwise(
        _tree_to_column(tree.above, index)
    )


def _parse_tree(lines: Iterator[str]) -> Split | bool:
    """Parse the tree from `toDebugString`, Spark ML's only public view of the nodes."""
    line = next(lines)
    if match := re.search(r"If \(feature (\d+) <= (\S+)\)", line):
        left = _parse_tree(lines)
        _ = next(lines)
        right = _parse_tree(lines)
        return Split(list(_FEATURES)[int(match[1])], float(match[2]), left, right)
    return float(line.split()[-1]) == 1
