"""Extract the main text from web pages.

Each page is flattened into text blocks. A decision tree classifies each block using its word count and
link density, those of its neighbours, and its context in the markup. The tree is trained with Spark ML
and compiled to a column expression, so blocks are classified and reassembled without a shuffle.
"""

from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from py4j.java_gateway import JavaObject
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, arrow_udf, col, lit, posexplode, when
from pyspark.sql.pandas.types import from_arrow_type

from entrymart.llm.corpus import null_to_empty
from entrymart.llm.html_blocks import FEATURES, parse_blocks
from entrymart.llm.tasks import byte_lengths, prepare_session, split_by_budget

_BLOCKS_TYPE = pa.list_(
    pa.struct([("text", pa.string()), *((name, pa.float64()) for name in FEATURES)])
)
_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class BlockDecisionTree:
    """A decision tree node. Leaves hold only a prediction; splits route to ``low`` when feature <= threshold."""

    is_content: bool
    feature: str | None = None
    threshold: float = 0.0
    low: Self | None = None
    high: Self | None = None

    @classmethod
    def train(cls, labelled_df: DataFrame, max_depth: int = 7) -> Self:
        """Train on the output of `extract_text_blocks`, labelled with a boolean ``is_content`` column."""
        training_df = VectorAssembler(
            inputCols=list(FEATURES), outputCol="features"
        ).transform(
            labelled_df.select(
                *FEATURES, col("is_content").cast("double").alias("label")
            ).dropna()
        )
        classifier = DecisionTreeClassifier(
            maxDepth=max_depth, minInstancesPerNode=6, maxBins=64, seed=0
        )
        return cls._from_node(classifier.fit(training_df)._java_obj.rootNode())

    @classmethod
    def _from_node(cls, node: JavaObject) -> Self:
        if not node.numDescendants():
            return cls(node.prediction() == 1)
        split = node.split()
        children = map(cls._from_node, (node.leftChild(), node.rightChild()))
        return cls(
            node.prediction() == 1,
            FEATURES[split.featureIndex()],
            split.threshold(),
            *children
        )

    def accepts(self, block: Column) -> Column:
        """Return whether a block, given as a struct of its features, is classified as main text."""
        if self.feature is None:
            return lit(self.is_content)
        is_low = block[self.feature] <= self.threshold
        return when(is_low, self.low.accepts(block)).otherwise(self.high.accepts(block))


def extract_main_text(pages: DataFrame, tree: BlockDecisionTree) -> DataFrame:
    """Return one row per page with ``page_id``, ``url`` and ``text``, its content blocks joined by spaces in order.

    Character references are decoded and whitespace is collapsed to single spaces. Pages are never
    truncated. Null, empty or boilerplate-only HTML yields empty text. Null ids, null URLs and duplicate
    rows are preserved, extra columns are ignored, and empty input returns no rows.
    """
    content_blocks = F.filter("blocks", tree.accepts)
    return _with_blocks(pages).select(
        "page_id", "url", array_join(content_blocks["text"], " ").alias("text")
    )


def extract_text_blocks(pages: DataFrame) -> DataFrame:
    """Return one row per block with its ``page_id``, ``place``, ``text`` and features, for labelling training data."""
    blocks = _with_blocks(pages).select(
        "page_id", posexplode("blocks").alias("place", "block")
    )
    return blocks.select("page_id", "place", "block.*")


def _with_blocks(pages: DataFrame) -> DataFrame:
    prepare_session(pages.sparkSession)
    parse_html_udf = arrow_udf(_parse_html_batch, from_arrow_type(_BLOCKS_TYPE))
    return pages.select(
        "page_id", "url", parse_html_udf(null_to_empty("html")).alias("blocks")
    )


def _parse_html_batch(htmls: pa.Array) -> pa.Array:
    chunks = (
        htmls[start:stop].to_pylist()
        for start, stop in split_by_budget(byte_lengths(htmls), _BATCH_BYTES)
    )
    return pa.concat_arrays(
        [
            pa.array([parse_blocks(html) for html in chunk], _BLOCKS_TYPE)
            for chunk in chunks
        ]
    )
