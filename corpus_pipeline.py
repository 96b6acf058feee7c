"""Pipeline that turns raw documents into packed training sequences.

Every stage takes the Spark session, the previous stage's output, and the directory of corpus
tables. All stages except the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from entrymart.llm.corpus import read_table, auto_shuffle_partitions
from entrymart.llm.exact_duplicates import drop_exact_duplicates
from entrymart.llm.language_id import LanguageModel, filter_identified_documents
from entrymart.llm.mixing import mix_documents, round_robin_weights
from entrymart.llm.near_duplicates import drop_near_duplicates
from entrymart.llm.packing import pack_sequences
from entrymart.llm.queries import MIX_CONFIG, MIX_WEIGHTS, packing_encoder
from entrymart.storage.scratch import scratch, create_workspace


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language ID model on the labelled documents and keep those written mainly in a known language."""
    return filter_identified_documents(docs, LanguageModel.train(docs))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, using a 0.8 similarity threshold on five-word shingles."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight. Repeated documents keep their original id."""
    return mix_documents(docs, round_robin_weights(MIX_WEIGHTS), MIX_CONFIG)


def pack_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2,048 token ids, each with its document segments."""
    return pack_sequences(docs, packing_encoder(spark))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each output is written to shared storage; only the last is retained."""
    *intermediate_stages, (final_name, final_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    with auto_shuffle_partitions(docs), scratch(spark, "corpus-stages") as folder:
        for name, stage in intermediate_stages:
            docs = folder.keep(stage(spark, docs, sf_dir), name)
        return create_workspace(spark, "corpus").keep(
            final_stage(spark, docs, sf_dir), final_name
        )
