"""Queries that run each operator with its production settings on a full table in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, length

from entrymart.llm.corpus import read_table
from entrymart.llm.exact_duplicates import find_exact_duplicates
from entrymart.llm.html_examples import generate_labelled_blocks
from entrymart.llm.html_text import BlockDecisionTree, extract_main_text
from entrymart.llm.language_id import LanguageModel
from entrymart.llm.mixing import MixConfig, plan_mix, round_robin_weights
from entrymart.llm.near_duplicates import find_near_duplicates
from entrymart.llm.packing import pack_sequences, explode_pieces
from entrymart.llm.surrogates import replace_personal_data
from entrymart.llm.token_store import TokenStore
from entrymart.llm.tokenization import DocumentEncoder, tokenizer_file
from entrymart.llm.url_filter import ALLOW, BLOCK, classify_urls, create_rule_table
from entrymart.storage.scratch import create_workspace

SURROGATE_KEY_SETTING = "spark.entrymart.surrogateSecret"
# For demos only: this key is public, so surrogates generated with it are vulnerable to dictionary attacks.
DEMO_SURROGATE_KEY = "entrymart-trial"

MIX_WEIGHTS = (5, 2, 1)
MIX_CONFIG = MixConfig(total_share=1.5, max_repeats=2)
URL_RULES = (
    (ALLOW, "com", "/"),
    (BLOCK, "example.com", "/en/"),
    (ALLOW, "www.example.com", "/en/"),
    (BLOCK, "net", "/es/"),
    (BLOCK, "net", "/fr/"),
)


def packing_encoder(spark: SparkSession) -> DocumentEncoder:
    """Load the encoder with the tokenizer and end token id used for training sequences."""
    return DocumentEncoder.load(spark, tokenizer_file("word_bpe_49k.json"), end_id=1)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate class, using five-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document with the same text, ignoring ASCII case."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = explode_pieces(
        pack_sequences(read_table(spark, data_dir, "documents"), packing_encoder(spark))
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "size_class",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. URLs that match no rule are allowed."""
    verdicts = classify_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its personal data replaced by surrogates, along with their spans."""
    key = spark.conf.get(SURROGATE_KEY_SETTING, DEMO_SURROGATE_KEY)
    pseudonymized = replace_personal_data(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), key
    )
    return pseudonymized.selectExpr(
        "doc_id", "text", "bigint(size(entities)) AS n_entities", "entities"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the size of the corpus."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"),
        round_robin_weights(MIX_WEIGHTS),
        MIX_CONFIG,
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a new token store, read them back and return their offsets and checksums."""
    store = TokenStore(spark, create_workspace(spark, "token-store").location.uri)
    encoder = DocumentEncoder.load(spark, tokenizer_file("byte_bpe_50k.json"), end_id=0)
    store.write(read_table(spark, data_dir, "documents"), encoder)
    return store.read().select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main content as plain text, along with its length."""
    texts = extract_main_text(
        read_table(spark, data_dir, "pages"),
        BlockDecisionTree.train(generate_labelled_blocks(spark)),
    )
    return texts.withColumn("n_chars", length("text").cast("bigint"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans. The 25% marked ``held_out`` are excluded from training."""
    documents = read_table(spark, data_dir, "documents")
    held_out = expr("crc32(string(doc_id)) % 4 <=> 2")
    prediction = LanguageModel.train(documents.filter(~held_out)).identify()
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    )
    return scored.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.spans"
    )
