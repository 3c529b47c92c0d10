"""Queries that apply each corpus operator to a full table in an input folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erari.llm import recipe
from erari.llm.chat import find_maximal_conversations, render_conversations
from erari.llm.collocations import find_top_collocations
from erari.llm.exact_dedup import find_exact_duplicates
from erari.llm.html_extraction import extract_main_texts
from erari.llm.jaccard import JaccardJoinConfig, cluster_near_duplicates
from erari.llm.language_id import fit_language_profiles, with_language
from erari.llm.quality import build_quality_report
from erari.llm.repeated_spans import remove_repeated_spans
from erari.llm.tables import read_corpus_table
from erari.llm.tokens import Vocabulary
from erari.llm.toxicity import fit_toxicity
from erari.llm.training_shards import ShardLayout, write_shards
from erari.workspace import scratch_folder

TOXICITY_THRESHOLD = 0.7


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document with its exact-duplicate group. The largest id in each group is the one to keep."""
    return find_exact_duplicates(read_corpus_table(spark, folder, "documents")).drop(
        "text_key"
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_texts(read_corpus_table(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def chat_transcripts(spark: SparkSession, folder: str) -> DataFrame:
    """Render the maximal conversations as training texts, with the spans included in the loss."""
    return render_conversations(
        find_maximal_conversations(read_corpus_table(spark, folder, "conversations"))
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    return recipe.plan_training_mix(
        read_corpus_table(spark, folder, "documents")
    ).decisions()


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents, and return removal counts and a digest of what remains."""
    return remove_repeated_spans(read_corpus_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's counts, distances and verdict under the quality rules."""
    return build_quality_report(read_corpus_table(spark, folder, "documents"))


def training_order(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as binary shards to a scratch folder, and return the sequence index."""
    vocabulary = Vocabulary.load(spark, recipe.VOCABULARY_FILE)
    layout = ShardLayout(recipe.END_OF_TEXT_ID)
    return write_shards(
        read_corpus_table(spark, folder, "documents"),
        scratch_folder(spark),
        vocabulary,
        layout,
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's toxicity. Labels for a third of the ids are held out to evaluate the model."""
    documents = read_corpus_table(spark, folder, "documents")
    labels = read_corpus_table(spark, folder, "labels")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
    model = fit_toxicity(documents, labels.filter(~held_out))
    return model.with_scores(documents.select("doc_id", "text")).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "n_tokens",
        "ordinary_log_likelihood",
        "toxic_log_likelihood",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document piece in packed sequences of at most 1,024 tokens."""
    return recipe.plan_packing(read_corpus_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster documents whose sets of four-word shingles have a Jaccard similarity of at least 0.85."""
    config = JaccardJoinConfig(ngram=4, threshold=0.85)
    return cluster_near_duplicates(
        read_corpus_table(spark, folder, "documents"), config
    ).drop("text_key")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language. A quarter of the ids are held out to evaluate the profiles."""
    documents = read_corpus_table(spark, folder, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    profiles = fit_language_profiles(documents.filter(~held_out))
    return with_language(
        documents.select("doc_id", held_out.alias("held_out"), "text"), profiles
    ).drop("text")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of two to five words, among those seen at least 100 times."""
    return find_top_collocations(read_corpus_table(spark, folder, "documents"))
