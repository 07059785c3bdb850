"""From raw documents to token ids of a clean corpus.

Texts without a language go first, then lines that other documents hold
already, near copies of documents, and documents that give benchmark items
away. What is left is encoded for training.

Every stage takes the documents that the one before it kept, as stored, and
all but the last return documents again, with the same columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.byte_bpe import encoding_digests, vocabulary_path
from vitrine.llm.decontamination import without_benchmark
from vitrine.llm.languages import UNDETERMINED, identify, train_on_documents
from vitrine.llm.lines import drop_repeated_lines
from vitrine.llm.simhash import near_duplicate_groups
from vitrine.sources.staging import Staging


def label_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Set `lang` to the language of the text; documents without one go."""
    found = identify(F.col("text"), train_on_documents(docs), spark)["lang"]
    columns = [F.col("language").alias("lang") if name == "lang" else F.col(name) for name in docs.columns]
    return docs.withColumn("language", found).where(F.col("language") != UNDETERMINED).select(columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut lines that a document of smaller id holds; `n_chars` follows the text."""
    return drop_repeated_lines(docs).withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near copies only the document of smallest id stays."""
    groups = near_duplicate_groups(docs, shingle_words=4, max_bits=4)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold an item of the benchmark go."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, with digests of the ids and of what they decode to."""
    return encoding_digests(docs, vocabulary_path())


STAGES = [
    ("language_id", label_languages),
    ("line_dedup", drop_shared_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in `sf_dir`; the result of each is stored for the next."""
    staging = Staging(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = staging.save(stage(spark, docs, sf_dir))
    return docs
