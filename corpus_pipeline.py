"""From raw documents to packed training sequences, one stage after the other.

Each stage takes (spark, docs, data folder) and returns a table that is
written as Parquet and read again as the next stage's documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landshift.llm.langid import fit_languages, identify_languages
from landshift.llm.mixing import mix_sources
from landshift.llm.packing import pack_documents
from landshift.llm.queries import rank_file
from landshift.llm.simhash import simhash_groups
from landshift.session import fresh_path
from landshift.sources.tables import read_table


def aside(docs: DataFrame, used: tuple[str, ...] = ("doc_id", "source", "text")) -> tuple[DataFrame, list[Column]]:
    """``docs`` with every column but the ``used`` ones under a neutral name, and the columns that bring all back.

    No name that an operator adds or replaces can then meet one of the table's own.
    """
    names = [c if c in used else f"document_column_{i}" for i, c in enumerate(docs.columns)]
    return docs.toDF(*names), [F.col(f"`{name}`").alias(c) for name, c in zip(names, docs.columns)]


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without a readable language: no letters, or evenly between two languages.

    Where no document names its language, all that have letters are kept.
    """
    model = fit_languages(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    plain, columns = aside(docs)
    return identify_languages(plain, model).where(~F.col("ambiguous")).select(*columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of every group of near duplicates.

    Rows are told apart by id and text, so rows with a null or repeated id
    count as documents of their own.
    """
    row = F.struct(F.col("doc_id"), F.xxhash64("text").alias("content")).alias("row")
    first = simhash_groups(docs.select(row, "text"), id_column="row").where("row = component_id").select("row").distinct()
    plain, columns = aside(docs)
    return plain.select("*", row).join(first, "row", "left_semi").dropDuplicates(["row"]).select(*columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Write all documents in mixed order, so that every stretch has the sources' target weights."""
    plain, columns = aside(docs)
    return mix_sources(plain).repartitionByRange("mix_slot").sortWithinPartitions("mix_slot", "mix_offset").select(*columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents into 2048-token sequences, one row per piece with its token ids."""
    return pack_documents(docs, rank_file())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix),
    ("sequence packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
