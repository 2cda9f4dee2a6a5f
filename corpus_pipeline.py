"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of tables) and returns the documents it
keeps, in the columns of ``documents``; the last returns the packing plan. Every
stage's result is written before the next one reads it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flightmart.llm.jaccard_join import join_similar
from flightmart.llm.line_dedup import dedup_lines
from flightmart.llm.mixing import mix_sources
from flightmart.llm.packing import pack_documents
from flightmart.llm.quality_rules import keep_good
from flightmart.llm.shared import Workspace, members_only
from flightmart.sources.feeds import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return keep_good(docs, read_table(spark, tables, "labels"))


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take lines that five or more documents share out of all but one of them.

    Documents with a null id or text stay as they are, but for a null text,
    which becomes empty; all rows of a repeated id stay.
    """
    new = {"text": F.col("kept"), "n_chars": F.char_length("kept").cast("long")}
    # the other columns travel as one, so that none can have a name that the operator uses
    whole = docs.select("doc_id", "text", F.struct(*[c for c in docs.columns if c not in new]).alias("document"))
    return dedup_lines(whole, carry=["document"]).select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def number_rows(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """(row, document): every row as a struct with a number that tells rows with a null or repeated id apart.

    The number is made of a row's file and its place there, so that documents
    read from files need not be written again to keep it.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:  # not from files
        docs = Workspace(spark, "numbered").save(docs, "documents")
    paths = sorted(r[0] for r in docs.select("_metadata.file_path").distinct().collect())
    files = spark.createDataFrame(list(enumerate(paths)), "file long, path string")
    return docs.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.row_index").alias("at"), F.struct(*docs.columns).alias("document")).join(
        F.broadcast(files), "path").select((F.shiftleft("file", 40) + F.col("at")).alias("row"), "document")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of near-copies.

    Texts without words are nobody's copies; of those that repeat an id one row stays.
    """
    numbered = number_rows(spark, docs)
    wordless, named = F.col("n_shingles") == 0, F.col("doc_id").isNotNull()
    grouped = Workspace(spark, "near-copies").save(
        join_similar(numbered.select("row", "document.text"), id_col="row").join(numbered.select("row", "document.doc_id"), "row").select(
            "row", "doc_id", F.when(~(wordless & named), F.col("component_id")).alias("group"), F.when(wordless, F.col("doc_id")).alias("same_id")), "groups")
    kept = grouped.groupBy("group", "same_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))["row"].alias("row"))
    dropped = Workspace(spark, "near-copies").save(grouped.select("row").join(kept, "row", "left_anti"), "dropped")
    # only rows that may be among the dropped ones take part in the join; most texts stay where they are
    doubtful = members_only(dropped, "row")(F.col("row"))
    left = numbered.where(~doubtful).unionByName(numbered.where(doubtful).join(dropped, "row", "left_anti"))
    return left.select("document.*")


def order_by_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Put the documents in an order in which every stretch holds the sources in their target proportions.

    Every row stays, also those with null or repeated ids; a null source is one of its own.
    """
    numbered = number_rows(spark, docs)
    places = mix_sources(numbered.select("row", "document.doc_id", "document.source", "document.text"), carry=["row"])
    return numbered.join(places.select("row", "slot", "place"), "row").orderBy("slot", "place").select("document.*")


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Plan training sequences that hold every token of the remaining documents, in the order in which they were written."""
    return pack_documents(docs, order=[F.col("_metadata.file_name"), F.col("_metadata.row_index")])


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_shared_lines),
    ("near-copies", drop_near_copies),
    ("source mixing", order_by_mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Run all stages on the table ``documents``; returns the packing plan."""
    work = Workspace(spark, "corpus-pipeline")
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
