"""From raw documents to packed training sequences, stage by stage.

Each stage gets what the one before kept, as a table, and returns the next table.
All but the last return the columns of ``documents``: ``doc_id, text, lang, source, n_chars``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.benchmark_leaks import drop_contaminated
from adpulse.llm.near_duplicates import near_duplicates
from adpulse.llm.packing import pack_documents
from adpulse.llm.perplexity_filter import keep_likely_documents
from adpulse.llm.site_boilerplate import drop_site_boilerplate
from adpulse.session import RunTables, materialize


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that a model of trusted text finds unlikely."""
    return keep_likely_documents(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without lines that a source repeats on many of its documents."""
    cleaned = drop_site_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group; rows that share its id all stay."""
    dropped = near_duplicates(docs).where("NOT kept").select("doc_id").distinct()
    return docs.join(dropped.hint("shuffle_hash"), "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that hold a benchmark passage."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """What is left, packed into training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_text),
    ("boilerplate", drop_boilerplate),
    ("near duplicates", keep_one_of_each),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def _finished(spark: SparkSession, folder: str, name: str) -> str | None:
    """The table that an earlier run completed for a stage, if there is one."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{name}-*/_SUCCESS")
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks)
    return found[0].getPath().getParent().toString() if found else None


def run(spark: SparkSession, sf_dir: str, resume_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it.

    The tables between the stages are removed at the end. With ``resume_dir``, a shared folder for this
    input alone, they stay there instead, and a run that failed goes on after the last stage it finished.
    """
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    with RunTables(spark) as tables:
        for number, (title, stage) in enumerate(STAGES, 1):
            name = title.replace(" ", "-")
            if resume_dir is None:
                write = tables.store if number < len(STAGES) else materialize
                docs = write(stage(spark, docs, sf_dir), name)
                continue
            path = _finished(spark, resume_dir, name)
            if path is None:
                path = f"{resume_dir}/{name}-{uuid.uuid4().hex[:12]}"
                stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
