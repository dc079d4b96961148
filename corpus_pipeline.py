"""From raw documents to training shards.

``STAGES`` lists the steps in order.  Each takes the session, the documents
the step before it kept and the folder with the other tables, and returns
documents again; only the last adds columns, ``shard`` and ``slot``.
:func:`run` applies them all, writing every step's result to the shared
folder so that a lost executor never costs more than one step.  What a step
read or wrote on its way is removed once its result is there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgeloom.llm import decontamination, language, mixing, sharding, simhash
from edgeloom.llm.frames import read_documents
from edgeloom.sources.workspace import intermediates_removed, remove_intermediate, write_intermediate


def tell_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any letters go; missing labels are filled in where the text tells."""
    return language.keep_identified(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies stays."""
    return simhash.keep_one_of_each(docs)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of benchmark items are cut, and documents made mostly of them go."""
    clean = decontamination.remove_contamination(docs, read_documents(spark, sf_dir, "benchmark"))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sources reach their target shares; small ones are repeated in whole
    passes.  The rows come in the order of the mixture."""
    order = ["mix.slot", "mix.place"]
    return mixing.mix(docs).repartitionByRange(*order).sortWithinPartitions(*order).drop("mix")


def cut_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Equal shards along a curve through source, language and size."""
    return sharding.clustered(docs)


STAGES = [
    ("language ID", tell_language),
    ("near-duplicate removal", drop_near_copies),
    ("benchmark decontamination", remove_benchmark_text),
    ("source mixing", mix_sources),
    ("sharding", cut_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs, before = read_documents(spark, sf_dir), None
    for _, stage in STAGES[:-1]:
        with intermediates_removed(spark) as made:
            docs, written = write_intermediate(stage(spark, docs, sf_dir), "corpus")
            made.remove(written)
        if before:
            remove_intermediate(spark, before)
        before = written
    return STAGES[-1][1](spark, docs, sf_dir)
