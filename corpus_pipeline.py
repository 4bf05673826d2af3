"""From raw documents to packed training sequences, one stored table per stage.

Each stage takes (spark, docs, sf_dir) and works on all that the stage before it
kept. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrec.llm.common import documents, stored
from clickrec.llm.language import fit_languages, identify_language, vocabulary_path
from clickrec.llm.mixing import mix_sources, repeated_as_taken
from clickrec.llm.packing import pack_documents
from clickrec.llm.pseudonyms import pseudonymise
from clickrec.llm.queries import PSEUDONYM_KEY
from clickrec.llm.simhash import simhash_groups


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter; label those that had no language."""
    found = identify_language(docs, fit_languages(docs, vocabulary_path()))
    return found.where("lang_pred != 'und'").select(*[
        F.coalesce("row.lang", "lang_pred").alias(c) if c == "lang" else f"row.{c}"
        for c in docs.columns])


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies.

    Rows go by a hash of their content, so that repeated and missing ids do no
    harm; equal rows are one document. Texts without a word are copies of each other.
    """
    key = "_key" + "_" * max(map(len, docs.columns), default=0)
    keyed = docs.withColumn(key, F.xxhash64(*docs.columns))
    kept = (simhash_groups(keyed, key).where(F.col(key) == F.col("component_id"))
            .select(key).distinct())
    return keyed.join(kept, key, "left_semi").dropDuplicates().select(docs.columns)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal values in the texts by pseudonyms; missing texts stay missing."""
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return pseudonymise(docs, PSEUDONYM_KEY).select(*[
        changed.get(c, F.col(f"row.{c}")).alias(c) for c in docs.columns])


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Bring the sources to their target weights; repeated documents are repeated rows.

    A missing source is a source of its own; texts without words are taken once.
    Packing finds its own order, so the rows are not sorted here.
    """
    return repeated_as_taken(mix_sources(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the mixture into training sequences of 1024 tokens, with their token ids.

    Missing and empty texts are a single end token; an empty mixture packs nothing.
    """
    return pack_documents(docs, keep_ids=True)


STAGES = [
    ("language", keep_known_languages),
    ("near_copies", keep_one_of_near_copies),
    ("personal_data", replace_personal_data),
    ("mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``; each stage is stored."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"corpus-{name}")
    return docs
