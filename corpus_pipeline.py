"""From raw documents to tokens for training, in five stages.

Documents in no known language go, near duplicates are cut to one document,
personal values get pseudonyms, the sources are mixed to their weights, and
the texts are encoded. Every stage gets all rows that the one before it
returned. Between stages the rows are written to the shared checkpoint
folder, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm import byte_bpe, fingerprints, language_id, pseudonyms, source_mix
from aerotrace.llm.jobs import pseudonym_key
from aerotrace.llm.storage import stored
from aerotrace.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop texts without letters and those where no language prevails."""
    model = language_id.fit_model(language_id.sample_for_fit(docs))
    return language_id.in_known_language(docs, model)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group whose 3-word fingerprints differ by 2 bits at most."""
    return fingerprints.without_near_duplicates(docs, shingle_words=3, max_bits=2)


def replace_personal_values(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal numbers, dates and addresses by linked pseudonyms."""
    return pseudonyms.pseudonymise(docs, pseudonym_key(spark))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents so that the sources' words follow the weights 1, 2, 3."""
    return source_mix.mixed_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every text: doc_id, n_tokens, ids."""
    return byte_bpe.encode(docs).select("doc_id", F.size("ids").alias("n_tokens"), "ids")


STAGES = [
    ("language ID", keep_known_languages),
    ("SimHash near-dedup", drop_near_duplicates),
    ("personal data", replace_personal_values),
    ("source mix", mix_sources),
    ("byte-level BPE", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages on the table ``documents``; returns the encoded texts."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
