"""The operators of this package applied to a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerotrace.llm import (byte_bpe, collocations, fingerprints, language_id, line_quality, nearest_vectors,
                           pseudonyms, repeated_bytes, repeated_phrases, secrets, source_mix, vector_links, whitening)
from aerotrace.sources.tables import read_table


def source_mix_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix with source weights 1, 2, 3 takes of every document."""
    mixed = source_mix.mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def simhash_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints differ by at most 2 bits."""
    found = fingerprints.near_duplicates(read_table(spark, tables_dir, "documents"),
                                         shingle_words=3, max_bits=2)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"),
                        "component_id")


def token_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of the byte-level BPE tokens of every text and of what they decode to."""
    coded = byte_bpe.decode(byte_bpe.encode(read_table(spark, tables_dir, "documents")))
    line = F.array_join(F.col("ids").cast("array<string>"), " ")
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(line, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents with personal values replaced by linked pseudonyms."""
    return pseudonyms.pseudonymise(read_table(spark, tables_dir, "documents"), pseudonym_key(spark))


def pseudonym_key(spark: SparkSession) -> bytes:
    """The key set in spark.aerotrace.pseudonymKey, or one for trial runs."""
    return spark.conf.get("spark.aerotrace.pseudonymKey", "trial runs only").encode()


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, digest and positions of the secrets in every text."""
    found = secrets.find_secrets(read_table(spark, tables_dir, "documents"))
    base = [rule.kind for rule in secrets.BASE_RULES]

    def of(*kinds: str):
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(of(k)).cast("long").alias(f"n_{k}") for k in base],
                        F.sha2(joined(of(*base)), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter was held out from fitting."""
    docs = read_table(spark, tables_dir, "documents")
    model = language_id.fit_model(language_id.sample_for_fit(docs))
    return (language_id.identify(docs, model)
            .select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score"))


def best_inner_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 5 best partners of every vector whose vec_id is divisible by 50."""
    vectors = read_table(spark, tables_dir, "embeddings")
    found = nearest_vectors.top_scores(vectors, vectors.where(F.col("vec_id") % 50 == 0), k=5)
    return found.select("query_id", "rank", "vec_id", "score")


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors of one label with a cosine of 0.93 or more, and their components."""
    return vector_links.link_vectors(read_table(spark, tables_dir, "embeddings"), least_cosine=0.93)


def phrase_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without 13-word phrases of earlier documents."""
    left = repeated_phrases.remove_repeated_phrases(read_table(spark, tables_dir, "documents"),
                                                    length=13, digest=True)
    return left.select("doc_id", "n_words", "n_removed", F.col("kept").alias("kept_sha256"))


def repeated_byte_removal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every text without strings of 200 bytes that occur twice."""
    left = repeated_bytes.remove_repeated_bytes(read_table(spark, tables_dir, "documents"), length=200, digest=True)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.col("kept").alias("kept_sha256"))


def text_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of every text, and whether enough of it is left after cleaning its lines."""
    found = line_quality.measured(read_table(spark, tables_dir, "documents"))
    return found.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        "base_failed", "kept", "n_lost")


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector on the 8 main axes; a deviation that passes 64 bits is null."""
    found = whitening.whitened(read_table(spark, tables_dir, "embeddings"), count=8)
    return found.withColumn("deviation", F.col("deviation").try_cast("bigint"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 firmest phrases of two and three words of every language."""
    return collocations.collocations(read_table(spark, tables_dir, "documents"), least=10, first=2000)
