"""The corpus operators applied to whole stored tables.

Every function takes a session and the folder that holds the tables as
``<table>.parquet``.  Token ids and decoded texts are reported as digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deskline.llm import byte_bpe, decontamination, language_id, license_scan, mixing, ngram_join, quality_classifier
from deskline.llm import phrase_mining, quality_rules, spelling_variants, token_counts, vector_search
from deskline.llm.tables import count_words, id_remainder, read_corpus_table

REJECT_BELOW = 0.3   # probability of good quality under which a document is refused


def license_report(spark: SparkSession, location: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(read_corpus_table(spark, location, "documents"))


def token_digests(spark: SparkSession, location: str) -> DataFrame:
    """Token ids of every document, decoded again: the digests show an exact round trip."""
    docs = read_corpus_table(spark, location, "documents").select("doc_id", "text")
    return byte_bpe.encode_texts(docs, decoded="decoded").select(
        "doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector."""
    vectors = read_corpus_table(spark, location, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree by 85 in a hundred or more."""
    return ngram_join.join_similar_texts(read_corpus_table(spark, location, "documents"))


def line_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding per document; a null text is one empty line."""
    docs = read_corpus_table(spark, location, "documents")
    lines = docs.select("doc_id", F.split(F.coalesce("text", F.lit("")), "(?<=\n)").alias("sections"))
    counted = token_counts.count_section_tokens(lines)
    return counted.select("doc_id", F.posexplode("section_tokens").alias("line", "n_tokens"))


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Probability of good quality; a fifth of the ids is held out of training."""
    docs = read_corpus_table(spark, location, "documents").select("doc_id", "text")
    labels = read_corpus_table(spark, location, "labels")
    model = quality_classifier.fit_quality_model(docs, labels.where(id_remainder("doc_id", 5) != 0))
    scored = quality_classifier.score_quality(docs, model)
    return scored.select("doc_id", (F.coalesce(id_remainder("doc_id", 5), F.lit(1)) == 0).alias("held_out"), "score",
                         (F.col("score") >= REJECT_BELOW).cast("int").alias("predicted"))


def document_rules(spark: SparkSession, location: str) -> DataFrame:
    """Rule statistics, distance from the source's centre and verdict of every document."""
    docs = read_corpus_table(spark, location, "documents").select("doc_id", "text", "lang", "source")
    return quality_rules.apply_quality_rules(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "distance")


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    docs = read_corpus_table(spark, location, "documents")
    sized = docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).checkpoint()
    return mixing.mix_sources(sized).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken"), "source")


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out of learning."""
    docs = read_corpus_table(spark, location, "documents").select("doc_id", "text", "lang")
    trees = language_id.fit_language_trees(docs.where(F.coalesce(id_remainder("doc_id", 3), F.lit(1)) != 1))
    predicted = language_id.predict_language(docs.drop("lang"), trees)
    return predicted.select("doc_id", (F.coalesce(id_remainder("doc_id", 3), F.lit(0)) == 1).alias("held_out"),
                            "lang_pred", "score")


def benchmark_passages(spark: SparkSession, location: str) -> DataFrame:
    """Words of every document that stand in ten-word passages of the benchmark's items."""
    docs = read_corpus_table(spark, location, "documents").select("doc_id", "text")
    found = decontamination.find_test_passages(docs, read_corpus_table(spark, location, "benchmark")).select("doc_id", "found.*")
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"), "spans")


def phrase_collocations(spark: SparkSession, location: str) -> DataFrame:
    """The 2000 phrases of each language whose words stick together most."""
    return phrase_mining.best_phrases(read_corpus_table(spark, location, "documents"))


def spelling_groups(spark: SparkSession, location: str) -> DataFrame:
    """Words of all documents with their more frequent spellings; one run of letters in 199 has lost a letter first."""
    return spelling_variants.group_variants(spelling_variants.count_spellings(read_corpus_table(spark, location, "documents"), one_in=199))
