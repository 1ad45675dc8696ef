"""Corpus jobs. Each applies one operator, with its production settings, to a full table in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, col, crc32, lit, sha2, size

from loanscope.llm.cotraining import fit_quality_model
from loanscope.llm.jaccard_join import JaccardJoin
from loanscope.llm.line_quality import fit_line_labeller, assess_line_quality
from loanscope.llm.mixing import cyclic_weights, plan_mix
from loanscope.llm.multiprobe import nearest_neighbours
from loanscope.llm.pitman_yor import score_documents
from loanscope.llm.retrieval_packing import pack_by_retrieval
from loanscope.llm.suffix_dedup import remove_duplicate_substrings
from loanscope.llm.tag_paths import extract_main_text
from loanscope.sources.tables import repartition_if_small, table_location

SOURCE_WEIGHTS = cyclic_weights([1, 2, 3])
TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(spark, data_dir, name).path)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours, by inner product, of every twentieth embedding."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return nearest_neighbours(embeddings.filter("vec_id % 20 = 0"), embeddings, k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    mix_plan = plan_mix(read_documents(spark, data_dir), SOURCE_WEIGHTS)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "copies", "source"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability and perplexity under a model trained on 80% of the documents."""
    return score_documents(
        read_documents(spark, data_dir), crc32(col("doc_id").cast("string")) % 5 == 1
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of good quality under the co-trained classifier, and whether to keep it."""
    docs = read_documents(spark, data_dir)
    model = fit_quality_model(docs, read_corpus_table(spark, data_dir, "labels"))
    return model.score(docs).select(
        "doc_id", "keep", "score", "content_score", "metadata_score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = repartition_if_small(read_corpus_table(spark, data_dir, "pages"), "page_id")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component, linking pairs with Jaccard similarity >= 0.85 on 4-word shingles."""
    return JaccardJoin.build(
        read_documents(spark, data_dir), n_words=4, threshold=0.85
    ).components()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes, returning per-document counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_documents(spark, data_dir).select("doc_id", "text"), min_length=200
    )
    n_removed = aggregate(
        "removed", lit(0), lambda acc, span: acc + span["stop"] - span["start"]
    )
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        n_removed.cast("long").alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def line_quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether enough of its lines are content."""
    docs = read_documents(spark, data_dir)
    assessed = assess_line_quality(
        docs, fit_line_labeller(docs, read_corpus_table(spark, data_dir, "labels"))
    )
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return assessed.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "n_lines",
        "n_content_lines",
        "content_share",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the 2,048-token sequences, with a checksum of its token ids."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    ).drop("instance", "ids")


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents with the production tokenizer from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = pack_by_retrieval(docs, tokenizer_file, END_OF_DOCUMENT, window=2048)
    doc_cols = (
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
    )
    return pieces.select(*doc_cols, "sequence_id", "offset", "instance", "ids")
