"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as (spark, docs, data_dir), and returns a
frame with the same columns; the last one returns packed pieces.  ``run`` writes every stage's result as
Parquet under the session's shared checkpoint folder and reads it again for the next.  At its end only the
packed pieces are left there.

No stage changes a null text, and an empty text counts as clean.  Rows that share a doc_id, and repeated
rows, stand or fall together, except that each of them is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.llm import decontaminate, jaccard, packing, substrings, toxicity
from actlake.session import stored_result


def _set_aside(docs: DataFrame) -> DataFrame:
    """The id, the text and all other columns in one, so that no operator's columns clash with them."""
    return docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in ("doc_id", "text"))).alias("_rest"))


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` again."""
    return found.select(*(c if c in ("doc_id", "text") else F.col("_rest")[c].alias(c) for c in docs.columns))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents that a classifier trained on the labels takes for less than half likely toxic."""
    model = toxicity.fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return _restored(toxicity.with_toxicity(_set_aside(docs), model).where("toxicity < 0.5"), docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of every group of near copies."""
    copies = jaccard.similar_groups(docs).where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut strings of 400 bytes and more that occur more than once; documents with nothing left go."""
    left = substrings.without_repeats(_set_aside(docs)).where("n_removed = 0 or text != ''")
    if "n_chars" in docs.columns:
        length = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(F.col("_rest.n_chars"))
        left = left.withColumn("_rest", F.col("_rest").withField("n_chars", length.cast(docs.schema["n_chars"].dataType)))
    return _restored(left, docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents of whose words less than a twentieth stands in benchmark items."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return _restored(decontaminate.with_contamination(_set_aside(docs), benchmark).where("not contaminated"), docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 2048 tokens."""
    return packing.pack(packing.token_pieces(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", keep_one_of_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the whole table ``documents``."""
    *filters, (last_name, last) = STAGES

    def packed() -> DataFrame:
        docs = spark.read.parquet(f"{data_dir}/documents.parquet")
        for name, stage in filters:
            docs = stored_result(lambda: stage(spark, docs, data_dir), name)
        return last(spark, docs, data_dir)

    return stored_result(packed, last_name)
