"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous
stage and ``sf_dir`` is the data directory. All stages but the last preserve their input columns and
pass extra columns through unchanged, whatever their names. Every stage processes full texts without
truncation and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

import os
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quillgraph.llm import language, mixing, secret_scan, simhash
from quillgraph.llm.batches import column
from quillgraph.llm.packing import SequencePacker
from quillgraph.llm.queries import PACKING_VOCABULARY
from quillgraph.plans.sizing import spread
from quillgraph.plans.workspace import new_scratch_path
from quillgraph.sources.store import Outputs


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled documents and drop texts that match no known language.

    A text is dropped if its best cosine similarity is below 0.1, which can also happen to very short
    valid texts. Null and empty texts, and any others without a letter, are always dropped. Rows with a
    null ``lang`` are excluded from training but still classified; nulls in other columns have no effect.
    Duplicate rows are kept or dropped together, and a text tied between languages is kept. If no
    language can be learned, all rows are kept.
    """
    docs = spread(docs)
    return language.drop_unknown_languages(docs, language.train_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one from each group of exact and near duplicates.

    The document with the smallest id is kept, and a content hash breaks ties between rows with the same
    id. Null, empty and blank texts count as duplicates of each other. Rows with a null id are all kept,
    and nulls in other columns are passed through.
    """
    return simhash.drop_near_duplicates(spread(docs), shingle_words=3, max_distance=3)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials, private keys and signed tokens, and recompute ``n_chars``.

    All rows are kept, including duplicates and rows with nulls. Matches that overlap or start at the same
    offset share one mask. Null and empty texts are unchanged, and a null text has a null ``n_chars``.
    """
    masked_df = secret_scan.redact_secrets(spread(docs))
    return masked_df.withColumn("n_chars", F.length("text").cast("bigint")).select(
        *map(column, docs.columns)
    )


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, returning one row per sample.

    A null source or id is treated as a regular value, and a null or empty text counts as one token.
    Duplicate rows are sampled independently. Sources of equal size get equal weight, and all ordering
    is determined by seeded hashes.
    """
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the sampled documents into sequences of 4,096 tokens, returning one row per chunk.

    A null or empty text yields only its end token, and a text longer than a sequence is split. Duplicate
    rows are each packed, and null ids are passed through. Chunks of equal length are placed in id order.
    Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return SequencePacker(PACKING_VOCABULARY).layout(spread(docs))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_dedup", keep_one_per_group),
    ("secret_scan", mask_secrets),
    ("source_mix", balance_sources),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession, sf_dir: str, out_dir: str | os.PathLike | None = None
) -> DataFrame:
    """Run the stages on the ``documents`` table, writing each result as Parquet and reading it back.

    With ``out_dir``, results are persisted there and an interrupted run resumes after its last completed
    stage, unless the input files have changed. Otherwise, results are kept until the application ends.
    """
    outputs = Outputs(spark, out_dir or new_scratch_path(spark, "pipeline"))
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    input_label = f"input-{_input_files_fingerprint(docs)}"
    for name, stage in STAGES:
        docs = outputs[name].read_or_write(
            partial(stage, spark, docs, sf_dir), input_label
        )
    return docs


def _input_files_fingerprint(source_df: DataFrame) -> str:
    """Hash the path, size and modification time of every input file that has rows, without reading data columns."""
    files_df = source_df.select(
        *[f"_metadata.file_{field}" for field in ("path", "size", "modification_time")]
    ).distinct()
    return files_df.selectExpr("lower(hex(nvl(bit_xor(xxhash64(*)), 0)))").first()[0]
