"""Build packed training sequences from raw documents: ``python corpus_pipeline.py <data_dir> <out_dir>``.

Each stage takes the session, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including extra ones. All accept nulls, duplicate rows and empty DataFrames;
see the underlying operators for how each case is handled.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.llm import mixing, packing, repeats, reports, simhash, tokens, toxicity
from tablewright.session import create_session, ensure_parallelism
from tablewright.sources.store import VersionedStore
from tablewright.sources.tables import read_raw_table


def drop_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a classifier on ``labels`` and drop toxic documents. Drops nothing unless both classes are present."""
    return toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(docs, reports.read_training_labels(spark, sf_dir))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each SimHash cluster. Null and empty texts form one cluster."""
    return simhash.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicated 200-byte substrings and recompute ``n_chars``. Fully duplicated documents are dropped."""
    return repeats.remove_repeats(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times to match the source weights. Documents with no words are dropped."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, reports.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece of each input row, with its token IDs, their checksum and its sequence position."""
    path = tokens.resolve_tokenizer_path(reports.VOCABULARY)
    pieces = tokens.tokenize_into_pieces(
        docs, path, reports.EOS_TOKEN_ID, packing.SEQUENCE_LENGTH
    )
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("simhash_near_dedup", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]
STAGE_NAMES = [name for name, _ in STAGES]


def run(
    spark: SparkSession,
    sf_dir: str,
    out_dir: str | None = None,
    resume_at: str | None = None,
) -> DataFrame:
    """Run the pipeline on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each output is written as Parquet under its stage name, in ``out_dir`` or the shared directory by default,
    with a report of input and output row counts. ``resume_at`` names the stage to resume from, using the
    preceding stage's output saved in ``out_dir`` by an earlier run.
    """
    store = VersionedStore(spark, out_dir)
    start_index = STAGE_NAMES.index(resume_at) if resume_at else 0
    docs = (
        store.read_table(STAGE_NAMES[start_index - 1])
        if start_index
        else read_raw_table(spark, sf_dir, "documents")
    )
    for name, stage in STAGES[start_index:]:
        rows_in = docs.count()
        docs = store.write_table(
            name, stage(spark, ensure_parallelism(docs, "doc_id"), sf_dir)
        )
        store.report(name, {"rows_in": rows_in, "rows_out": docs.count()})
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, de-duplicate, mix and pack a corpus."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("out_dir", help="the folder for the result of each stage")
    parser.add_argument(
        "--resume-at",
        choices=STAGE_NAMES,
        help="reuse the stored results of the stages before this",
    )
    options = parser.parse_args()
    run(
        create_session("corpus_pipeline"),
        options.data_dir,
        options.out_dir,
        options.resume_at,
    )
