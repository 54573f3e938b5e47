"""Reports that run each corpus operator on a data directory's ``documents`` table, hashing large outputs.

The reports preview an operator's effect on a corpus and allow two runs to be compared without diffing the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numbers import fill_null
from tablewright.llm import (
    chat,
    licenses,
    mixing,
    packing,
    quality,
    repeats,
    simhash,
    substrings,
    tokens,
    toxicity,
)
from tablewright.llm.license_templates import LICENSE_NAMES
from tablewright.llm.texts import array_sum, utf8, words
from tablewright.operators.joins import broadcast_if_small, join_lookup
from tablewright.session import ensure_parallelism
from tablewright.sources.tables import read_raw_table

SOURCE_WEIGHTS = (1, 2, 3)
VOCABULARY = "word_bpe_49k.json"
EOS_TOKEN_ID = 2
HOLDOUT_MODULUS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``source`` and any additional columns."""
    return ensure_parallelism(read_raw_table(spark, data_dir, "documents"), "doc_id")


def held_out() -> Column:
    """Return whether a document is in the holdout set, whose labels are reserved for evaluation."""
    return fill_null(
        F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0, False
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``labels`` table, excluding the holdout set."""
    return read_raw_table(spark, data_dir, "labels").filter(~held_out())


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words sampled (``taken``) per document with cyclic source weights 1, 2, 3, preserving corpus size."""
    docs = read_documents(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = F.col("size") * F.col("copies")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words.alias("taken"),
        "source",
        "copies",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex-encoded SimHash and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(read_documents(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages duplicated from earlier ones, and hash the remaining words."""
    deduped = substrings.remove_repeated_windows(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(words(), " "), 256).alias("kept_sha256"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where each document names the MIT, Apache or GNU license (base matches), and all matched labels."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches.label)), ",")

    matches = F.col("matches")
    base_matches = F.filter(matches, lambda match: match.template < len(LICENSE_NAMES))
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("long").alias("n_base"),
        F.array_min(base_matches.start).cast("long").alias("first_word"),
        F.array_max(base_matches.start).cast("long").alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        fill_null(F.array_max(matches.score), 0.0).alias("score"),
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the packed 4096-token sequences, with a checksum of its token ids."""
    path = tokens.resolve_tokenizer_path(VOCABULARY, tokenizer_dir)
    pieces = tokens.tokenize_into_pieces(
        read_documents(spark, data_dir), path, EOS_TOKEN_ID, packing.SEQUENCE_LENGTH
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_pieces(
        pieces.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, whether it is kept, and the fraction removed by line cleaning."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    assessed = quality.assess_quality(read_documents(spark, data_dir))
    return assessed.select("doc_id", *metric_cols, "base_failed", "kept", "lost_share")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as duplicate 200-byte substrings, and hash the remaining bytes."""
    deduped = repeats.with_repeats_removed(
        read_documents(spark, data_dir).select("doc_id", "text")
    )
    n_bytes = F.length(utf8()).cast("long")
    return deduped.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("cut.kept")).alias("n_removed"),
        F.size("cut.spans").cast("long").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score and prediction from a model trained without the ``held_out`` labels."""
    docs = read_documents(spark, data_dir)
    model = toxicity.fit_toxicity(docs, read_training_labels(spark, data_dir))
    scored = docs.select(
        "doc_id",
        held_out().alias("held_out"),
        toxicity.toxicity_score(spark, model).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= toxicity.THRESHOLD).cast("int")
    )


def chat_digests(
    records: DataFrame, part_positions: int = chat.PART_POSITIONS
) -> DataFrame:
    """Format chat records, parse them back, and hash each conversation's turns and loss-masked text.

    Conversations are formatted and parsed in parts. Per-part digests cannot be combined, so the text of a
    multi-part conversation is collected in the final step. Single-part conversations are shuffled only once.
    """
    records = records.select("conv_id", "position", "record")
    lines = F.transform(
        "turns", lambda turn: F.concat(turn.role, F.lit("\n"), turn.text, F.lit("\n"))
    )
    part_summary = F.struct(
        F.isnull("part").alias("is_last"),
        "part",
        F.size("turns").alias("n_turns"),
        F.length("formatted").alias("n_chars"),
        F.array_join(lines, "").alias("lines"),
        F.array_join(chat.loss_texts(), "").alias("loss"),
    )
    multi_part_ids = broadcast_if_small(
        records.filter(~chat.part_number(part_positions).eqNullSafe(0))
        .select("conv_id")
        .distinct()
    )

    def summarize_parts(how: str) -> DataFrame:
        formatted = chat.format_chats(
            join_lookup(records, multi_part_ids, ["conv_id"], how),
            part_positions=part_positions,
        )
        return formatted.withColumn("turns", chat.parse_turns()).select(
            "conv_id", part_summary.alias("read")
        )

    single_part = summarize_parts("anti").select(
        "conv_id", F.array("read").alias("parts")
    )
    multi_part = (
        summarize_parts("semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list("read")))
    )
    loss_text = F.array_join("parts.loss", "")
    return single_part.union(multi_part).select(
        "conv_id",
        array_sum(F.col("parts.n_turns")).alias("n_turns"),
        F.sha2(F.array_join("parts.lines", ""), 256).alias("turns_sha256"),
        F.length(loss_text).cast("long").alias("loss_chars"),
        F.sha2(loss_text, 256).alias("loss_sha256"),
        array_sum(F.col("parts.n_chars")).alias("formatted_chars"),
    )
