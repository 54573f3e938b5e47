"""Near-duplicate detection with SimHash: group documents whose fingerprints are within a small Hamming distance."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions import ColumnOrName
from tablewright.llm.components import component_roots
from tablewright.llm.hamming import BITS, hamming_links
from tablewright.llm.tasks import make_batch_udf
from tablewright.llm.texts import content_key, unique_column_name, utf8
from tablewright.session import checkpoint, prepare_session

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
# Shingles per chunk, small enough that the 16-bit vote counts cannot overflow.
VOTE_CHUNK = 2**15


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), "<u8"
    )
    votes = np.zeros(BITS, np.int64)
    for offset in range(0, len(hashes), VOTE_CHUNK):
        bits = np.unpackbits(hashes[offset : offset + VOTE_CHUNK].view(np.uint8))
        votes += bits.reshape(-1, BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * votes > len(hashes)), "little", signed=True)


def simhash(text: ColumnOrName = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Duplicate shingles count and A-Z are lowercased. Text shorter than a shingle forms one; null or blank text gives 0.
    """

    def kernel(texts: Sequence[bytes]) -> list[list[int]]:
        return [[_fingerprint(content, shingle_words) for content in texts]]

    return make_batch_udf(kernel, "fingerprint long")(utf8(text)).fingerprint


def _with_representatives(
    docs: DataFrame, member_key: Column, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``member`` key, its ``fingerprint``, and the smallest key in its group as ``leader``."""
    prepare_session(docs.sparkSession)
    fingerprinted = checkpoint(
        docs.select(
            member_key.alias("member"),
            simhash("text", shingle_words).alias("fingerprint"),
        )
    )
    distinct_fingerprints = checkpoint(
        fingerprinted.groupBy("fingerprint").agg(F.min("member").alias("member"))
    )
    roots = component_roots(
        hamming_links(distinct_fingerprints, max_distance)
    ).withColumnRenamed("node", "fingerprint")

    def with_root(df: DataFrame) -> DataFrame:
        return df.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )

    representatives = checkpoint(
        with_root(distinct_fingerprints)
        .groupBy("root")
        .agg(F.min("member").alias("leader"))
    )
    return (
        with_root(fingerprinted)
        .join(representatives, "root")
        .select("member", "fingerprint", "leader")
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in its group).

    Groups are the connected components formed by linking fingerprints that differ in at most ``max_distance`` bits.
    Null and blank texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved.
    Null ids are included, but ``component_id`` is null only if every id in the group is null. Empty input returns
    an empty result. Other columns are ignored.
    """
    groups = _with_representatives(docs, F.col("doc_id"), shingle_words, max_distance)
    return groups.toDF("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per :func:`near_duplicate_groups` group, preserving all columns.

    The row with the smallest id is kept (nulls last). Ties are broken by the text hash, then by the full row hash.
    """
    member_col = unique_column_name(docs, "member")
    row_number_col = unique_column_name(docs, "place")
    member_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"),
        "doc_id",
        content_key(utf8()).alias("text_key"),
    )
    representatives = _with_representatives(
        docs, member_key, shingle_words, max_distance
    ).filter(F.col("member") == F.col("leader"))
    dedup_window = Window.partitionBy(member_col).orderBy(
        F.xxhash64(F.struct(docs["*"]).cast("string"))
    )
    deduped = (
        docs.withColumn(member_col, member_key)
        .withColumn(row_number_col, F.row_number().over(dedup_window))
        .filter(F.col(row_number_col) == 1)
    )
    return deduped.join(
        representatives.select(F.col("member").alias(member_col)), member_col, "semi"
    ).drop(member_col, row_number_col)
