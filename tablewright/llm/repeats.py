"""Exact substring deduplication: find and remove long repeated byte strings using sharded suffix arrays.

Suffixes are sharded by minimizer: the n-gram with the smallest hash in their first ``min_length`` bytes.
Suffixes with a common prefix of that length are therefore in the same shard. Adjacent suffixes usually have the
same minimizer and are shuffled together as one text segment, but only if the minimizer occurs more than once.
Each shard finds its maximal repeats with :mod:`tablewright.llm.suffix_array`.

Identical segments are deduplicated before sharding. To handle skew, an anchor with too many distinct segments
is extended, which spreads them over more shards. In the worst case it grows to the full ``min_length`` bytes,
at which point all its segments are identical.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.anchors import coverage_mask, with_text_key, find_shared_anchors
from tablewright.llm.arrays import GOLDEN_RATIO, sliding_uint64
from tablewright.llm.suffix_array import repeat_occurrences
from tablewright.llm.tasks import (
    Columns,
    make_batch_udf,
    checkpoint_and_clean_shuffle,
    map_batches,
    map_stream,
)
from tablewright.llm.texts import content_key, unique_column_name, utf8
from tablewright.operators.joins import broadcast_if_small

MIN_BYTES = 200
GROUP_SEGMENTS = 4096
SHARD_SEGMENTS = 1024
# Extending an anchor splits each of its segments into at most this many subsegments.
NARROWING = 6
POSITION_MASK = np.uint64(2**32 - 1)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    values = values * GOLDEN_RATIO
    return values ^ (values >> 29)


def _widen_windows(
    values: np.ndarray, width: int, target_width: int, combine: Callable
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _shard_by_group(batches: Iterator[Columns]) -> Iterator[Columns]:
    """Split rows sorted by their first column into shards, keeping rows with the same key in one shard."""
    shard: list[tuple] = []
    for row in chain.from_iterable(zip(*columns) for columns in batches):
        if len(shard) >= SHARD_SEGMENTS and row[0] != shard[-1][0]:
            yield list(zip(*shard))
            shard = []
        shard.append(row)
    if shard:
        yield list(zip(*shard))


@dataclass(frozen=True)
class RepeatSearch:
    """Distributed search for repeated substrings. With ``merged``, each segment's repeats are reported as one span."""

    min_length: int
    group_segments: int
    merged: bool

    @property
    def gram(self) -> int:
        """Minimizer length in bytes. Longer n-grams give fewer chance matches; shorter ones give fewer segments."""
        return max(1, self.min_length // 3)

    def minimizers(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each minimizer's hash, position and first suffix offset. Ties resolve to the leftmost n-gram."""
        if len(text) < self.min_length:
            return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64)
        width = min(self.gram, 8)
        windows = sliding_uint64(text)[: len(text) - width + 1]
        hashes = _widen_windows(
            _mix_bits(windows << (64 - 8 * width)),
            width,
            self.gram,
            lambda a, b: _mix_bits(a) + b,
        )
        sort_keys = (hashes & ~POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
        minima = _widen_windows(
            sort_keys, 1, self.min_length - self.gram + 1, np.minimum
        )
        starts = np.flatnonzero(np.append(True, minima[1:] != minima[:-1]))
        positions = (minima[starts] & POSITION_MASK).astype(np.int64)
        return hashes[positions], positions, starts

    def cut_segments(
        self,
        keys: Sequence,
        texts: Sequence,
        copies: Sequence,
        shared_positions: Sequence,
    ) -> Columns:
        """Extract a segment per shared minimizer, from its first suffix to ``min_length`` bytes into its last."""
        rows = []
        for key, text, count, shared in zip(keys, texts, copies, shared_positions):
            hashes, positions, starts = self.minimizers(text)
            ends = np.append(starts[1:] + self.min_length - 1, len(text))
            segments = np.array([hashes.view(np.int64), positions, starts, ends]).T[
                np.searchsorted(positions, shared)
            ]
            for anchor, position, start, end in segments.tolist():
                rows.append(
                    (key, start, anchor, position - start, text[start:end], count)
                )
        return list(zip(*rows))

    def scan_shards(self, batches: Iterator[Columns]) -> Iterator[Columns]:
        """Yield the segment key, offset, length and digest for the occurrences of each shard's maximal repeats."""
        for anchors, keys, anchor_offsets, segments, copies in _shard_by_group(batches):
            key_array = pa.array(keys, pa.binary())
            starts = np.full(len(keys), self.min_length)
            ends = np.zeros(len(keys), np.int64)
            for ids, offsets, lengths in repeat_occurrences(
                segments, anchors, anchor_offsets, copies, self.min_length
            ):
                if self.merged:
                    np.minimum.at(starts, ids, offsets)
                    np.maximum.at(ends, ids, offsets + lengths)
                else:
                    spans = zip(
                        ids.tolist(), offsets.tolist(), (offsets + lengths).tolist()
                    )
                    digests = [
                        xxhash.xxh3_128_digest(segments[index][start:end])
                        for index, start, end in spans
                    ]
                    yield key_array.take(ids), offsets, lengths, digests
            # A segment is shorter than 2 * min_length, so all its repeats overlap and merge into one span.
            if len(matched := np.flatnonzero(ends)):
                yield key_array.take(matched), starts[matched], (ends - starts)[
                    matched
                ], [None] * len(matched)

    def _narrow(self, segments: DataFrame, band_size: int) -> DataFrame:
        """Split segments into bands of suffixes by anchor distance. Each band's common bytes become its new anchor."""
        offset, content = F.col("lead"), F.col("content")
        last_offset = offset - (F.length(content) - self.min_length)
        banded = segments.withColumn(
            "near",
            F.explode(
                F.sequence(
                    last_offset - last_offset % band_size, offset, F.lit(band_size)
                )
            ),
        )
        band_start = F.col("near")
        max_offset = F.least(offset, band_start + band_size - 1)
        min_offset = F.greatest(last_offset, band_start)
        common_bytes = F.substring(
            content, offset - band_start + 1, F.lit(self.min_length - band_size + 1)
        )
        return banded.select(
            F.col("key").alias("owner"),
            (offset - max_offset).alias("start"),
            F.xxhash64("anchor", band_start, common_bytes).alias("anchor"),
            (max_offset - band_start).alias("lead"),
            F.substring(
                content,
                offset - max_offset + 1,
                max_offset - min_offset + self.min_length,
            ).alias("content"),
            "copies",
        )

    def _locate(self, segments: DataFrame, band_size: int) -> DataFrame:
        """Find repeats (``owner``, ``start``, ``length``, ``digest``) in segments of up to ``band_size`` suffixes."""
        segments = checkpoint_and_clean_shuffle(
            segments.withColumn("key", content_key("content"))
        )
        distinct = checkpoint_and_clean_shuffle(
            segments.groupBy("anchor", "key", "lead", "content").agg(
                F.sum("copies").alias("copies")
            )
        )
        anchor_counts = distinct.groupBy("anchor").count()
        hot_anchors = broadcast_if_small(
            anchor_counts.filter(F.col("count") > self.group_segments).select("anchor")
        )
        shards = (
            distinct.join(hot_anchors, "anchor", "anti")
            .repartition("anchor")
            .sortWithinPartitions("anchor")
        )
        repeats = map_stream(
            shards,
            self.scan_shards,
            "key binary, offset int, length int, digest binary",
        )
        if band_size > 1 and not hot_anchors.isEmpty():
            next_band_size = -(-band_size // NARROWING)
            subsegments = self._narrow(
                distinct.join(hot_anchors, "anchor", "semi"), next_band_size
            )
            repeats = repeats.union(self._locate(subsegments, next_band_size))
        occurrences = segments.select("key", "owner", "start").join(repeats, "key")
        return occurrences.select(
            "owner",
            (F.col("start") + F.col("offset")).alias("start"),
            "length",
            "digest",
        )

    def run(self, docs: DataFrame) -> DataFrame:
        """Find the repeats in each distinct text. The ``owner`` column holds the text's key."""
        if self.min_length < 1:
            raise ValueError("A repeat needs at least one byte")
        texts = with_text_key(docs)
        shared_anchors = find_shared_anchors(
            texts, lambda text: self.minimizers(text)[:2]
        )
        distinct = texts.groupBy("text_key").agg(
            F.first("text").alias("text"), F.count("*").alias("copies")
        )
        candidates = distinct.join(
            shared_anchors.withColumn("positions", F.sort_array("positions")),
            "text_key",
        )
        schema = "owner binary, start int, anchor long, lead int, content binary, copies long"
        return self._locate(
            map_batches(candidates, self.cut_segments, schema),
            self.min_length - self.gram + 1,
        )


def find_maximal_repeats(
    docs: DataFrame, min_length: int = MIN_BYTES, group_segments: int = GROUP_SEGMENTS
) -> DataFrame:
    """Return ``digest``, ``length``, ``doc_id`` and ``start`` for every occurrence of each maximal repeat.

    Lengths and offsets are in bytes. A repeat ends where its occurrences differ or at a segment boundary, so a
    passage longer than 5/3 of ``min_length`` is reported as overlapping repeats. Nulls, duplicate rows and empty
    input are handled as in :func:`with_repeats_removed`.
    """
    repeats = RepeatSearch(min_length, group_segments, merged=False).run(docs)
    doc_keys = with_text_key(docs).select(F.col("text_key").alias("owner"), "doc_id")
    return repeats.join(doc_keys, "owner").select("digest", "length", "doc_id", "start")


def _remove_spans(
    whole_characters: bool, text: bytes, stretches: Sequence[Sequence[int]] | None
) -> tuple[bytes, list]:
    if not stretches:
        return text, []
    content = np.frombuffer(text, np.uint8)
    removed = coverage_mask(len(text), *np.array(stretches).T)
    if whole_characters:
        char_index = np.cumsum(content & 0xC0 != 0x80)
        removed = np.bincount(char_index, removed)[char_index] > 0
    boundaries = np.flatnonzero(np.diff(removed, prepend=False, append=False)).tolist()
    return content[~removed].tobytes(), list(zip(boundaries[::2], boundaries[1::2]))


def with_repeats_removed(
    docs: DataFrame,
    output_col: str = "cut",
    min_length: int = MIN_BYTES,
    whole_characters: bool = False,
    group_segments: int = GROUP_SEGMENTS,
) -> DataFrame:
    """Remove every substring of at least ``min_length`` bytes that occurs more than once in the input.

    Sets ``output_col`` to a struct of the ``kept`` bytes and the removed ``spans`` (``start``, ``end``). All
    occurrences are removed, including the first and those that overlap within a text. Repeats never cross
    document boundaries. With ``whole_characters``, a UTF-8 character is removed if any of its bytes is.
    ``group_segments`` affects only the execution plan, not the result.

    Null text is treated as empty. IDs are ignored, so duplicate rows count as repeats of each other. Empty input
    returns an empty result. All other columns are preserved.
    """
    repeats = RepeatSearch(min_length, group_segments, merged=True).run(docs)
    key_col = unique_column_name(docs, f"{output_col}_key")
    spans_col = unique_column_name(docs, f"{output_col}_stretches")
    spans = F.collect_list(F.array("start", F.col("start") + F.col("length")))
    by_text = checkpoint_and_clean_shuffle(
        repeats.groupBy(F.col("owner").alias(key_col)).agg(spans.alias(spans_col))
    )
    remove_spans_udf = make_batch_udf(
        lambda *columns: list(
            zip(*map(partial(_remove_spans, whole_characters), *columns))
        ),
        "kept binary, spans array<struct<start: int, end: int>>",
    )
    with_spans = docs.withColumn(key_col, content_key(utf8())).join(
        by_text, key_col, "left"
    )
    return with_spans.withColumn(output_col, remove_spans_udf(utf8(), spans_col)).drop(
        key_col, spans_col
    )


def remove_repeats(docs: DataFrame, min_length: int = MIN_BYTES) -> DataFrame:
    """Remove repeated substrings from ``text`` using :func:`with_repeats_removed`, without splitting characters.

    Rows whose text is removed entirely are dropped. Texts that were already null or empty are left unchanged.
    """
    temp_col = unique_column_name(docs, "cut")
    result = F.col(temp_col)
    text = F.when(F.size(result.spans) > 0, result.kept.cast("string")).otherwise(
        F.col("text")
    )
    # Drop rows with explode: the optimizer would push a filter below the projection and evaluate the UDF twice.
    cleaned = F.explode(
        F.when((F.size(result.spans) == 0) | (F.length(result.kept) > 0), F.array(text))
    )
    return (
        with_repeats_removed(docs, temp_col, min_length, whole_characters=True)
        .withColumn("text", cleaned)
        .drop(temp_col)
    )
