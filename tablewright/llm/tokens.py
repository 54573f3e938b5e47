"""Turning documents into pieces of token ids with a ready-made tokenizer."""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tablewright.llm.tasks import Columns, map_batches
from tablewright.llm.texts import utf8

ID_BYTES = 4
CACHED_WORDS = 600_000
TEXTS_PER_CALL = 256
# A tokenizer that gives this text the ids of its words, one after the other, is taken to ignore white space.
SPACING_PROBE = b"  The cat's\that,\n\n12 34 . ! \r\n's the  end "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class Encoder:
    """Encodes texts as little-endian 32-bit ids. Where the tokenizer allows it, each word is encoded only once."""

    def __init__(self, definition: str):
        # A task has one core, so a thread pool inside it would only compete with the other tasks.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = b"".join(self._tokenize([SPACING_PROBE])) == b"".join(
            self._tokenize(SPACING_PROBE.split())
        )
        self.known: dict[bytes, bytes] = {}

    def _tokenize(self, texts: Sequence[bytes]) -> Iterator[bytes]:
        for first in range(0, len(texts), TEXTS_PER_CALL):
            decoded = [
                text.decode(errors="replace")
                for text in texts[first : first + TEXTS_PER_CALL]
            ]
            for encoding in self.tokenizer.encode_batch_fast(
                decoded, add_special_tokens=False
            ):
                yield struct.pack(f"<{len(encoding)}I", *encoding.ids)

    def _look_up(self, words: Sequence[bytes]) -> list[bytes]:
        found = list(map(self.known.get, words))
        new = [place for place, ids in enumerate(found) if ids is None]
        for place, ids in zip(new, self._tokenize([words[place] for place in new])):
            found[place] = self.known[words[place]] = ids
        # Frequent words are met early, so it is the latest ones that are forgotten.
        if len(self.known) > CACHED_WORDS:
            while len(self.known) > CACHED_WORDS * 3 // 4:
                self.known.popitem()
        return found

    def encode(self, texts: Sequence[bytes]) -> list[bytes]:
        """The ids of each whole text."""
        if not self.by_word:
            return list(self._tokenize(texts))
        split = pc.ascii_split_whitespace(
            pa.array(texts, pa.binary()).view(pa.string())
        )
        words = split.values.view(pa.binary()).dictionary_encode()
        ids = pa.array(self._look_up(words.dictionary.to_pylist()), pa.binary()).take(
            words.indices
        )
        return pc.binary_join(
            pa.ListArray.from_arrays(split.offsets, ids), b""
        ).to_pylist()


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, end_id: int, max_length: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and cut the ids into pieces of at most ``max_length``.

    A piece has its ``doc_id``, the ``start`` and ``length`` of its ``ids`` (little-endian, 32 bits each) and the
    ``doc_tokens`` of its whole document. A null or empty text is the end id alone. Every row is a document of
    its own, whatever its id. Only the machine that starts the job needs the tokenizer's JSON file.
    """
    # A broadcast value lives as long as its worker process, and so do the words remembered in it.
    shared = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )
    end = struct.pack("<I", end_id)

    def kernel(doc_ids: Sequence[int], texts: Sequence[bytes]) -> Columns:
        if "encoder" not in shared.value:
            shared.value["encoder"] = Encoder(shared.value["definition"])
        pieces = []
        for doc_id, encoded in zip(doc_ids, shared.value["encoder"].encode(texts)):
            ids = encoded + end
            total = len(ids) // ID_BYTES
            for start in range(0, total, max_length):
                piece = ids[start * ID_BYTES : (start + max_length) * ID_BYTES]
                pieces.append((doc_id, start, len(piece) // ID_BYTES, piece, total))
        return list(zip(*pieces))

    schema = "doc_id long, start long, length long, ids binary, doc_tokens long"
    return map_batches(docs.select("doc_id", utf8()), kernel, schema)
