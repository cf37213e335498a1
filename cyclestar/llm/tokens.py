"""Whole-text token ids from a ``tokenizers`` file, encoding each distinct word once per worker."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cyclestar.llm.textgrams import chunks, text_buffer

WORD_CACHE = 300_000
_CHUNK_BYTES = 4 << 20


def _bytes_in(*codes: int) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


#: Both kinds of tokenizer served here start a new word at a space or a newline before text, and
#: at a comma, full stop or semicolon behind a letter. So a text's ids are its pieces' ids in order.
_GAP, _STOP = _bytes_in(*b" \n"), _bytes_in(*b",.;")
_LETTER = _bytes_in(*(code for code in range(128) if chr(code).isalpha()))
#: Bytes that begin neither white space nor a special token; 0xC2 and 0xE1 to 0xE3 begin some white
#: space outside ASCII.
_TEXT = ~_bytes_in(*range(0x21), *b"<", 0x7F, 0x85, 0xC2, 0xE1, 0xE2, 0xE3)
#: A piece that starts a new word behind any other piece.
_APART = re.compile(r"[ \n][!-;=-~]")
_JOINED_PIECES = 100


def tokenizer_json(path: str) -> str:
    """A tokenizer file's content, to send with a job: executors need not hold the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encode texts with a byte-level or word-end BPE tokenizer, without special tokens added.

    ``encode`` gives the same ids as the tokenizer's own call on each whole text. The pieces of
    several texts that are not known yet go to the tokenizer together, each once; at most
    ``cache_size`` pieces stay known for later texts.
    """

    def __init__(self, definition: str, cache_size: int = WORD_CACHE):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._cache: dict[str, bytes] = {}
        self._cache_size = cache_size
        self.vocabulary = self._tokenizer.get_vocab_size()
        self._token_bytes = self._sizes(json.loads(definition))

    def _sizes(self, definition: dict) -> np.ndarray | None:
        """How many bytes of text each id stands for, if the tokenizer is byte-level, else None."""
        if definition.get("normalizer") or (definition.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            return None
        sizes = np.zeros(self.vocabulary, np.int64)
        for token, number in self._tokenizer.get_vocab().items():
            sizes[number] = len(token)
        return sizes

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in found]

    def _piece_ids(self, pieces: list[str]) -> dict[str, bytes]:
        """Each piece's ids. Where they can be told apart afterwards, many pieces are encoded as one text."""
        apart = [piece for piece in pieces if _APART.match(piece)] if self._token_bytes is not None else []
        ids = b"".join(self._ids(["".join(apart[at:at + _JOINED_PIECES])
                                  for at in range(0, len(apart), _JOINED_PIECES)]))
        ends = np.cumsum(self._token_bytes[np.frombuffer(ids, np.uint32)]) if apart else np.empty(0, np.int64)
        piece_ends = np.cumsum(pc.binary_length(pa.array(apart, pa.large_string())).to_numpy())
        cuts = [0, *(4 * np.searchsorted(ends, piece_ends) + 4).tolist()]
        found = {piece: ids[start:stop] for piece, start, stop in zip(apart, cuts, cuts[1:])}
        others = [piece for piece in pieces if piece not in found]
        found.update(zip(others, self._ids(others)))
        return found

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Each text's ids as little-endian unsigned 32-bit integers; null encodes as empty."""
        raw, rows = text_buffer(texts)
        starts = np.zeros(len(raw) + 1, bool)
        data = raw.tobytes()
        gap, text, letter, stop = (np.frombuffer(data.translate(table.tobytes()), bool)
                                   for table in (_GAP, _TEXT, _LETTER, _STOP))
        starts[:-2] = gap[:-1] & text[1:]
        starts[1:-2] |= letter[:-2] & stop[1:-1]
        starts[rows[1:] - 1] = False
        starts[rows] = True
        edges = np.flatnonzero(starts)
        pieces = pa.Array.from_buffers(pa.large_string(), len(edges) - 1,
                                       [None, pa.py_buffer(edges), pa.py_buffer(raw)]).dictionary_encode()
        distinct, known = pieces.dictionary.to_numpy(zero_copy_only=False).tolist(), self._cache
        new = [piece for piece in distinct if piece not in known]
        known.update(self._piece_ids(new))
        ids = pa.array([known[piece] for piece in distinct], pa.large_binary()).take(pieces.indices)
        for piece in new[:max(0, len(known) - self._cache_size)]:
            del known[piece]
        ends = np.frombuffer(ids.buffers()[1], np.int64)[np.searchsorted(edges, rows)].tolist()
        joined = ids.buffers()[2]
        return [joined[start:stop].to_pybytes() for start, stop in zip(ends, ends[1:])]


@lru_cache(maxsize=2)
def encoder(definition: str) -> WordEncoder:
    """This worker's encoder, whose cache later tasks use again."""
    return WordEncoder(definition)


def encoded_documents(batches: Iterator[pa.RecordBatch], encode: WordEncoder) -> Iterator[tuple[int, bytes]]:
    """(doc_id, ids) of each row of doc_id and text, encoded a few megabytes of text at a time."""
    for batch in batches:
        for start, stop in chunks(batch["text"], _CHUNK_BYTES):
            part = batch.slice(start, stop - start)
            yield from zip(part["doc_id"].to_pylist(), encode.encode(part["text"]))
