"""Turning documents into pieces of token ids that fit a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from ridedemand.llm.arrays import (
    to_binary_array,
    to_bytes_and_offsets,
    lengths_to_offsets,
    split_batch_by_bytes,
    concat_ranges,
)
from ridedemand.llm.documents import text_bytes

SEQUENCE_LENGTH = 1024
EOS_TOKEN_ID = 2
TOKEN_ID_DTYPE = np.dtype("<u4")

_CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
_BATCH_BYTES = 3 << 20
_CACHE_BYTES = 48 << 20
_WORD_BATCH_SIZE = 2048


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    length: int = SEQUENCE_LENGTH,
    end_id: int = EOS_TOKEN_ID,
) -> DataFrame:
    """Each document's token ids and a closing ``end_id``, in pieces of at most ``length``.

    Only longer documents are cut, and only their first piece may be short. A row has ``doc_id``,
    ``piece`` (from 0), ``start`` (the document's ids before it), ``length`` and ``ids`` as
    little-endian unsigned 32-bit integers. No special tokens are added. ``tokenizer_file`` is a
    local file of the tokenizers library; tasks get a copy.

    A null or empty text is the end id alone. Every row is a document, even with a repeated or
    null id. Further columns are ignored.
    """
    if length < 1:
        raise ValueError(f"length must be positive, not {length}")
    # A Python worker keeps a broadcast value from task to task, and with it the encoder's memory.
    kept = documents.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_file).read_text(encoding="utf-8")}
    )

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if "encoder" not in kept.value:
            kept.value["encoder"] = CachingTokenizer(kept.value["definition"])
        for batch in batches:
            for portion in split_batch_by_bytes(batch, "text", _BATCH_BYTES):
                ids, edges = kept.value["encoder"].encode(portion["text"])
                closed = np.insert(ids, edges[1:], end_id)
                yield _build_chunk_batch(
                    portion["doc_id"], closed, np.diff(edges) + 1, length
                )

    texts = documents.select(
        F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
    )
    return texts.withColumn("text", text_bytes()).mapInArrow(tokenize, _CHUNK_SCHEMA)


class CachingTokenizer:
    """A tokenizer that encodes each distinct word once, and remembers a bounded number of them.

    Byte-level BPE never merges across its own word boundaries, so the ids are those of encoding
    the whole text. Tokenizers of other kinds are given whole texts.
    """

    def __init__(self, definition: str) -> None:
        # A task has one core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _respects_word_boundaries(json.loads(definition))
        self._memory = pa.schema(
            {"word": pa.binary(), "ids": pa.binary()}
        ).empty_table()

        sizes = {
            number: len(token) for token, number in self._tokenizer.get_vocab().items()
        }
        for number, token in self._tokenizer.get_added_tokens_decoder().items():
            sizes[number] = len(token.content.encode())
        self._token_bytes = np.zeros(max(sizes) + 1, np.int64)
        self._token_bytes[list(sizes)] = list(sizes.values())

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all UTF-8 ``texts`` in a row, and the edges between the texts."""
        if not self._by_word:
            return self._encode_whole(texts)
        data, text_edges = to_bytes_and_offsets(texts)
        is_edge = _word_boundaries(data)
        is_edge[text_edges] = True
        word_edges = np.flatnonzero(is_edge)
        coded = to_binary_array(data, word_edges).dictionary_encode()
        content, edges = to_bytes_and_offsets(
            self._ids_of(coded.dictionary).take(coded.indices)
        )
        id_edges = (
            edges[np.searchsorted(word_edges, text_edges)] // TOKEN_ID_DTYPE.itemsize
        )
        return content.view(TOKEN_ID_DTYPE), id_edges

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The ids of each of the distinct ``words``, from memory if it has them."""
        if self._memory.nbytes > _CACHE_BYTES:
            self._memory = self._memory.schema.empty_table()
        places = pc.index_in(self._memory["word"], words)
        known = places.drop_null().to_numpy()
        new = np.delete(np.arange(len(words)), known)
        parts = self._memory["ids"].filter(places.is_valid()).chunks
        if len(new):
            lots = np.array_split(new, 1 + len(new) // _WORD_BATCH_SIZE)
            parts.append(
                pa.concat_arrays([self._encode_words(words.take(lot)) for lot in lots])
            )
            learned = pa.table({"word": words.take(new), "ids": parts[-1]})
            self._memory = pa.concat_tables([self._memory, learned])
        in_order = np.argsort(np.concatenate([known, new]))
        return pa.chunked_array(parts, pa.binary()).combine_chunks().take(in_order)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Each word's ids as bytes. Words that stay apart when joined are encoded in one go."""
        data, edges = to_bytes_and_offsets(words)
        unsafe = edges[~_word_boundaries(data)[edges]]
        ids, _ = self._encode_whole(to_binary_array(data, unsafe))
        id_edges = np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), edges)
        return to_binary_array(ids.view(np.uint8), id_edges * TOKEN_ID_DTYPE.itemsize)

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        strings = texts.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        encodings = self._tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = [encoding.ids for encoding in encodings]
        return np.fromiter(
            chain.from_iterable(ids), TOKEN_ID_DTYPE
        ), lengths_to_offsets(list(map(len, ids)))


def _respects_word_boundaries(definition: dict) -> bool:
    """Whether tokens spell out every byte, and none spans or depends on a :func:`_word_edges`."""
    splitter = definition["pre_tokenizer"] or {}
    model = definition["model"]
    return (
        definition["normalizer"] is None
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not splitter["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(byte in model["vocab"] for byte in pre_tokenizers.ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or set(token["content"]) & set(" \n.,")
            for token in definition["added_tokens"]
        )
    )


def _word_boundaries(data: np.ndarray) -> np.ndarray:
    """For each of the n + 1 places in UTF-8 ``data``, whether byte-level BPE is sure to cut there.

    That is before a space or line break that follows a visible character, before a full stop or
    comma that follows a letter, and after a lone line break.
    """

    def within(first: int, last: int) -> np.ndarray:
        return (data >= first) & (data <= last)

    visible = within(ord("!"), ord("~"))
    # No two-byte character with one of these leading bytes is white space.
    ends_visible = visible | np.concatenate([[False], within(0xC3, 0xDF)])[:-1]
    line_break = data == ord("\n")
    blank = line_break | (data == ord(" "))
    stop = (data == ord(".")) | (data == ord(","))

    edges = np.zeros(len(data) + 1, bool)
    edges[1:-1] = (
        ends_visible[:-1] & blank[1:] | within(ord("a"), ord("z"))[:-1] & stop[1:]
    )
    edges[1:-1] |= edges[:-2] & line_break[:-1] & visible[1:]
    return edges


def _build_chunk_batch(
    doc_ids: pa.Array, ids: np.ndarray, totals: np.ndarray, length: int
) -> pa.RecordBatch:
    counts = -(-totals // length)
    document = np.repeat(np.arange(len(totals)), counts)
    piece = concat_ranges(np.zeros_like(counts), counts)
    end = totals[document] - (counts[document] - 1 - piece) * length
    start = np.maximum(end - length, 0)
    content = ids.astype(TOKEN_ID_DTYPE, copy=False).view(np.uint8)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(document),
            "piece": piece.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary_array(
                content, lengths_to_offsets(end - start) * TOKEN_ID_DTYPE.itemsize
            ),
        }
    )
