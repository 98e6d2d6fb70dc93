"""Encode and decode a corpus with a SentencePiece model, using the `tokenizers` library."""

import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain, count, groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_compact, arrow_udf, size
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tillhouse.llm.corpus import text_or_empty
from tillhouse.llm.piece_model import SPACE_MARKER, PieceModel
from tillhouse.session import configure_session

# A task clears its word cache once it exceeds this many words or token ids.
MAX_CACHED_WORDS = 700_000
MAX_CACHED_IDS = 5_000_000

# Uncached words are encoded in chunks of this size to amortise the backend's per-text overhead.
WORDS_PER_CHUNK = 32

TOKEN_IDS_TYPE = pa.list_(pa.int32())

# Matches the space between two words. The marker prepended to the second word replaces it.
_WORD_SEPARATOR = re.compile(f" (?<=[^ {SPACE_MARKER}] )(?!\\Z)")
_PLAIN_WORD = re.compile(f"[^ {SPACE_MARKER}]+")

EncodeFn = Callable[[list[str]], Sequence[list[int]]]


class WordEncoder:
    """Encodes batches of texts with one or more backends, caching the ids of each distinct word.

    If the model's pieces or normaliser cross word boundaries, full texts are encoded uncached.
    """

    def __init__(self, model: PieceModel, *backends: EncodeFn):
        self._by_word = model.encodes_words_alone
        self._backends = backends
        self._opens_word = np.array(
            [piece.text.startswith(SPACE_MARKER) for piece in model.pieces]
        )
        self._forget()

    def __call__(self, texts: list[str]) -> list[pa.ListArray]:
        """Return the token ids of all texts, as one array per backend."""
        if not self._by_word:
            return [
                pa.array(encode(texts), TOKEN_IDS_TYPE) for encode in self._backends
            ]
        cached_id_count = sum(len(part.values) for part in self._tables[0])
        if len(self._numbers) > MAX_CACHED_WORDS or cached_id_count > MAX_CACHED_IDS:
            self._forget()
        cached_word_count = len(self._numbers)
        get_word_index = self._numbers.__getitem__
        indexed_texts = [
            np.fromiter(map(get_word_index, _words(text)), np.int32) for text in texts
        ]
        uncached_chunks = _chunk_words(islice(self._numbers, cached_word_count, None))
        while batch := list(islice(uncached_chunks, 2**10)):
            chunks, is_plain = map(list, zip(*batch, strict=True))
            for cache, encode in zip(self._tables, self._backends, strict=True):
                cache.append(
                    self._cut_into_words(
                        _to_list_array(encode(chunks)), np.array(is_plain)
                    )
                )

        offsets = np.cumsum([0, *map(len, indexed_texts)])
        word_indices = np.concatenate(indexed_texts)
        ids_by_word = [
            pa.concat_arrays(cache).take(word_indices) for cache in self._tables
        ]
        return [
            pa.ListArray.from_arrays(ids.offsets.take(offsets), ids.values)
            for ids in ids_by_word
        ]

    def _cut_into_words(
        self, chunk_ids: pa.ListArray, is_plain: np.ndarray
    ) -> pa.ListArray:
        """Split the token ids of each chunk from `_chunk_words` into one list per word."""
        ids = chunk_ids.values.to_numpy()
        offsets = chunk_ids.offsets.to_numpy()
        marker_positions = np.flatnonzero(
            self._opens_word[ids] & np.repeat(is_plain, np.diff(offsets))
        )
        word_offsets = np.concatenate(
            [marker_positions, offsets[:-1][~is_plain], offsets[-1:]]
        )
        return pa.ListArray.from_arrays(
            np.sort(word_offsets).astype(np.int32), chunk_ids.values
        )

    def _forget(self) -> None:
        self._numbers = defaultdict(count().__next__)
        self._tables = [[pa.array([], TOKEN_IDS_TYPE)] for _ in self._backends]


def make_tokenizers_backend(tokenizer: Tokenizer) -> EncodeFn:
    return lambda texts: [
        encoding.ids for encoding in tokenizer.encode_batch_fast(texts)
    ]


def make_sentencepiece_backend(model: PieceModel) -> EncodeFn:
    processor = SentencePieceProcessor(model_proto=model.proto)
    return lambda texts: processor.encode(texts, num_threads=1)


def with_token_ids(
    docs: DataFrame, model: PieceModel, num_threads: int = 2
) -> DataFrame:
    """Tokenize the full `text`, adding or replacing `token_ids`, `n_tokens` and two validation flags.

    `parity` is true if the SentencePiece library produces the same ids for the full text.
    `round_trip` is true if the ids decode back to the text, and false where the model is lossy,
    such as on a literal space marker. Null and empty texts produce no ids, and control piece names
    are treated as ordinary text. Each task encodes and decodes with `num_threads` threads.
    """
    model_bc = configure_session(docs.sparkSession).sparkContext.broadcast(model)

    @arrow_udf("token_ids array<int>, parity boolean, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _build_tokenizer(model_bc.value, num_threads)
        encoder = WordEncoder(model_bc.value, make_tokenizers_backend(tokenizer))
        reference_encoder = make_sentencepiece_backend(model_bc.value)
        for batch in batches:
            texts = batch.to_pylist()
            (ids,), expected = encoder(texts), _to_list_array(reference_encoder(texts))
            parity = pa.array(list(map(pa.Scalar.equals, ids, expected)), pa.bool_())
            columns = [ids, parity, pc.equal(_decode(tokenizer, ids), batch)]
            yield pa.StructArray.from_arrays(
                columns, ["token_ids", "parity", "round_trip"]
            )

    encoded = encode(text_or_empty())
    return docs.withColumns(
        {
            "token_ids": encoded["token_ids"],
            "n_tokens": size(encoded["token_ids"]),
            "parity": encoded["parity"],
            "round_trip": encoded["round_trip"],
        }
    )


def decode_token_ids(ids: Column, model: PieceModel, num_threads: int = 2) -> Column:
    """Decode token ids to text, skipping control pieces and null ids. A null array returns null."""

    @arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = _build_tokenizer(model, num_threads)
        for batch in batches:
            yield pc.if_else(batch.is_valid(), _decode(tokenizer, batch), None)

    return decode(array_compact(ids))


def _build_tokenizer(model: PieceModel, num_threads: int) -> Tokenizer:
    # `tokenizers` sizes its thread pool from these once per process; by default it uses all cores.
    os.environ.update(RAYON_NUM_THREADS=str(num_threads), TOKENIZERS_PARALLELISM="true")
    return model.rebuild()


def _decode(tokenizer: Tokenizer, ids: pa.ListArray) -> pa.Array:
    values = ids.values.to_numpy()
    offsets = ids.offsets.to_numpy()
    rows = [
        values[start:stop].tolist()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    return pa.array(tokenizer.decode_batch(rows), pa.string())


def _words(text: str) -> list[str]:
    is_plain = not (
        SPACE_MARKER in text
        or "  " in text
        or text.startswith(" ")
        or text.endswith(" ")
    )
    return text.split(" ") if is_plain else _WORD_SEPARATOR.split(text)


def _chunk_words(words: Iterator[str]) -> Iterator[tuple[str, bool]]:
    """Yield `(chunk, is_plain)` pairs. Consecutive plain words, which get exactly one space marker
    each, are joined into chunks; any other word is yielded on its own."""
    for is_plain, group in groupby(
        words, lambda word: _PLAIN_WORD.fullmatch(word) is not None
    ):
        while chunk := list(islice(group, WORDS_PER_CHUNK if is_plain else 1)):
            yield " ".join(chunk), is_plain


def _to_list_array(rows: Sequence[list[int]]) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, rows)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.fromiter(chain.from_iterable(rows), np.int32)
    )
