"""Byte-pair encoding via a lookup table of distinct words, and decoding via a join.

Words repeat throughout a corpus, so each distinct word is encoded only once:

1. Spark splits the texts into words. Each block of documents is dictionary-encoded into a list of
   distinct words and, for each position, an index into that list.
2. The distinct words are hash-partitioned into buckets. A bucket is one shard of the lookup table:
   it encodes each word on first occurrence and returns the token ids to each requesting block.
3. The responses are joined back to their blocks, and the token ids are reassembled by position.

A block sends each word once, regardless of frequency. Word lists, indices and responses are
compressed, so the two shuffles together are about the size of the compressed corpus. A task holds
one bucket in memory at a time, and there are two buckets per shuffle partition.
"""

import os
import re
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer
from tokenizers.decoders import Decoder
from tokenizers.models import BPE

from tillcast.llm.batches import split_batch, limit_arrow_batch_size, release_memory
from tillcast.llm.staging import get_shuffle_partitions
from tillcast.llm.texts import WHITESPACE_PATTERN, select_id_and_text

BLOCK_WORDS = 1_200_000
BUCKETS_PER_PARTITION = 2
# Split on whitespace for tokenizers that discard it, otherwise before each word's leading space.
BOUNDARIES = (f"{WHITESPACE_PATTERN}+", "(?= [!-~])")

_WORDS_PER_CALL = 4096
_WORD_SEPARATOR = b"\xff"  # Never occurs in valid UTF-8.
_END_OF_WORD = -1
_PROBE_TEXT = " It's  a trial:\n\n 12 naïve Words,\tsplit apart . "

_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# A row holds a block's word indices (home = block) or its words for a bucket (home = ~bucket).
_PACKED_SCHEMA = pa.schema(
    {
        "home": pa.int64(),
        "block": pa.int64(),
        "payload": pa.binary(),
        "doc_ids": pa.list_(pa.int64()),
        "word_counts": _TOKEN_IDS_TYPE,
    }
)
_RESPONSES_SCHEMA = pa.schema(
    {"home": pa.int64(), "bucket": pa.int64(), "payload": pa.binary()}
)
_ENCODED_SCHEMA = pa.schema({"doc_id": pa.int64(), "ids": _TOKEN_IDS_TYPE})


def encode(
    docs_df: DataFrame, tokenizer_path: str, block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Tokenize each row of ``docs_df`` (``doc_id``, ``text``), returning ``doc_id`` and ``ids``.

    The ids match the ``tokenizers`` library's output for the full text, without added special
    tokens, truncation or padding. Raises ``ValueError`` if tokens span word boundaries.

    Null or empty text produces no ids. A document is never split across blocks. Duplicate rows and
    rows with a null id are each encoded. Empty input produces an empty result.
    """
    tokenizer_json = Path(tokenizer_path).read_text("utf-8")
    boundary = _detect_word_boundary(_load_tokenizer(tokenizer_json))
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(tokenizer_json)
    limit_arrow_batch_size(docs_df.sparkSession)
    # Sort so that a retried task produces the same blocks.
    texts_df = select_id_and_text(docs_df).sortWithinPartitions("doc_id", "text")
    words_df = texts_df.select("doc_id", F.split("text", boundary).alias("words"))
    num_partitions = get_shuffle_partitions(docs_df)
    pack = partial(_pack_blocks, block_words, BUCKETS_PER_PARTITION * num_partitions)
    packed_df = words_df.mapInArrow(pack, from_arrow_schema(_PACKED_SCHEMA))
    # Both steps below reuse this shuffle, and each skips the other's rows.
    grouped = packed_df.repartition(num_partitions, "home").groupBy("home")

    def encode_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _encode_bucket(tokenizer_broadcast, batches)

    responses = grouped.applyInArrow(
        encode_group, from_arrow_schema(_RESPONSES_SCHEMA)
    ).groupBy("home")
    return grouped.cogroup(responses).applyInArrow(
        _assemble_token_ids, from_arrow_schema(_ENCODED_SCHEMA)
    )


def decode(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``ids`` into a ``text`` column, including special tokens.

    The distinct ids in each batch are hash-joined to the broadcast vocabulary, and the tokens are
    reassembled by position. There is no shuffle, and only the ids leave the JVM.

    Null or empty arrays decode to an empty string, and unknown or null ids are skipped. A row may
    have any number of ids. All rows and columns are preserved, but an existing ``text`` column is
    replaced.
    """
    tokenizer = _load_tokenizer(Path(tokenizer_path).read_text("utf-8"))
    vocab = tokenizer.get_vocab()
    decoder = tokenizer.decoder
    vocab_table = pa.table(
        {"id": pa.array(vocab.values(), pa.int64()), "piece": list(vocab)}
    )
    vocab_broadcast = encoded_df.sparkSession.sparkContext.broadcast(vocab_table)
    limit_arrow_batch_size(encoded_df.sparkSession)

    @F.arrow_udf("string")
    def decode_ids(ids: pa.Array) -> pa.Array:
        return _decode_token_ids(ids, vocab_broadcast.value, decoder)

    return encoded_df.drop("text").withColumn("text", decode_ids("ids"))


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if isinstance(tokenizer.model, BPE):
        # Disable the cache: no word is encoded twice, and it leaks when the model is dropped.
        tokenizer.model._resize_cache(0)
    return tokenizer


def _encode_texts(tokenizer: Tokenizer, texts: list[str]) -> Iterator[list[int]]:
    # Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    for start in range(0, len(texts), _WORDS_PER_CALL):
        chunk = texts[start : start + _WORDS_PER_CALL]
        yield from (
            e.ids for e in tokenizer.encode_batch_fast(chunk, add_special_tokens=False)
        )


def _detect_word_boundary(tokenizer: Tokenizer) -> str:
    (expected_ids,) = _encode_texts(tokenizer, [_PROBE_TEXT])
    for boundary in BOUNDARIES:
        if [
            token_id
            for ids in _encode_texts(tokenizer, re.split(boundary, _PROBE_TEXT))
            for token_id in ids
        ] == expected_ids:
            return boundary
    raise ValueError("this tokenizer does not encode a text word by word")


def _pack_blocks(
    block_words: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    first_block_id = TaskContext.get().partitionId() << 32
    for block_id, docs in enumerate(
        _group_into_blocks(batches, block_words), first_block_id
    ):
        yield pa.RecordBatch.from_pylist(
            list(_pack_block(docs, block_id, buckets)), _PACKED_SCHEMA
        )
        release_memory()


def _group_into_blocks(
    batches: Iterator[pa.RecordBatch], block_words: int
) -> Iterator[pa.RecordBatch]:
    """Group whole documents into blocks of slightly more than ``block_words`` words."""
    buffer, word_count = [], 0
    for batch in batches:
        for chunk in split_batch(
            batch, batch["words"].value_lengths().to_numpy(), 1 + block_words // 8
        ):
            buffer.append(chunk)
            word_count += len(chunk["words"].flatten())
            if word_count >= block_words:
                block = pa.concat_batches(buffer)
                buffer = []
                word_count = 0
                yield block
    if buffer:
        yield pa.concat_batches(buffer)


def _pack_block(docs: pa.RecordBatch, block: int, buckets: int) -> Iterator[dict]:
    """Yield the block's distinct words by bucket, then each position's index into that order."""
    dict_encoded = docs["words"].flatten().dictionary_encode()
    words = dict_encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    bucket_ids = (
        np.fromiter(map(xxhash.xxh32_intdigest, words), np.int64, len(words)) % buckets
    )
    order = np.argsort(bucket_ids, kind="stable")
    used_buckets, starts = np.unique(bucket_ids[order], return_index=True)
    for bucket, bucket_words in zip(
        used_buckets.tolist(), np.split(words[order], starts[1:])
    ):
        payload = zstandard.compress(_WORD_SEPARATOR.join(bucket_words))
        yield {"home": ~bucket, "block": block, "payload": payload}
    word_indices = np.argsort(order).astype("<i4")[dict_encoded.indices.to_numpy()]
    yield {
        "home": block,
        "block": block,
        # Byte shuffle: grouping bytes of equal significance improves compression.
        "payload": zstandard.compress(
            word_indices.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
        ),
        "doc_ids": docs["doc_id"].to_pylist(),
        "word_counts": docs["words"].value_lengths().to_numpy(),
    }


def _encode_bucket(
    tokenizer_broadcast: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode a bucket's distinct words once each, and yield the ids requested by each block."""
    tokenizer, cache = None, {}
    for batch in batches:
        bucket = ~batch["home"][0].as_py()
        if bucket < 0:
            continue
        tokenizer = tokenizer or _load_tokenizer(tokenizer_broadcast.value)
        responses = []
        for payload in batch["payload"]:
            words = zstandard.decompress(payload.as_py()).split(_WORD_SEPARATOR)
            uncached = [word for word in words if word not in cache]
            for word, ids in zip(
                uncached, _encode_texts(tokenizer, [word.decode() for word in uncached])
            ):
                cache[word] = np.array([*ids, _END_OF_WORD], "<i4").tobytes()
            responses.append(
                zstandard.compress(b"".join([cache[word] for word in words]))
            )
        yield pa.record_batch(
            [batch["block"], [bucket] * len(responses), responses], _RESPONSES_SCHEMA
        )


def _assemble_token_ids(block: pa.Table, answers: pa.Table) -> pa.Table:
    if block["home"][0].as_py() < 0:
        return _ENCODED_SCHEMA.empty_table()
    release_memory()
    (packed,) = block.to_pylist()
    payloads = answers.sort_by("bucket")["payload"].to_pylist()
    delimited_ids = np.frombuffer(b"".join(map(zstandard.decompress, payloads)), "<i4")
    word_ends = np.flatnonzero(delimited_ids == _END_OF_WORD)
    word_offsets = np.append(0, word_ends - np.arange(len(word_ends))).astype(np.int32)
    ids_by_word = pa.ListArray.from_arrays(
        word_offsets, delimited_ids[delimited_ids != _END_OF_WORD]
    )

    byte_planes = np.frombuffer(
        zstandard.decompress(packed["payload"]), np.uint8
    ).reshape(4, -1)
    ids_by_position = ids_by_word.take(np.frombuffer(byte_planes.T.tobytes(), "<i4"))
    doc_offsets = ids_by_position.offsets.take(np.cumsum([0, *packed["word_counts"]]))
    ids = pa.ListArray.from_arrays(doc_offsets, ids_by_position.values)
    return pa.table([packed["doc_ids"], ids], schema=_ENCODED_SCHEMA)


def _decode_token_ids(
    id_lists: pa.ListArray, vocab_table: pa.Table, decoder: Decoder | None
) -> pa.Array:
    release_memory()
    ids = id_lists.flatten()
    distinct_ids = pa.table({"id": ids.unique().cast(pa.int64())})
    joined = vocab_table.join(distinct_ids, "id", join_type="inner", use_threads=False)
    tokens = joined["piece"].to_numpy()
    indices = pc.index_in(ids, joined["id"].cast(ids.type))
    row_ends = np.cumsum(id_lists.value_lengths().fill_null(0))
    row_ends -= np.searchsorted(np.flatnonzero(indices.is_null()), row_ends)
    indices_by_row = np.split(indices.drop_null().to_numpy(), row_ends)[:-1]
    detokenize = " ".join if decoder is None else decoder.decode
    return pa.array(
        [detokenize(tokens[row_indices].tolist()) for row_indices in indices_by_row],
        pa.string(),
    )
