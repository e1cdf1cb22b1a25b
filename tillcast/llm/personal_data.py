"""Pseudonymise PII with keyed surrogates of the same type, gender, script and format.

Each entity maps to one surrogate across the corpus, however its mentions are formatted, which
preserves referential integrity. Surrogates are unique and never match a real entity in the corpus.
The exception is listed given names, which are not identifying and may replace one another.

Texts without PII are never shuffled. The rest are written to the checkpoint directory along with
their entities, so that directory needs the same protection as the input.
"""

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillcast.errors import IntegrityError
from tillcast.llm.batches import map_arrow_chunks
from tillcast.llm.entities import GIVEN_NAME, find_mentions
from tillcast.llm.joins import join_skewed
from tillcast.llm.names import GENDERS
from tillcast.llm.staging import checkpoint_to_parquet
from tillcast.llm.surrogates import match_mention_format, generate_surrogate
from tillcast.llm.texts import valid_text

INITIAL_ATTEMPTS = 3
MAX_ATTEMPTS = 256

_SPAN_FIELDS = {"start": pa.int32(), "end": pa.int32(), "kind": pa.string()}
_MENTION_TYPE = pa.struct({**_SPAN_FIELDS, "value": pa.string(), "gender": pa.string()})
_DOCUMENT_FIELDS = {"doc_id": pa.int64(), "text": pa.string()}
_DETECTED_SCHEMA = pa.schema({**_DOCUMENT_FIELDS, "mentions": pa.list_(_MENTION_TYPE)})
_REPLACED_SCHEMA = pa.schema(
    {**_DOCUMENT_FIELDS, "spans": pa.list_(pa.struct(_SPAN_FIELDS))}
)
_CANDIDATES_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "value": pa.string(),
        "attempt": pa.int32(),
        "surrogate": pa.string(),
    }
)


def replace_personal_data(docs: DataFrame, secret_key: bytes) -> DataFrame:
    """Replace PII in ``docs`` (``doc_id``, ``text``) with surrogates derived from ``secret_key``.

    Detects person names, email and IP addresses, telephone, card, account and social security
    numbers, and credentials. The result has ``doc_id``, the new ``text`` and its ``spans``: the
    ``start``, ``end`` (0-based code point offsets, end exclusive) and ``kind`` of each surrogate.

    Texts without PII, including null and empty ones, are unchanged, and long texts are scanned in
    full. Surrogate collisions are resolved by earliest attempt, then smallest value. Duplicate rows
    and rows with a null id are all processed. Empty input returns an empty result.
    """
    if not secret_key:
        raise ValueError("surrogates need a secret key")
    texts = docs.select(F.col("doc_id").cast("long"), valid_text("text").alias("text"))
    pii_docs = map_arrow_chunks(
        texts, _select_rows_with_mentions, _DETECTED_SCHEMA, "text"
    )
    pii_docs = checkpoint_to_parquet(
        pii_docs.withColumn("row", F.monotonically_increasing_id()), "mentions"
    )

    entity_key = F.concat_ws(":", "kind", "value").alias("entity")
    mentions = pii_docs.select("row", F.inline("mentions"))
    entities = mentions.groupBy("kind", "value").agg(F.min("gender").alias("gender"))
    surrogates = assign_surrogates(
        checkpoint_to_parquet(entities, "entities"), secret_key
    ).select(entity_key, "surrogate")
    row_surrogates = join_skewed(
        mentions.select("row", entity_key), surrogates, "entity", "row"
    )
    pairs = F.collect_set(F.array("entity", "surrogate"))
    row_surrogates = row_surrogates.groupBy("row").agg(pairs.alias("surrogates"))

    pseudonymised = map_arrow_chunks(
        pii_docs.join(row_surrogates, "row"),
        _replace_pii_in_batch,
        _REPLACED_SCHEMA,
        "text",
    )
    return map_arrow_chunks(
        texts, _select_rows_without_mentions, _REPLACED_SCHEMA, "text"
    ).unionByName(pseudonymised)


def assign_surrogates(entities: DataFrame, secret_key: bytes) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct entity (``kind``, ``value``, ``gender``).

    Each round generates several candidates per entity and discards those that are already assigned
    or match a real entity. A candidate shared by multiple entities goes to only one of them.
    Entities left unassigned are retried with twice as many new candidates.
    """
    is_listed_given_name = (F.col("kind") == GIVEN_NAME) & F.col("value").isin(
        list(GENDERS)
    )
    reserved = entities.filter(~is_listed_given_name).select(
        "kind", F.col("value").alias("surrogate")
    )
    assignments = []
    pending = entities
    attempts = range(INITIAL_ATTEMPTS)
    while attempts.start < MAX_ATTEMPTS:
        candidates = _generate_surrogate_candidates(pending, secret_key, attempts).join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        deduplicated = candidates.groupBy("kind", "surrogate").agg(
            F.min(F.struct("attempt", "value")).alias("by")
        )
        first_surrogate = F.min_by("surrogate", "by.attempt").alias("surrogate")
        assigned = checkpoint_to_parquet(
            deduplicated.groupBy("kind", "by.value").agg(first_surrogate), "surrogates"
        )
        assignments.append(assigned)
        pending = checkpoint_to_parquet(
            pending.join(assigned, ["kind", "value"], "left_anti"), "waiting"
        )
        if pending.isEmpty():
            return reduce(DataFrame.unionByName, assignments)
        reserved = reserved.unionByName(assigned.drop("value"))
        attempts = range(attempts.stop, attempts.stop + 2 * len(attempts))
    raise IntegrityError(
        f"the format of {pending.first().kind} has no unused surrogates left"
    )


def _generate_surrogate_candidates(
    entities: DataFrame, secret_key: bytes, attempts: range
) -> DataFrame:
    def add_surrogates(piece: pa.RecordBatch) -> dict:
        surrogates = [
            generate_surrogate(secret_key, **entity) for entity in piece.to_pylist()
        ]
        return {name: piece[name] for name in piece.column_names} | {
            "surrogate": surrogates
        }

    attempt = F.explode(F.sequence(F.lit(attempts[0]), F.lit(attempts[-1])))
    return map_arrow_chunks(
        entities.withColumn("attempt", attempt),
        add_surrogates,
        _CANDIDATES_SCHEMA,
        "value",
    )


def _find_chunk_mentions(piece: pa.RecordBatch) -> list[list]:
    return [find_mentions(text or "") for text in piece["text"].to_pylist()]


def _select_rows_with_mentions(piece: pa.RecordBatch) -> dict:
    mentions = _find_chunk_mentions(piece)
    rows = piece.filter([bool(row_mentions) for row_mentions in mentions])
    return {
        "doc_id": rows["doc_id"],
        "text": rows["text"],
        "mentions": [*filter(None, mentions)],
    }


def _select_rows_without_mentions(piece: pa.RecordBatch) -> dict:
    rows = piece.filter(
        [not row_mentions for row_mentions in _find_chunk_mentions(piece)]
    )
    return {
        "doc_id": rows["doc_id"],
        "text": rows["text"],
        "spans": [[]] * rows.num_rows,
    }


def _replace_pii_in_batch(piece: pa.RecordBatch) -> dict:
    texts, spans = zip(*(_replace_pii_in_text(row) for row in piece.to_pylist()))
    return {"doc_id": piece["doc_id"], "text": texts, "spans": spans}


def _replace_pii_in_text(row: dict) -> tuple[str, list[tuple]]:
    text = row["text"]
    surrogates = dict(row["surrogates"])
    parts, spans, position, offset = [], [], 0, 0
    for start, end, kind, value, _ in map(dict.values, row["mentions"]):
        replacement = match_mention_format(
            text[start:end], kind, surrogates[f"{kind}:{value}"]
        )
        parts += [text[position:start], replacement]
        spans.append((start + offset, start + offset + len(replacement), kind))
        position = end
        offset = offset + len(replacement) - (end - start)
    return "".join([*parts, text[position:]]), spans
