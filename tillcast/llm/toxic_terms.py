"""Select the vocabulary used to compare texts for toxicity scoring.

An insult is a few words among hundreds, so with the full vocabulary the nearest neighbours match
on topic, toxic or not. Only terms associated with the toxic label are therefore kept.
Each near-duplicate group counts once; otherwise every word of a heavily duplicated toxic text
would look toxic.
"""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.llm.batches import map_arrow_chunks
from tillcast.llm.near_duplicates import near_duplicates
from tillcast.llm.staging import checkpoint_to_parquet

MIN_TOXIC_EXAMPLES = 2
# Expected number of terms that pass the significance test by chance alone.
EXPECTED_FALSE_POSITIVES = 2.0

_TERM_PATTERN = re.compile(r"\w+")
_INT_LIST_TYPE = pa.list_(pa.int32())
_DOC_FREQUENCY_SCHEMA = pa.schema(
    {
        "term": pa.string(),
        "label": pa.int32(),
        "group": pa.int64(),
        "holders": pa.int64(),
    }
)
_TERM_COUNTS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "terms": _INT_LIST_TYPE, "counts": _INT_LIST_TYPE}
)


def extract_terms(text: str) -> list[str]:
    """Tokenize a text into runs of word characters, after NFKC normalization and lowercasing."""
    return _TERM_PATTERN.findall(unicodedata.normalize("NFKC", text).lower())


def assign_duplicate_groups(examples_df: DataFrame) -> DataFrame:
    """Return one row per ``doc_id`` with its duplicate ``group`` and a ``copied`` flag.

    Groups cover exact and near duplicates. All texts without words share one group.
    """
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("link")
    components_df = checkpoint_to_parquet(
        near_duplicates(examples_df).select("doc_id", component), "example-links"
    )
    groups = components_df.groupBy(F.col("link").alias("shared_link"))
    groups = groups.agg(
        F.min("doc_id").alias("group"), (F.count("*") > 1).alias("copied")
    )
    by_doc = components_df.join(
        groups, F.col("link").eqNullSafe(F.col("shared_link"))
    ).groupBy("doc_id")
    return by_doc.agg(F.min("group").alias("group"), F.max("copied").alias("copied"))


def select_toxic_terms(examples_df: DataFrame) -> list[str]:
    """Return the terms overrepresented in toxic examples by a G-test, most significant first.

    ``examples_df`` has ``text``, ``label`` and the columns of :func:`assign_duplicate_groups`. For
    each label, a group counts once for every term that occurs in any of its members.
    """

    def count_doc_frequencies(batch: pa.RecordBatch) -> dict:
        doc_freqs = defaultdict(Counter)
        for row in batch.to_pylist():
            group = row["group"] if row["copied"] else None
            doc_freqs[row["label"], group].update(set(extract_terms(row["text"])))
        return {
            "term": [term for terms in doc_freqs.values() for term in terms],
            "label": [label for (label, _), terms in doc_freqs.items() for _ in terms],
            "group": [group for (_, group), terms in doc_freqs.items() for _ in terms],
            "holders": [
                count for terms in doc_freqs.values() for count in terms.values()
            ],
        }

    partial_counts = map_arrow_chunks(
        examples_df, count_doc_frequencies, _DOC_FREQUENCY_SCHEMA, "text"
    ).groupBy("term", "label", "group")
    deduplicated_count = F.when(F.col("group").isNull(), F.sum("holders")).otherwise(1)
    term_stats = partial_counts.agg(deduplicated_count.alias("holders")).groupBy("term")
    term_stats = term_stats.agg(
        F.sum(F.col("holders") * F.col("label")).alias("toxic"),
        F.sum(F.col("holders") * (1 - F.col("label"))).alias("clean"),
    )
    term_stats = checkpoint_to_parquet(term_stats, "term-tallies")
    toxic, clean = F.col("toxic"), F.col("clean")
    totals = F.sum(toxic), F.sum(clean), F.count_if(toxic + clean > MIN_TOXIC_EXAMPLES)
    total_toxic, total_clean, n_tests = term_stats.agg(*totals).first()
    if not total_toxic or not total_clean:
        return []
    expected = (toxic + clean) * (total_toxic / (total_toxic + total_clean))
    log_likelihood_ratio = _g_test_component(toxic, expected) + _g_test_component(
        clean, toxic + clean - expected
    )
    threshold = math.log(max(n_tests / EXPECTED_FALSE_POSITIVES, 1))
    selected_df = term_stats.filter(
        (toxic >= MIN_TOXIC_EXAMPLES)
        & (toxic > expected)
        & (log_likelihood_ratio > threshold)
    )
    return [
        row.term
        for row in selected_df.orderBy(log_likelihood_ratio.desc(), "term").collect()
    ]


def count_terms(texts_df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Return the vocabulary indices (``terms``) and frequencies (``counts``) for each document."""
    term_to_id = {term: term_id for term_id, term in enumerate(vocabulary)}

    def count_batch(batch: pa.RecordBatch) -> dict:
        texts = batch["text"].to_pylist()
        known_terms = (
            filter(term_to_id.__contains__, extract_terms(text)) for text in texts
        )
        term_counts = [
            Counter(sorted(map(term_to_id.get, terms))) for terms in known_terms
        ]
        return {
            "doc_id": batch["doc_id"],
            "terms": [list(counts) for counts in term_counts],
            "counts": [list(counts.values()) for counts in term_counts],
        }

    return map_arrow_chunks(texts_df, count_batch, _TERM_COUNTS_SCHEMA, "text")


def _g_test_component(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)
