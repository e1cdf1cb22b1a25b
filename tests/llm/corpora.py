"""Small test corpora. All words, people, addresses and credentials in them are synthetic."""

import random

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]
# Names that the operators use for their own intermediate and result columns.
_CONFLICTING_COLUMNS = """bucket chance component content copies count document hash host ids kept label node
    part path row rule salt score shard size taken target terms verdict words""".split()
_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "source": pa.string(),
        "lang": pa.string(),
    }
)


def words(seed, num_words, vocabulary=None):
    """Generate synthetic words, sampling from a fixed pool of ``vocabulary`` words if given."""
    rng = random.Random(seed)
    if vocabulary:
        return rng.choices(words("vocabulary", vocabulary), k=num_words)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed, num_words, vocabulary=None):
    return " ".join(words(seed, num_words, vocabulary))


def create_df(spark, rows, schema):
    """Create a DataFrame of up to two partitions from tuples, padding short tuples with nulls."""
    schema = pa.schema(schema)
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).coalesce(2)


def documents(spark, rows):
    return create_df(spark, rows, _DOCUMENTS_SCHEMA)


def create_labels_df(spark, rows, label_col):
    return create_df(spark, rows, {"doc_id": pa.int64(), label_col: pa.int32()})


def pages(spark, rows):
    return create_df(
        spark, rows, {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {name: F.lit("x") for name in _CONFLICTING_COLUMNS if name not in df.columns}
    )


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "pages"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()
