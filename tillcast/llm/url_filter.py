"""Allow or block pages by a list of canonical URL rules, using only DataFrame functions.

Each URL is expanded into the few rule keys that could match it. A blocked Bloom filter drops nearly
all of them before the shuffle, and an exact hash join with the rules removes the false positives.
The rule table itself is never broadcast, so it can be of any size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillcast.errors import InputError
from tillcast.llm.bloom import BITS_PER_KEY, BloomFilter
from tillcast.llm.joins import join_skewed
from tillcast.llm.staging import checkpoint_to_parquet

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def apply_url_rules(
    pages_df: DataFrame,
    rules_df: DataFrame,
    default_verdict: str = ALLOW,
    bits_per_key: float = BITS_PER_KEY,
) -> DataFrame:
    """Assign each page (``page_id``, ``url``) the verdict of its longest matching rule.

    A canonical URL is the ASCII-lowercased host followed by the path; scheme, query and fragment
    are ignored. ``rules_df`` has ``host``, ``path`` and ``verdict``. A rule matches its host and
    all subdomains. A rule path ending in ``/`` matches by prefix; any other must match exactly.
    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``. If no rule matches, ``rule``
    is null and ``verdict`` is ``default_verdict``.

    A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Probes per
    URL are bounded by the rules' maximum host and path depth. Block takes precedence among
    duplicate or equally long rules. A rule without a path covers its whole host; one without a host
    is ignored. Duplicate rows and null ids are processed normally. Either input may be empty.
    """
    canonical_rules_df, max_labels, max_depth = _canonicalize_rules(rules_df)
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, n), F.lit(""))
        for n in (1, 2)
    )
    row_id = F.monotonically_increasing_id().alias("row")
    urls_df = pages_df.select(
        row_id, "page_id", _ascii_lower(host).alias("host"), path.alias("path")
    )
    urls_df = checkpoint_to_parquet(urls_df, "canonical-urls")

    probes_df = urls_df.select(
        "row", "path", F.explode(_host_suffixes(max_labels)).alias("suffix")
    )
    probes_df = probes_df.select(
        "row", "suffix", F.explode(_path_prefixes(max_depth)).alias("prefix")
    )
    probes_df = probes_df.select("row", F.concat("suffix", "prefix").alias("rule"))
    candidates_df = BloomFilter.of(
        canonical_rules_df, "rule", bits_per_key
    ).possible_hits(probes_df, "rule")
    candidates_df = checkpoint_to_parquet(candidates_df, "possible-hits")
    matches_df = join_skewed(
        candidates_df, canonical_rules_df, "rule", "row", strategy="shuffle_hash"
    )

    precedence = F.struct(F.length("rule"), "verdict", "rule")
    best_match_df = matches_df.groupBy("row").agg(F.max(precedence).alias("best"))
    verdict = F.coalesce("best.verdict", F.lit(default_verdict)).alias("verdict")
    return urls_df.join(best_match_df, "row", "left").select(
        "page_id", "host", "path", "best.rule", verdict
    )


def _canonicalize_rules(rules_df: DataFrame) -> tuple[DataFrame, int, int]:
    """Return deduplicated canonical rules, with their maximum host label count and path depth."""
    path = F.regexp_replace(F.coalesce("path", F.lit("")), "^/?", "/")
    rules_df = rules_df.filter(F.col("host") != "").select(
        F.concat(_ascii_lower(F.col("host")), path).alias("rule"),
        "verdict",
        F.size(F.split("host", r"\.")).alias("labels"),
        F.regexp_count(path, F.lit("/")).alias("folders"),
    )
    is_invalid = ~F.coalesce(F.col("verdict").isin(ALLOW, BLOCK), F.lit(False))
    max_labels, max_depth, n_invalid = rules_df.agg(
        F.max("labels"), F.max("folders"), F.count_if(is_invalid)
    ).first()
    if n_invalid:
        raise InputError(
            f"{n_invalid} URL rules have a verdict other than {ALLOW} or {BLOCK}"
        )
    deduplicated_df = rules_df.groupBy("rule").agg(F.max("verdict").alias("verdict"))
    return (
        checkpoint_to_parquet(deduplicated_df, "url-rules"),
        max_labels or 1,
        max_depth or 1,
    )


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())


def _host_suffixes(max_labels: int) -> Column:
    suffixes = [
        F.substring_index("host", ".", -count) for count in range(1, max_labels + 1)
    ]
    return F.array_distinct(F.array(*suffixes))


def _path_prefixes(max_depth: int) -> Column:
    """Return the full path and the prefixes ending in each of its first ``max_depth`` slashes."""
    lengths = [
        F.length(F.substring_index("path", "/", depth)) + 1
        for depth in range(1, max_depth + 1)
    ]
    return F.array_distinct(
        F.array("path", *[F.left("path", length) for length in lengths])
    )
