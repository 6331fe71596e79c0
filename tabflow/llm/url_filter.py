"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

Suffix and prefix predicates cannot serve as join keys, but each URL has only a few suffixes and
prefixes that could match a rule. Each combination is hashed, joined to the rules on a hash prefix,
and verified against the full digest. Only built-in Spark functions are used.
"""

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_union,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    explode,
    inline,
    left,
    lit,
    octet_length,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
    when,
)

from tabflow.llm.frames import BROADCAST_BYTES, integers, sanitize_text
from tabflow.operators.joins import lookup_join

VERDICTS = ("allow", "block")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Per-rule overhead in the lookup table, excluding the rule text.
_ENTRY_BYTES = 160


def create_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Create a rules DataFrame from a short list of ``(verdict, host, path)`` tuples."""
    rows = array(*[struct(*map(lit, rule)) for rule in rules])
    typed_rows = rows.cast("array<struct<verdict string, host string, path string>>")
    return spark.range(1, numPartitions=1).select(inline(typed_rows))


def apply_url_rules(
    df: DataFrame,
    rules: DataFrame,
    url_col: str = "url",
    default: str = "allow",
    prefix_bytes: int = 4,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Add each URL's ``host`` and ``path``, its best matching ``rule``, and the ``verdict``.

    ``rules`` has columns ``verdict``, ``host`` and ``path``. A rule matches its host and all subdomains
    if its path is a prefix of the URL's. The longest rule takes precedence; ties go to the longer host,
    then to block. If no rule matches, the rule is null and the verdict is ``default``. Host matching is
    ASCII case-insensitive.

    All rows are preserved, including duplicates. A URL that is null or lacks ``://`` has an empty host and
    path. A rule with a null path matches all paths; one without a host or a valid verdict is ignored.
    Existing columns with the same names as the added columns are overwritten.

    Each distinct URL is evaluated once. Rule tables larger than ``broadcast_bytes`` use a shuffle join,
    where adaptive query execution handles skew from hot hosts.
    """
    if default not in VERDICTS:
        raise ValueError(f"default is one of {VERDICTS}")
    rules = _normalize_rules(rules)
    path_length = F.length("path")
    is_directory = col("path").endswith("/")
    # Safe to collect: the size of each set is bounded by the length of the longest rule.
    host_depths, directory_lengths, other_lengths, n_bytes = rules.agg(
        collect_set(size(split("host", r"\."))),
        collect_set(when(is_directory, path_length)),
        collect_set(when(~is_directory, path_length)),
        F.sum(octet_length(concat("host", "path")) + _ENTRY_BYTES),
    ).first()
    lookup_df = _entries_by_prefix(rules, prefix_bytes)

    url = sanitize_text(url_col)
    host = _ascii_lower(regexp_extract(url, _HOST_AND_PATH, 1))
    parsed_df = df.withColumns(
        {"host": host, "path": regexp_extract(url, _HOST_AND_PATH, 2)}
    )
    parsed_df = parsed_df.drop("rule", "verdict")
    digest_matches = F.filter("entries", lambda entry: entry["digest"] == col("digest"))
    best_match_df = (
        parsed_df.select("host", "path")
        .distinct()
        .withColumn("host_suffix", explode(_host_suffixes(host_depths)))
        .withColumn(
            "path_prefix", explode(_path_prefixes(directory_lengths, other_lengths))
        )
        .withColumn("digest", _digest(concat("host_suffix", "path_prefix")))
        .withColumn("prefix", substring("digest", 1, prefix_bytes))
        .join(
            broadcast(lookup_df) if (n_bytes or 0) <= broadcast_bytes else lookup_df,
            "prefix",
        )
        .select("host", "path", explode(digest_matches).alias("entry"))
        .groupBy("host", "path")
        .agg(F.max("entry.precedence").alias("winner"))
        .select("host", "path", "winner.rule", "winner.verdict")
    )
    joined_df = lookup_join(parsed_df, best_match_df, ["host", "path"])
    return joined_df.withColumn("verdict", coalesce("verdict", lit(default)))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules and lowercase the hosts."""
    host = _ascii_lower(sanitize_text("host"))
    path = sanitize_text("path")
    is_valid = (
        col("verdict").isin(*VERDICTS)
        & host.rlike("^[^/]+$")
        & ((path == "") | path.startswith("/"))
    )
    return rules.filter(is_valid).select(
        "verdict", host.alias("host"), path.alias("path")
    )


def _entries_by_prefix(rules: DataFrame, prefix_bytes: int) -> DataFrame:
    """Deduplicate rules and group them by hash prefix, collecting each rule's full digest and precedence."""
    rule = concat("host", "path")
    precedence = struct(F.length(rule), F.length("host"), "verdict", rule.alias("rule"))
    return (
        rules.groupBy(_digest(rule).alias("digest"))
        .agg(F.max(precedence).alias("precedence"))
        .groupBy(substring("digest", 1, prefix_bytes).alias("prefix"))
        .agg(collect_list(struct("digest", "precedence")).alias("entries"))
    )


def _host_suffixes(depths: Sequence[int]) -> Column:
    """Return the host's distinct suffixes, one for each label count used by the rules."""
    suffixes = [substring_index("host", ".", -depth) for depth in sorted(depths)]
    return array_distinct(array(*suffixes).cast("array<string>"))


def _path_prefixes(
    directory_lengths: Sequence[int], other_lengths: Sequence[int]
) -> Column:
    """Return the path's candidate prefixes for the path lengths used by the rules."""

    def build_prefixes(lengths: Sequence[int]) -> Column:
        valid_lengths = F.filter(
            integers(sorted(lengths)), lambda length: length <= F.length("path")
        )
        return transform(valid_lengths, lambda length: left("path", length))

    directory_prefixes = F.filter(
        build_prefixes(directory_lengths), lambda prefix: prefix.endswith("/")
    )
    return array_union(directory_prefixes, build_prefixes(other_lengths))


def _digest(expression: Column) -> Column:
    return unhex(sha2(expression, 256))


def _ascii_lower(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
