"""URL filtering against large allowlists and blocklists, using only Spark SQL functions.

Each rule compiles to a regex and the literal tokens that any matching URL must contain. Rules are
indexed by the token that is least frequent in the input URLs. An equi-join on tokens then finds a
few candidate rules per URL, and only their regexes are evaluated.

Rules are matched against the URL's ASCII-lowercased host followed by its path.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarterlens.llm.frames import join_results, lower_ascii, text_or_empty
from quarterlens.operators.joins import lookup_join

ALLOW, BLOCK = "allow", "block"

# Sentinel token added to every URL. Rules without a complete literal token are indexed under it.
_MATCH_ALL_TOKEN = ""
_SITE, _PATTERN = 1, 0


def extract_host(url: Column) -> Column:
    """Extract the lowercased host after the first ``://``, or an empty string if there is none."""
    return lower_ascii(F.regexp_extract(url, "://([^/?#]*)", 1))


def extract_path(url: Column) -> Column:
    return F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def create_rules_df(
    spark: SparkSession, rows: Sequence[Sequence[str]], *columns: str
) -> DataFrame:
    """Create a DataFrame from a small in-memory list of rules."""
    values = F.array(*(F.struct(*map(F.lit, row)) for row in rows))
    return spark.range(1, numPartitions=1).select(F.inline(values)).toDF(*columns)


def compile_site_rules(rules: DataFrame) -> DataFrame:
    """Compile site rules from rows of ``verdict``, ``host`` and ``path``.

    A site rule matches its host and all subdomains when its path is a prefix of the URL's path. A
    null path is treated as empty. Rows without a host or a verdict are dropped.
    """
    rule = F.concat(lower_ascii(F.col("host")), text_or_empty("path"))
    host_end = F.when(text_or_empty("path") == "", r"(?:/|\z)").otherwise("")
    regex = F.concat(F.lit(r"\A(?:[^/]*\.)?"), _escape_regex(rule), host_end)
    glob = F.when(text_or_empty("path") == "", rule).otherwise(
        F.concat(rule, F.lit("*"))
    )
    return _compile_rules(rules.filter(F.col("host") != ""), rule, _SITE, regex, glob)


def compile_pattern_rules(rules: DataFrame) -> DataFrame:
    """Compile wildcard rules from rows of ``verdict`` and ``pattern``.

    Patterns match anywhere, ignoring ASCII case, and ``*`` matches any text. Matches respect token
    boundaries: ``ads`` matches ``ads.example.com`` but not ``roads.example.com``.
    """
    pattern = lower_ascii(F.col("pattern"))
    body = F.array_join(F.transform(F.split(pattern, r"\*+"), _escape_regex), ".*")
    start = F.when(pattern.startswith("*"), r"\A")
    start = start.when(pattern.rlike(r"\A[a-z0-9]"), "(?<![a-z0-9])")
    end = F.when(pattern.rlike(r"[a-z0-9]\z"), "(?![a-z0-9])")
    regex = F.concat_ws("", F.lit("(?is)"), start, body, end)
    return _compile_rules(
        rules.filter(F.col("pattern") != ""), pattern, _PATTERN, regex, pattern
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule``, its ``rule_kind`` and the ``verdict``.

    ``rules`` is a union of `compile_site_rules` and `compile_pattern_rules` output. Site rules take
    precedence over patterns; ties go to the longer rule, then to ``block``. Unmatched URLs get
    ``default`` and a null rule. A null URL, or one without ``://``, has an empty host and path.
    URLs and rules are deduplicated before matching.
    """
    url = text_or_empty(url_col)
    url_key = F.concat(extract_host(url), extract_path(url))
    url_keys = pages.select(url_key.alias("key")).distinct()
    tokens = F.regexp_extract_all(lower_ascii(F.col("key")), F.lit("[a-z0-9]+"), 0)
    url_tokens = url_keys.select(
        "key",
        F.explode(F.array_union(tokens, F.lit([_MATCH_ALL_TOKEN]))).alias("token"),
    )

    candidates = lookup_join(url_tokens, build_rule_index(rules, url_tokens), "token")
    matches = candidates.filter(F.regexp_instr("key", F.col("regex")) > 0)
    best = F.max(
        F.struct("rank", F.length("rule"), F.col("verdict") == BLOCK, "rule", "verdict")
    )
    kind = (
        F.when(F.col("best.rank") == _SITE, "site")
        .otherwise("pattern")
        .alias("rule_kind")
    )
    verdicts = matches.groupBy("key").agg(best.alias("best"))

    parsed = pages.withColumns({"host": extract_host(url), "path": extract_path(url)})
    joined = join_results(
        parsed,
        F.concat("host", "path"),
        verdicts.select("key", "best.rule", kind, "best.verdict"),
    )
    return joined.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def build_rule_index(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its ``token`` found in the fewest URLs, preferring the longest on ties."""
    rule_tokens = rules.withColumn("token", F.explode("tokens")).drop("tokens")
    hits = lookup_join(
        url_tokens.select("token"), rule_tokens.select("token").distinct(), "token"
    )
    with_counts = lookup_join(
        rule_tokens, hits.groupBy("token").count(), "token", "left"
    )
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    rule_cols = ["rule", "rank", "verdict", "regex"]
    return with_counts.groupBy(*rule_cols).agg(F.min(sort_key)["token"].alias("token"))


def _compile_rules(
    rules: DataFrame, rule: Column, rank: int, regex: Column, glob: Column
) -> DataFrame:
    # Skip tokens next to a wildcard, since they may match only part of a URL token.
    tokens = F.regexp_extract_all(
        lower_ascii(glob), F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)"), 0
    )
    return rules.filter(F.col("verdict").isNotNull()).select(
        rule.alias("rule"),
        F.lit(rank).alias("rank"),
        "verdict",
        regex.alias("regex"),
        F.array_union(tokens, F.lit([_MATCH_ALL_TOKEN])).alias("tokens"),
    )


def _escape_regex(text: Column) -> Column:
    return F.regexp_replace(text, r"(\p{Punct})", r"\\$1")
