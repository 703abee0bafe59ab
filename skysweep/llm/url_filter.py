"""Filter URLs with allow and block rules on hosts and paths, using a sort-merge range join.

With its labels reversed, a host is a prefix of all its subdomains, and the strings that share a
prefix form a contiguous range in sort order. Rules and URLs can therefore be sorted together and
matched in a sweep-line pass that tracks a stack of open intervals. The first pass finds the rule
hosts that match each host, and the second finds the longest matching rule path for each of those.
The rules table can be any size, and each distinct host and (host, path) pair is processed once.

Edge cases:

- A null URL, or one without ``://``, has an empty host and path and matches no rule.
- A rule is ignored unless it has a host and its verdict is ``allow`` or ``block``. A null rule
  path matches every path.
- Ties on rule length go to the longer host. For the same host and path, ``block`` wins.
- Rows are evaluated independently, even if duplicated or missing an id. URLs are never truncated.
- Empty input gives an empty result. With no rules, every page gets the default verdict.
- ``keep`` preserves all input columns, regardless of their names.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    coalesce,
    col,
    collect_set,
    concat,
    element_at,
    exists,
    explode,
    expr,
    getbit,
    left,
    lit,
    max_by,
    md5,
    nvl,
    reverse,
    shiftright,
    split,
    struct,
    transform,
    unhex,
)

from skysweep.llm.common.columns import column
from skysweep.llm.common.frames import row_as_struct, anti_join_keys
from skysweep.llm.common.running import with_range_blocks, running_xor
from skysweep.llm.common.urls import ascii_lower, normalize_host, url_host, url_path
from skysweep.llm.tables import read_corpus
from skysweep.operators.joins import lookup
from skysweep.workspace import materialize

# The (host, path, verdict) rules applied by ``run``.
DEFAULT_RULES = (
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
)


@dataclass(frozen=True)
class UrlFilter:
    """Filter pages by URL using ``rules``, a table of ``host``, ``path`` and ``verdict``.

    A rule matches URLs on its host or any subdomain whose path starts with the rule's path. The
    longest matching rule wins. If ``bare_hosts`` is set, user info, ports and trailing dots are
    stripped from URL hosts before matching.
    """

    rules: DataFrame
    default: str = "allow"
    bare_hosts: bool = False
    id_col: str = "page_id"
    url_col: str = "url"

    def judge(self, pages: DataFrame) -> DataFrame:
        """Return each page's id, ``host``, ``path``, matched ``rule`` (or null) and ``verdict``."""
        return self._judged(pages, column(self.id_col)).withColumnRenamed(
            "id", self.id_col
        )

    def keep(self, pages: DataFrame) -> DataFrame:
        """Return the allowed rows unchanged."""
        key = unhex(md5(coalesce(column(self.url_col), lit(""))))
        blocked = self._judged(pages, key).where("verdict = 'block'")
        return anti_join_keys(pages, key, blocked.select("id").distinct())

    def _judged(self, pages: DataFrame, key: Column) -> DataFrame:
        url = column(self.url_col)
        host = normalize_host(url_host(url)) if self.bare_hosts else url_host(url)
        urls = pages.select(
            key.alias("id"), host.alias("host"), url_path(url).alias("path")
        )
        matched_rules = _select_matching_rules(
            urls.select("host", "path"), _normalize_rules(self.rules)
        )
        verdict = coalesce("verdict", lit(self.default)).alias("verdict")
        joined = lookup(urls, matched_rules, ["host", "path"], "left")
        return joined.select("id", "host", "path", "rule", verdict)


def match_prefixes(df: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` starts with any ``key`` in ``prefixes``, adding a ``stack``
    column that lists the matching prefixes, shortest first.

    Overlapping prefix intervals are nested, so their prefixes differ in length. The stack can
    therefore be stored as a bitmask with one bit per prefix length, toggled when an interval opens
    or closes. The bitmask is carried across range partitions, so they can be scanned in parallel.
    """
    prefixes = prefixes.select("key").distinct()
    lengths = sorted(prefixes.agg(collect_set(F.length("key"))).first()[0])
    length_by_level = lit(lengths).cast("array<int>")
    key_bytes = col("key").cast("binary")
    # 0xFF never occurs in UTF-8, so the upper bound sorts after every string with this prefix.
    boundary_events = prefixes.select(
        explode(array(key_bytes, concat(key_bytes, lit(b"\xff")))).alias("at"),
        (array_position(length_by_level, F.length("key")) - 1)
        .cast("int")
        .alias("level"),
    )
    row_events = df.select(key_bytes.alias("at"), row_as_struct(df))
    # Boundary events have a null ``row``, so they sort before input rows with the same key.
    events = with_range_blocks(
        boundary_events.unionByName(row_events, allowMissingColumns=True), "at", "row"
    )
    toggle_masks = {
        f"bits{word}": expr(f"if(level div 64 = {word}, shiftleft(1L, level % 64), 0L)")
        for word in range(len(lengths) // 64 + 1)
    }
    scanned = running_xor(events, [], ["at", "row"], **toggle_masks)

    bitmask = array(*toggle_masks)
    open_lengths = F.filter(
        length_by_level, lambda _, i: getbit(bitmask[shiftright(i, 6)], i % 64) == 1
    )
    stack = transform(open_lengths, lambda length: left(col("row.key"), length))
    has_match = col("level").isNull() & exists(bitmask, lambda word: word != 0)
    return scanned.where(has_match).select("row.*", stack.alias("stack"))


def _normalize_rules(rules: DataFrame) -> DataFrame:
    """Drop invalid rules, deduplicate the rest and add the sort keys used for prefix matching."""
    is_valid = col("host").rlike(r"\A[^/?#]+\z") & col("verdict").isin("allow", "block")
    return materialize(
        rules.where(is_valid)
        .groupBy(
            ascii_lower(col("host")).alias("host"), nvl("path", lit("")).alias("path")
        )
        .agg(F.max("verdict").alias("verdict"))
        .select(
            _address_key(_reversed_host_key()).alias("key"),
            _reversed_host_key().alias("host_key"),
            concat("host", "path").alias("rule"),
            "verdict",
        )
    )


def _select_matching_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best ``rule`` and its ``verdict`` for each matched (``host``, ``path``) pair."""
    distinct_urls = materialize(urls.distinct())
    hosts = (
        distinct_urls.select("host").distinct().withColumn("key", _reversed_host_key())
    )
    matched_hosts = match_prefixes(hosts, rules.select(col("host_key").alias("key")))
    candidates = (
        lookup(distinct_urls, matched_hosts.select("host", "stack"), ["host"])
        .withColumn("rule_host", explode("stack"))
        .select("host", "path", _address_key(col("rule_host")).alias("key"))
    )
    longest_matches = match_prefixes(candidates, rules).select(
        "host", "path", element_at("stack", -1).alias("key")
    )
    precedence = struct(F.length("rule"), F.length("host_key"))
    return (
        lookup(longest_matches, rules, ["key"])
        .groupBy("host", "path")
        .agg(max_by(struct("rule", "verdict"), precedence).alias("winner"))
        .select("host", "path", "winner.*")
    )


def _reversed_host_key() -> Column:
    """Reverse the labels of ``host``, so ``www.example.org`` becomes ``org.example.www.``."""
    return concat(array_join(reverse(split("host", r"\.")), "."), lit("."))


def _address_key(host_key: Column) -> Column:
    return concat(host_key, lit("/"), "path")


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's verdict under the default rules. Unmatched pages are allowed."""
    rule_structs = array(*(struct(*map(lit, rule)) for rule in DEFAULT_RULES))
    rules = spark.tvf.inline(rule_structs).toDF("host", "path", "verdict")
    return UrlFilter(rules).judge(read_corpus(spark, data_dir, "pages"))
