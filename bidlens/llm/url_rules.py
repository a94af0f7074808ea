"""URL filtering by written rules and by mined association rules.

Written rules allow or block a host, its subdomains and a path prefix. URLs that
none of them fits are judged by what the written rules' own decisions have in
common: FP-growth mines the token combinations of decided URLs, those that lead to
one verdict often and reliably enough become rules, and an inverted index from a
rule's rarest token finds the rules that fit a URL. Tokens that only occur together, such as
the fixed parts of a site's long paths, are mined as one: n of them would else give 2^n rules that say the same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidlens.llm.common import small, stored

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.9
_VERDICT = "verdict="


@dataclass(frozen=True)
class HostRule:
    """A verdict for a host with its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path; both empty for null or a URL without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    host = F.regexp_extract(url, pattern, 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(F.regexp_extract(url, pattern, 2), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: list[HostRule]) -> Column:
    """``rule`` and ``verdict`` of the longest written rule that fits; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for r in sorted(rules, key=lambda r: len(r.host + r.path)):
        fits = ((host == r.host) | host.endswith(f".{r.host}")) & path.startswith(r.path)
        found = F.when(fits, F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct host labels and path segments of a URL; digits count as one token whatever they are."""
    labels = F.transform(F.split(host, r"\."), lambda x: F.concat(F.lit("host:"), x))
    segments = F.transform(F.split(path, "/"), lambda x: F.concat(F.lit("path:"), F.regexp_replace(x, "[0-9]+", "0")))
    return F.array_distinct(F.filter(F.concat(labels, segments), lambda x: F.length(x) > 5))


def inseparable_tokens(decided: DataFrame, min_support: float = MIN_SUPPORT) -> dict[str, str]:
    """Frequent tokens that occur in the same rows of ``decided`` as another one, each with the name of its group.

    Rows are told apart by their tokens; tokens with equal sums of two row hashes share all rows. As each row has
    few tokens, not many can be in a share of ``min_support`` of all rows, however large the table is.
    """
    hashes = [F.xxhash64("tokens", F.lit(i)).cast("decimal(20,0)").alias(f"h{i}") for i in (0, 1)]
    uses = decided.select(*hashes, F.explode("tokens").alias("token")).groupBy("token").agg(
        F.count("*").alias("n"), F.sum("h0").alias("h0"), F.sum("h1").alias("h1")
    )
    groups = uses.where(F.col("n") >= min_support * decided.count()).groupBy("n", "h0", "h1").agg(F.collect_list("token").alias("tokens"))
    return {token: min(row.tokens) for row in groups.where(F.size("tokens") > 1).collect() for token in row.tokens}


def group_names(tokens: Column, groups: dict[str, str]) -> Column:
    """``tokens`` with each token of a group replaced by the group's name; repeats stay."""
    if not groups:
        return tokens
    names = F.map_from_arrays(F.lit(list(groups)), F.lit(list(groups.values())))
    return F.transform(tokens, lambda t: F.coalesce(F.try_element_at(names, t), t))


def mine_rules(decided: DataFrame, min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """Association rules from token combinations to a verdict.

    ``decided`` has ``tokens`` and ``verdict``. Returns ``tokens, verdict,
    confidence, support, key``, where ``key`` is the rule's rarest token. Without decided URLs there are no rules.
    """
    baskets = decided.select(F.array_append("tokens", F.concat(F.lit(_VERDICT), "verdict")).alias("items"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(baskets)
    rules = (
        model.associationRules.where(F.col("consequent")[0].startswith(_VERDICT))
        .select(
            F.array_sort("antecedent").alias("tokens"),
            F.substring_index(F.col("consequent")[0], "=", -1).alias("verdict"),
            "confidence",
            "support",
        )
    )
    uses = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("token"), "freq")
    keys = (
        rules.select("tokens", F.explode("tokens").alias("token"))
        .join(uses, "token")
        .groupBy("tokens")
        .agg(F.min(F.struct("freq", "token"))["token"].alias("key"))
    )
    return rules.join(keys, "tokens")


def apply_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """The verdict of the most reliable mined rule for each of ``urls`` (``url, tokens``) that any fits.

    Of equally reliable rules, the one that more of the URL's tokens take part in decides.
    """
    postings = urls.select("url", "tokens", F.explode(F.array_distinct("tokens")).alias("key"))
    entries = small(rules.withColumnRenamed("tokens", "needed"))
    taking_part = F.size(F.filter("tokens", lambda t: F.array_contains("needed", t)))
    strength = F.struct("confidence", "support", taking_part, "verdict")
    return (
        postings.join(entries, "key")
        .where(F.size(F.array_except("needed", "tokens")) == 0)
        .groupBy("url")
        .agg(F.max(strength)["verdict"].alias("mined"))
    )


def judge_urls(pages: DataFrame, rules: list[HostRule], default: str = "allow") -> DataFrame:
    """Allow or block each page (``page_id, url``).

    Returns ``page_id, host, path, rule, verdict`` for every row. The longest
    written rule decides and is named in ``rule``; else mined rules decide; else
    the verdict is ``default``. Null or malformed URLs have no host, path or
    tokens and get the default. Other columns are ignored; an empty table gives no rows.
    """
    host, path = url_parts(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path"))
    split = stored(split.withColumn("fit", fitting_rule(F.col("host"), F.col("path"), rules)), "url-parts")
    known = split.withColumn("url", F.concat_ws("", "host", "path")).withColumn("tokens", url_tokens(F.col("host"), F.col("path")))
    decided = known.where("fit is not null").select("tokens", F.col("fit.verdict").alias("verdict"))
    groups = inseparable_tokens(decided)
    baskets = decided.select(F.array_distinct(group_names(F.col("tokens"), groups)).alias("tokens"), "verdict")
    mined = stored(mine_rules(baskets), "url-rules")
    open_urls = known.where("fit is null").select("url", group_names(F.col("tokens"), groups).alias("tokens")).distinct()
    judged = stored(apply_rules(open_urls, mined), "url-verdicts")
    return known.join(judged, "url", "left").select(
        "page_id",
        "host",
        "path",
        F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "mined", F.lit(default)).alias("verdict"),
    )
