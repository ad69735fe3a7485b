"""Allow or block page urls by given rules, and by rules mined from labelled pages.

A given rule names a host and the start of a path, like ``example.net/en/``; it
holds for the host and its subdomains, and the longest fitting rule decides.

Urls that no given rule fits are judged by mined rules.  Each url is a set of
tokens: its host and parent domains, the words of its host, the segments of its
path without numbers, and the names of its parameters.  FP-growth finds the token combinations that
are frequent among labelled pages; one that mostly leads to pages of low
quality becomes a rule, unless a shorter one is as good.  Rules are looked up
under their rarest token and then compared in full.

Defined cases: a null url, or one without ``://``, has an empty host and path
and no tokens; a url that no rule fits is allowed; without labels nothing is
mined; rows are judged one by one, so repeated rows get equal verdicts.
"""

from __future__ import annotations

import string

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendkit.workspace import materialize

#: Verdict, host and start of the path.
RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]

MIN_PAGES = 25
MIN_CONFIDENCE = 0.6
LOW_QUALITY = "label=low"
BESIDE_HOST = "&"


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a url."""
    part = lambda k: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k), F.lit(""))
    return F.translate(part(1), string.ascii_uppercase, string.ascii_lowercase), part(2)


def given_rule(host: Column, path: Column, rules: list[tuple[str, str, str]] = RULES) -> Column:
    """The longest fitting rule as a struct of rule and verdict, or null."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for verdict, domain, start in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(start)
        chosen = F.when(fits, F.struct(F.lit(domain + start).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(chosen)
    return chosen


def url_tokens(url: Column, host: Column, path: Column) -> Column:
    """The distinct tokens of a url, sorted."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda k: F.concat(F.lit("host="), F.array_join(F.slice(labels, k, F.size(labels)), ".")))
    words = F.transform(F.split(host, "[.-]"), lambda x: F.concat(F.lit("word="), x))
    segments = F.filter(F.split(F.lower(path), "/"), lambda x: x.rlike("[a-z]") & ~x.rlike("[0-9]"))
    query = F.split(F.regexp_extract(url, r"(?s)^[^?#]*\?([^#]*)", 1), "&")
    names = F.filter(F.transform(query, lambda x: F.regexp_extract(x, "^[^=]*", 0)), lambda x: x != "")
    named = F.concat(
        domains,
        words,
        F.transform(segments, lambda x: F.concat(F.lit("path="), x)),
        F.transform(names, lambda x: F.concat(F.lit("query="), x)),
    )
    return F.when(host == "", F.array().cast("array<string>")).otherwise(F.array_sort(F.array_distinct(named)))


def _views(tokens: str) -> Column:
    """Sets of a url's tokens that together hold all its combinations but those with a token that others imply.

    A domain implies its parent domains and its words, so each domain has a set
    with what it does not imply, marked ``BESIDE_HOST``; one more set has no domain.
    """
    others = F.filter(tokens, lambda x: ~x.startswith("host="))

    def view(host: Column) -> Column:
        words = F.transform(F.split(F.substring(host, F.lit(len("host=") + 1), F.length(host)), "[.-]"), lambda x: F.concat(F.lit("word="), x))
        return F.concat(F.array(host), F.transform(F.array_except(others, words), lambda x: F.concat(F.lit(BESIDE_HOST), x)))

    return F.concat(F.array(others), F.transform(F.filter(tokens, lambda x: x.startswith("host=")), view))


def _with_open_tokens(labelled: DataFrame, counts: DataFrame) -> DataFrame:
    """``labelled`` with those of its tokens that can be part of a rule of several tokens.

    A token on too few pages of low quality cannot, and one whose pages are all of
    low quality is as good a rule alone.
    """
    open_tokens = counts.where(F.col("n_low") < F.col("n")).select("token")
    posted = labelled.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    kept = posted.join(open_tokens, "token").groupBy("tokens").agg(F.collect_list("token").alias("kept"))
    return labelled.join(kept, "tokens").select("low", F.col("kept").alias("tokens"))


def mined_rules(labelled: DataFrame, min_pages: int = MIN_PAGES, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(tokens, confidence) of token combinations that mostly lead to low quality.

    ``labelled`` has ``tokens`` (distinct) and ``low`` (boolean).  A combination needs
    ``min_pages`` pages of low quality, however many pages there are, so that a
    few chance pages make no rule.  It is left out if a part of it is a rule of
    at least the same confidence.

    Rules of one token are counted directly.  FP-growth, which holds its frequent
    items on the driver, gets only the tokens that longer rules can contain.
    """
    counts = labelled.select("low", F.explode("tokens").alias("token")).groupBy("token").agg(F.count_if("low").alias("n_low"), F.count("*").alias("n"))
    counts = materialize(counts.where(F.col("n_low") >= min_pages))
    confidence = F.col("n_low") / F.col("n")
    single = counts.where(confidence >= min_confidence).select(F.array("token").alias("tokens"), confidence.alias("confidence"))

    views = _with_open_tokens(labelled, counts).select("low", F.explode(_views("tokens")).alias("view"))
    items = materialize(views.select(F.when(F.col("low"), F.concat("view", F.array(F.lit(LOW_QUALITY)))).otherwise(F.col("view")).alias("items")))
    min_support = min(1.0, (min_pages - 0.5) / max(1, items.count()))  # rounded up to whole pages by FPGrowth
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(items)
    beside = lambda x: x.startswith(BESIDE_HOST)
    whole = F.exists("antecedent", lambda x: x.startswith("host=")) | ~F.exists("antecedent", beside)
    tokens = F.transform("antecedent", lambda x: F.when(beside(x), F.substring(x, F.lit(len(BESIDE_HOST) + 1), F.length(x))).otherwise(x))
    several = model.associationRules.where((F.col("consequent") == F.array(F.lit(LOW_QUALITY))) & whole & (F.size("antecedent") > 1))
    rules = materialize(single.union(several.select(F.array_sort(tokens).alias("tokens"), "confidence")))
    long = rules.select(F.explode("tokens").alias("token"), "tokens", "confidence")
    frequency = long.groupBy("token").agg(F.count("*").alias("n"))
    short = (
        long.join(frequency, "token")
        .groupBy(F.col("tokens").alias("part"), F.col("confidence").alias("part_confidence"))
        .agg(F.min_by("token", F.struct("n", "token")).alias("token"))
    )
    implied = (
        long.join(short, "token")
        .where((F.size("part") < F.size("tokens")) & (F.size(F.array_except("part", "tokens")) == 0) & (F.col("part_confidence") >= F.col("confidence")))
        .select("tokens")
        .distinct()
    )
    return rules.join(implied, "tokens", "left_anti")


def blocked_token_sets(token_sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The distinct ``tokens`` of ``token_sets`` that hold all tokens of some rule."""
    posted = token_sets.select("tokens").distinct().select("tokens", F.explode("tokens").alias("token"))
    frequency = posted.groupBy("token").agg(F.count("*").alias("n"))
    index = (
        rules.select(F.col("tokens").alias("needed"), F.explode("tokens").alias("token"))
        .join(frequency, "token")
        .groupBy("needed")
        .agg(F.min_by("token", F.struct("n", "token")).alias("token"))
    )
    return posted.join(index, "token").where(F.size(F.array_except("needed", "tokens")) == 0).select("tokens").distinct()


def url_verdicts(pages: DataFrame, labels: DataFrame, rules: list[tuple[str, str, str]] = RULES) -> DataFrame:
    """One row per row of ``pages``: page_id, host, path, rule, verdict.

    ``labels`` (doc_id, quality) marks the pages to learn from.
    """
    host, path = url_parts(F.col("url"))
    parsed = pages.select("page_id", "url", host.alias("host"), path.alias("path"))
    parsed = parsed.select(
        "page_id", "host", "path", given_rule(F.col("host"), F.col("path"), rules).alias("given"), url_tokens(F.col("url"), F.col("host"), F.col("path")).alias("tokens")
    )
    parsed = materialize(parsed)
    marked = labels.where("quality is not null").groupBy("doc_id").agg((F.min("quality") == 0).alias("low"))
    # Labels grow with the pages, so this side is never broadcast.
    learned = materialize(parsed.join(marked.hint("merge"), F.col("page_id") == F.col("doc_id")).where(F.size("tokens") > 0).select("tokens", "low"))
    blocked = blocked_token_sets(parsed.where("given is null"), mined_rules(learned))
    judged = parsed.join(blocked.withColumn("mined", F.lit("block")), "tokens", "left")
    return judged.select("page_id", "host", "path", F.col("given.rule").alias("rule"), F.coalesce("given.verdict", "mined", F.lit("allow")).alias("verdict"))


def url_filters_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and the given rule that decided."""
    return url_verdicts(spark.read.parquet(f"{sf_dir}/pages.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
