"""Mixing documents so that domains reach target shares of all words.

A naive Bayes classifier, learned from labelled texts, says how far each document belongs to each
domain. A stated domain counts as strong evidence beside it, but not as certain. Projected gradient
descent then fits a non-negative rate for every document, how often to use it, so that the expected
words of each domain match the targets in least squares. Domains are rows of a table, so there may be
any number of them. Everything is built-in column expressions.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sluice.llm.storage import stored

BUCKETS = 8192
#: Share of a document that its stated domain gets; the text decides on the rest.
TRUST = 0.9


@dataclass(frozen=True)
class DomainModel:
    """``weights[b, k]`` is the log of how often texts of domain k use words of bucket b."""

    domains: list[str]
    weights: np.ndarray


def _words(text: str) -> Column:
    return F.explode_outer(F.split(F.col(text), r"\s+"))


def _bucket(word: str) -> Column:
    return F.pmod(F.hash(word), F.lit(BUCKETS))


def fit_domains(
    labelled: DataFrame, text: str = "text", domain: str = "source", texts_per_domain: int = 2000, most_domains: int = 64
) -> DomainModel:
    """Learn from about ``texts_per_domain`` texts of each of the ``most_domains`` commonest domains.

    Texts are chosen by a hash, so the same ones are learned from however the table is stored. Rows
    without a domain or text are left out.
    """
    rows = labelled.where(F.col(domain).isNotNull() & F.col(text).isNotNull()).select(F.col(domain).cast("string").alias("domain"), F.col(text).alias("text"))
    sizes = dict(rows.groupBy("domain").count().orderBy(F.desc("count"), "domain").limit(most_domains).collect())
    if not sizes:
        return DomainModel([], np.zeros((BUCKETS, 0)))
    share = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, texts_per_domain / n))])[F.col("domain")]
    chance = F.pmod(F.xxhash64("text"), F.lit(1 << 20)) / (1 << 20)
    words = rows.where(chance < share).select("domain", _words("text").alias("word"))
    counts = words.groupBy("domain", _bucket("word").alias("bucket")).count().toArrow()
    domains = sorted(sizes)
    table = np.full((BUCKETS, len(domains)), 0.5)
    table[counts["bucket"].to_numpy(), pc.index_in(counts["domain"], pa.array(domains)).to_numpy()] += counts["count"].to_numpy()
    return DomainModel(domains, np.log(table / table.sum(axis=0)))


def memberships(docs: DataFrame, model: DomainModel, key: str = "doc_id", text: str = "text", domain: str = "source") -> DataFrame:
    """Documents as rows key, name (the stated domain), tokens (words), shares (by the text, in each domain of the model).

    Rows that share key and domain count as one document. Evidence is divided by the root of its
    length, so that long texts keep mixed shares. Null and empty texts have no words and equal shares.
    Weights are a small broadcast table: as constants they would fill every plan, and the driver with it.
    """
    count = len(model.domains)
    words = docs.select(F.col(key).alias("key"), F.col(domain).cast("string").alias("name"), _words(text).alias("word"))
    there = F.coalesce(F.col("word") != "", F.lit(False))
    columns = {f"weight{k}": model.weights[:, k].round(5) for k in range(count)}
    weights = docs.sparkSession.createDataFrame(pa.table({"bucket": np.arange(BUCKETS, dtype=np.int32), **columns}))
    words = words.withColumn("bucket", _bucket("word")).join(F.broadcast(weights), "bucket", "left")
    sums = [F.sum(F.when(there, F.col(name))).alias(f"sum{k}") for k, name in enumerate(columns)]
    found = words.groupBy("key", "name").agg(F.count(F.when(there, 1)).alias("tokens"), *sums)
    scores = F.array(*[F.coalesce(F.col(f"sum{k}"), F.lit(0.0)) / F.sqrt(F.greatest("tokens", F.lit(1))) for k in range(count)])
    found = found.select("key", "name", "tokens", scores.alias("scores"))
    found = found.withColumn("scores", F.transform("scores", lambda x: F.exp(x - F.array_max("scores"))))
    total = F.aggregate("scores", F.lit(0.0), lambda a, x: a + x)
    return found.select("key", "name", "tokens", F.transform("scores", lambda x: x / total).alias("shares"))


def _own() -> Column:
    """Share that a document's stated domain gets beside what the text says."""
    return F.when(F.col("name").isNotNull(), F.lit(TRUST)).otherwise(0.0)


def _expected_words(members: DataFrame, model: DomainModel, rate: Column) -> DataFrame:
    """Expected words of each domain (name, words) if documents are used at ``rate``."""
    used = F.col("tokens") * rate
    sums = [F.sum((1 - _own()) * used * F.col("shares")[k]) for k in range(len(model.domains))]
    parts = members.groupBy("name").agg(F.sum(_own() * used).alias("words"), F.array(*sums).alias("by_text"))
    parts = stored(parts, "mixing-words")
    by_text = parts.select(F.inline(F.arrays_zip(F.array(*map(F.lit, model.domains)).alias("name"), F.col("by_text").alias("words"))))
    stated = parts.where("name is not null").select("name", "words")
    return stated.union(by_text).groupBy("name").agg(F.sum("words").alias("words"))


def _with_targets(domains: DataFrame, targets: dict[str, float] | None, evenness: float, keep_all: bool) -> DataFrame:
    """``domains`` (name, words) with a column ``target``: words that each should have."""
    if targets is None:
        weight = F.when(F.col("words") > 0, F.pow("words", F.lit(1 - evenness))).otherwise(0.0)
    else:
        if min(targets.values(), default=0) < 0 or not sum(targets.values()):
            raise ValueError("target weights must be 0 or more, and one of them above 0")
        named = {r["name"] for r in domains.where(F.col("name").isin(list(targets)) & (F.col("words") > 0)).collect()}
        if missing := sorted(k for k, t in targets.items() if t and k not in named):
            raise ValueError(f"no words to reach the targets of {', '.join(missing)}")
        weight = F.coalesce(F.create_map(*[F.lit(x) for k, t in targets.items() for x in (k, float(t))])[F.col("name")], F.lit(0.0))
    domains = domains.withColumn("weight", weight)
    total, weights, most = domains.agg(F.sum("words"), F.sum("weight"), F.max(F.try_divide("words", "weight"))).first()
    scale = most if keep_all and most else (total or 0.0) / (weights or 1.0)
    return domains.select("name", "words", (F.col("weight") * scale).alias("target"))


def _rate_after(by_step: list[list[float]], least: float) -> Column:
    """A document's rate after all steps: ``by_step`` has the moves of the model's domains, column ``moves`` those of its own.

    The expression has the same size after any number of steps, so plans do not grow.
    """
    add = lambda total, x: total + x
    steps = F.from_json(F.lit(json.dumps(by_step)), "array<array<double>>")
    text = F.transform(steps, lambda moves: F.aggregate(F.zip_with("shares", moves, lambda a, b: a * b), F.lit(0.0), add))
    own = F.coalesce("moves", F.array().cast("array<double>"))
    moves = F.zip_with(own, text, lambda a, b: _own() * F.coalesce(a, F.lit(0.0)) + (1 - _own()) * b)
    return F.aggregate(moves, F.lit(0.0), lambda rate, move: F.greatest(F.lit(least), rate - move))


def fitted_rates(members: DataFrame, domains: DataFrame, model: DomainModel, least: float = 0.0, tolerance: float = 1e-3, steps: int = 40) -> DataFrame:
    """``members`` with a column ``rate``, at least ``least``; ``domains`` has columns name, words, target.

    A step changes a document's rate by the misses of its domains, each relative to the words the
    domain has; with this scale a step never overshoots. It ends when no domain misses its target by
    more than ``tolerance`` of all words, or nothing moves. Each domain keeps its ``moves``, one for each
    step, from which documents work out their rates.
    """
    scale = F.greatest("words", F.lit(1e-9))
    domains = stored(domains.withColumn("moves", F.array(-F.col("target") / scale)), "mixing-domains")
    allowed, before = tolerance * (domains.agg(F.sum("target")).first()[0] or 0.0), math.inf
    for step in range(steps):
        of_text = {r["name"]: r["moves"] for r in domains.where(F.col("name").isin(model.domains)).collect()}
        by_step = [[of_text.get(name, [0.0] * (step + 1))[i] for name in model.domains] for i in range(step + 1)]
        rate = _rate_after(by_step, least)
        rated = members.join(domains.select("name", "moves"), "name", "left").withColumn("rate", rate).drop("moves")
        now = _expected_words(rated, model, F.col("rate")).withColumnRenamed("words", "now")
        missed = domains.join(now, "name", "left").withColumn("miss", F.coalesce("now", F.lit(0.0)) - F.col("target"))
        moved = missed.select("name", "words", "target", F.concat("moves", F.array(F.col("miss") / scale)).alias("moves"), "miss")
        domains = stored(moved, "mixing-domains")
        worst = domains.agg(F.max(F.abs("miss"))).first()[0] or 0.0
        if worst <= allowed or abs(before - worst) < allowed / 100:
            break
        before = worst
    return rated


def mixing_rates(
    docs: DataFrame,
    labelled: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    domain: str = "source",
    targets: dict[str, float] | None = None,
    evenness: float = 0.3,
    keep_all: bool = False,
) -> DataFrame:
    """How often to use each document: key, tokens, domain, belief, rate, copies.

    ``targets`` are weights by domain, in any unit; a domain that is not named gets 0. Without them
    each domain's target is its share of all words to the power ``1 - evenness``, made to sum to 1:
    0 leaves the mixture as it is, 1 makes all domains equal. The mixture has as many words as
    ``docs``; with ``keep_all`` it has as many more as it takes to use every document at least once.
    ``copies`` is the rate rounded up or down by a hash of the key, so that it is right on average.
    ``domain`` is the stated one, or else the likeliest, and ``belief`` the document's share in it. If
    no domain is known all rates are 1, and ``domain`` and ``belief`` are null.
    """
    model = fit_domains(labelled, text, domain)
    members = stored(memberships(docs, model, key, text, domain), "mixing-members")
    if model.domains:
        domains = _with_targets(_expected_words(members, model, F.lit(1.0)), targets, evenness, keep_all)
        rated = fitted_rates(members, domains, model, 1.0 if keep_all else 0.0)
    else:
        rated = members.withColumn("rate", F.lit(1.0))
    names = F.array(*map(F.lit, model.domains)).cast("array<string>")
    likeliest = F.get(names, F.array_position("shares", F.array_max("shares")).cast("int") - 1)
    rated = rated.withColumn("domain", F.coalesce("name", likeliest)).withColumn("rate", F.when(F.col("tokens") > 0, F.col("rate")).otherwise(1.0))
    by_text = F.coalesce(F.get("shares", F.array_position(names, F.col("domain")).cast("int") - 1), F.lit(0.0))
    belief = F.when(F.col("domain").isNotNull(), _own() + (1 - _own()) * by_text)
    chance = F.pmod(F.xxhash64(F.lit("copies"), "key"), F.lit(1 << 20)) / (1 << 20)
    return rated.select(F.col("key").alias(key), "tokens", "domain", belief.alias("belief"), "rate", F.floor(F.col("rate") + chance).alias("copies"), F.col("name").alias("stated"))


def mixed(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", domain: str = "source", **options) -> DataFrame:
    """``docs`` with every row repeated as often as :func:`mixing_rates` says."""
    rates = mixing_rates(docs, labelled, key, domain=domain, **options).select(F.col(key).alias("key"), "stated", "copies").alias("rates")
    rows = docs.select(F.struct("*").alias("row")).alias("docs")
    same = F.col("row")[key].eqNullSafe(F.col("key")) & F.col("row")[domain].cast("string").eqNullSafe(F.col("stated"))
    joined = rows.join(rates, same).where("copies > 0")
    return joined.select("row", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))).select("row.*")
