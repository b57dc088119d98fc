"""Document quality scoring with hierarchical empirical Bayes.

A text classifier predicts the probability that each document is good. Aggregated by site, these probabilities give
beta posteriors at three levels: corpus, host, and site (a path section of a host). Each level is the prior for
the next, with a strength estimated from the between-group variance, so sparse sites shrink towards their parent
level. Each document's text score is then combined with a leave-one-out prior from the rest of its site.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.llm.corpus import (
    WORD_PATTERN,
    document_key,
    flatten_row_struct,
    row_struct,
    text_or_empty,
)
from emberline.llm.joins import lookup_join
from emberline.llm.staging import save, workspace
from emberline.llm.text_classifier import (
    MAX_TRAINING_ROWS,
    TextDefectModel,
    fault_log_odds,
    fit_fault_models,
)

# Minimum and maximum prior strength, as document pseudo-counts.
PRIOR_STRENGTHS = (2.0, 10_000.0)

# Cap the site adjustment so that strong evidence from the text can always outweigh it.
_MAX_SITE_LOG_ODDS = 3.0
_LOG_ODDS_WITHOUT_MODEL = -5.0


class _HierarchicalPrior(NamedTuple):
    """The corpus-wide rate of good documents, and the pseudo-counts of the host-level and site-level priors."""

    mean: float
    host_strength: float
    site_strength: float


def fit_quality_models(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS, seed: int = 0
) -> dict[str, TextDefectModel]:
    """Train on ``labels``, which has ``doc_id``, ``quality`` (0 or 1) and optionally ``toxic`` (0 or 1).

    Training uses a seeded sample of at most ``max_rows`` labelled documents. Duplicate labels are resolved by
    majority vote. Null labels, ties and labels with unknown or null ids are ignored. If several texts share an
    id, only one is used. A defect type that cannot be learned from the labels is assumed to be absent.
    """
    toxic = F.col("toxic") if "toxic" in labels.columns else F.lit(None)
    quality, toxic = (
        F.nullif(F.avg(label.cast("double")), F.lit(0.5))
        for label in (F.col("quality"), toxic)
    )
    votes = labels.groupBy("doc_id").agg(
        (quality < 0.5).alias("junk"), (toxic > 0.5).alias("toxic")
    )
    valid = votes.dropna(how="all", subset=["junk", "toxic"]).join(
        docs.select("doc_id").distinct(), "doc_id", "semi"
    )
    sample = valid.orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(max_rows)
    texts = docs.select(
        "doc_id", text_or_empty().alias("text"), document_key().alias("key")
    )
    examples = texts.join(F.broadcast(sample), "doc_id").groupBy(
        "doc_id", "junk", "toxic"
    )
    return fit_fault_models(
        examples.agg(F.min_by("text", "key").alias("text")), ["junk", "toxic"], max_rows
    )


def classify_quality(
    docs: DataFrame, models: dict[str, TextDefectModel], host: Column, path: Column
) -> DataFrame:
    """Add the probabilities ``text_quality``, ``site_prior``, ``quality`` and ``toxicity``, plus a ``keep`` flag.

    ``quality`` combines the first two. A document is kept if it has at least one word, ``quality >= 0.5`` and
    ``toxicity < 0.5``, so null, empty and blank texts are rejected. A null host or path is an ordinary grouping key.
    Duplicate rows are all counted and get the same result. Empty input returns no rows; output columns overwrite
    same-named columns. Texts are scored twice, not persisted, and shuffled only if the sites cannot be broadcast.
    """
    scored = docs.select(
        row_struct(),
        "doc_id",
        F.xxhash64(host.cast("string")).alias("host"),
        F.xxhash64(F.xxhash64(host.cast("string")), path.cast("string")).alias("site"),
        text_or_empty().rlike(WORD_PATTERN).alias("has_words"),
        (fault_log_odds(text_or_empty(), models) if models else F.lit(None)).alias(
            "odds"
        ),
    )
    logits = {defect: F.col("odds")[defect] for defect in models}
    junk_logit, toxic_logit = (
        logits.get(defect, F.lit(_LOG_ODDS_WITHOUT_MODEL))
        for defect in ("junk", "toxic")
    )
    scored = scored.withColumn("good", _sigmoid(-junk_logit))
    site_counts = _aggregate_site_counts(scored)
    hyperparams = _fit_hierarchical_prior(site_counts)

    prior = _site_prior(hyperparams)
    site_offset = _log_odds(prior) - _log_odds(F.lit(hyperparams.mean))
    quality_logit = (
        F.greatest(
            F.least(site_offset, F.lit(_MAX_SITE_LOG_ODDS)), F.lit(-_MAX_SITE_LOG_ODDS)
        )
        - junk_logit
    )
    return flatten_row_struct(
        lookup_join(scored, site_counts, "site"),
        text_quality=F.col("good"),
        site_prior=prior,
        quality=_sigmoid(quality_logit),
        toxicity=_sigmoid(toxic_logit),
        keep=F.col("has_words") & (quality_logit >= 0) & (toxic_logit < 0),
    )


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Return a URL's lower-cased host, without a ``www.`` or ``m.`` prefix, and the first directory of its path."""
    host = F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def _aggregate_site_counts(scored: DataFrame) -> DataFrame:
    """Compute the document count and the expected number of good documents for each site and its host."""
    with workspace(scored.sparkSession) as save_result:
        sites = save(
            scored.groupBy("host", "site").agg(
                F.count("*").alias("site_n"), F.sum("good").alias("site_good")
            )
        )
        hosts = save(
            sites.groupBy("host").agg(
                F.sum("site_n").alias("host_n"), F.sum("site_good").alias("host_good")
            )
        )
        return save_result(lookup_join(sites, hosts, "host").drop("host"))


def _fit_hierarchical_prior(sites: DataFrame) -> _HierarchicalPrior:
    """Fit the prior by the method of moments, using nested ANOVA to estimate the variance beyond sampling noise."""
    n = F.col("site_n").cast("double")
    host_n = F.col("host_n")
    terms = {
        "docs": n,
        "good": F.col("site_good"),
        "sites": F.lit(1),
        "hosts": n / host_n,
        "site_squares": F.col("site_good") ** 2 / n,
        "host_squares": n * (F.col("host_good") / host_n) ** 2,
        "site_pairs": n * n,
        "host_pairs": n * host_n,
        "site_shares": n * n / host_n,
    }
    total = sites.agg(
        *(F.sum(term).alias(name) for name, term in terms.items())
    ).first()
    if not total.docs:
        return _HierarchicalPrior(0.5, *PRIOR_STRENGTHS)
    mean = (total.good + 1) / (total.docs + 2)
    bernoulli_var = mean * (1 - mean)

    between_sites = (
        total.site_squares
        - total.host_squares
        - (total.sites - total.hosts) * bernoulli_var
    )
    site_var = max(between_sites, 0) / max(total.docs - total.site_shares, 1)
    between_hosts = (
        total.host_squares
        - total.good**2 / total.docs
        - (total.hosts - 1) * bernoulli_var
    )
    between_hosts -= (total.site_shares - total.site_pairs / total.docs) * site_var
    host_var = max(between_hosts, 0) / max(
        total.docs - total.host_pairs / total.docs, 1
    )
    return _HierarchicalPrior(
        mean,
        _beta_concentration(bernoulli_var, host_var),
        _beta_concentration(bernoulli_var, site_var),
    )


def _beta_concentration(bernoulli_var: float, variance: float) -> float:
    """Return the concentration of a beta distribution with the given variance, clamped to ``PRIOR_STRENGTHS``."""
    min_strength, max_strength = PRIOR_STRENGTHS
    return (
        min(max(bernoulli_var / variance - 1, min_strength), max_strength)
        if variance
        else max_strength
    )


def _site_prior(hyperparams: _HierarchicalPrior) -> Column:
    """Return the site's expected rate of good documents, excluding the current one to avoid double counting.

    Counts from the host's other sites are discounted, as they are informative only to the extent that sites are
    alike. The strength of the site's prior is also reduced to reflect the remaining uncertainty about the host.
    """
    sibling_n = F.col("host_n") - F.col("site_n")
    discount = hyperparams.site_strength / (hyperparams.site_strength + sibling_n)
    sibling_good = (F.col("host_good") - F.col("site_good")) * discount
    host_mean = _posterior_mean(
        sibling_good,
        sibling_n * discount,
        F.lit(hyperparams.mean),
        F.lit(hyperparams.host_strength),
    )
    strength = 1 / (
        1 / hyperparams.site_strength
        + 1 / (sibling_n * discount + hyperparams.host_strength)
    )
    return _posterior_mean(
        F.col("site_good") - F.col("good"), F.col("site_n") - 1, host_mean, strength
    )


def _posterior_mean(good: Column, n: Column, prior: Column, strength: Column) -> Column:
    return (F.greatest(good, F.lit(0.0)) + strength * prior) / (n + strength)


def _log_odds(probability: Column) -> Column:
    return F.log(F.greatest(probability, F.lit(1e-12))) - F.log(
        F.greatest(1 - probability, F.lit(1e-12))
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
