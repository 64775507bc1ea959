"""Language identification by Bayesian fusion of text and metadata.

    P(language | all) is proportional to
        P(text | language) * P(declared language | language) * P(language | host)

Each text's normalised likelihoods act as soft votes, which are summed per group to estimate the
other two factors. Priors are smoothed hierarchically: host towards domain, domain towards TLD
(such as "de"), and TLD towards the corpus. Priors exclude the row's own vote (leave-one-out).
The text likelihood therefore dominates for long texts, while short texts rely more on the prior.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardcast.llm.bloom import bloom_join_lookup
from wardcast.llm.frames import (
    column,
    document_key,
    join_lookup,
    unused_column_name,
    materialise_stage,
    text_or_empty,
)
from wardcast.llm.language_model import UNDETERMINED, LanguageModel, language_code

_HOST_PATTERN = (
    r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])"
)
_DECLARED_LANGUAGE_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?([a-z][\w-]*)""",
    r"""(?i)<meta\b(?=[^<>]*content-language)[^<>]*?\scontent\s*=\s*["']?([a-z][\w-]*)""",
)
_BOILERPLATE_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style|nav|footer)\b.*?(?:</\1\s*>|\z)|[a-z/!?][^<>]*>)"
    r"|&#?\w+;"
)


@dataclass(frozen=True)
class LanguageConfig:
    """A row is accepted if its predicted language is in ``languages`` (default: all of the
    model's languages) with a posterior probability of at least ``min_confidence``.

    ``smoothing`` is the pseudo-count given to the parent level's prior. ``trust`` is the assumed
    accuracy of declared languages before it is updated from the corpus.
    """

    languages: Sequence[str] | None = None
    min_confidence: float = 0.5
    smoothing: float = 10.0
    trust: float = 0.9

    def __post_init__(self):
        if self.smoothing <= 0 or not 0 <= self.trust < 1:
            raise ValueError(
                "smoothing must be positive, and trust at least 0 and below 1"
            )


@dataclass(frozen=True)
class EvidenceColumns:
    """Input columns for classification. ``address`` holds a URL, a host or a source name."""

    id: str = "doc_id"
    text: str = "text"
    address: str | None = "source"
    declared: str | None = None

    def key(self) -> Column:
        return document_key(
            self.id, *filter(None, (self.text, self.address, self.declared))
        )


PAGE_EVIDENCE = EvidenceColumns("page_id", "text", "url", "declared")


def extract_page_evidence(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text`` (HTML stripped of tags and boilerplate) and the ``declared`` language."""
    html = column(html_col)
    declared = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _DECLARED_LANGUAGE_PATTERNS
    ]
    return pages.withColumns(
        {
            "text": F.regexp_replace(html, _BOILERPLATE_PATTERN, " "),
            "declared": F.coalesce(*declared),
        }
    )


def _total(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _normalise(array_col: str) -> Column:
    def divide_by_total(total: Column) -> Column:
        return F.transform(array_col, lambda x: x / total)

    return F.aggregate(array_col, F.lit(0.0), lambda acc, x: acc + x, divide_by_total)


def _sum_votes(df: DataFrame, n_classes: int, *keys: Column | str) -> DataFrame:
    sum_exprs = ", ".join(f"sum(votes[{index}])" for index in range(n_classes))
    return df.groupBy(*keys).agg(F.expr(f"array({sum_exprs})").alias("votes"))


def _compute_votes(
    df: DataFrame, model: LanguageModel, evidence: EvidenceColumns
) -> DataFrame:
    """Return ``doc, host, declared, votes``: each row's metadata and normalised likelihoods."""
    address = text_or_empty(evidence.address) if evidence.address else F.lit("")
    tag = (
        language_code(evidence.declared)
        if evidence.declared
        else F.lit(None).cast("string")
    )
    scores = model.log_likelihoods(df.sparkSession, text_or_empty(evidence.text))
    scored = df.select(
        evidence.key().alias("doc"),
        F.regexp_extract(F.lower(address), _HOST_PATTERN, 1).alias("host"),
        tag.alias("declared"),
        F.transform(scores, lambda score: F.exp(score)).alias("votes"),
    )
    tag = F.col("declared")
    declared = F.when(tag.isNull() | tag.isin(model.classes), tag).otherwise(
        UNDETERMINED
    )
    return materialise_stage(
        scored.withColumns({"declared": declared, "votes": _normalise("votes")})
    )


def _aggregate_host_votes(vote_totals: DataFrame, n_classes: int) -> DataFrame:
    """Return each host's vote totals at the TLD, domain and host levels."""
    hosts = _sum_votes(vote_totals, n_classes, "host")
    for level, pattern in (
        ("suffix", r"\.[^.]+$"),
        ("domain", r"(?<![^.])[^.]+\.[^.]+$"),
    ):
        parent = F.regexp_extract("host", pattern, 0)
        parent_totals = _sum_votes(vote_totals, n_classes, parent.alias("parent"))
        hosts = join_lookup(hosts, parent, parent_totals, level)
    return hosts.select("host", F.array("suffix", "domain", "votes").alias("levels"))


def _declaration_likelihoods(
    votes: dict, classes: list[str], rules: LanguageConfig
) -> Column:
    """Estimate P(declared language | class) for each class from the votes per declared language."""
    n_classes = len(classes)
    prior = rules.trust * np.eye(n_classes) + (1 - rules.trust) / n_classes
    counts = rules.smoothing * prior + [
        votes.get(label, [0] * n_classes) for label in classes
    ]
    confusion_matrix = F.from_json(
        F.lit(str((counts / counts.sum(0)).tolist())), "array<array<double>>"
    )
    declared_idx = F.array_position(F.lit(classes), F.col("declared")).cast("int") - 1
    return F.coalesce(
        confusion_matrix[declared_idx], F.array_repeat(F.lit(1.0), n_classes)
    )


def _predict_languages(
    df: DataFrame,
    model: LanguageModel,
    rules: LanguageConfig,
    evidence: EvidenceColumns,
) -> DataFrame:
    classes = model.classes
    n_classes = len(model.classes)
    votes = _compute_votes(df, model, evidence)
    vote_totals = materialise_stage(_sum_votes(votes, n_classes, "host", "declared"))
    votes_by_declared = dict(_sum_votes(vote_totals, n_classes, "declared").collect())
    corpus_votes = sum(map(np.array, votes_by_declared.values()), np.zeros(n_classes))

    scored = join_lookup(
        votes,
        F.col("host"),
        materialise_stage(_aggregate_host_votes(vote_totals, n_classes)),
        "levels",
    )
    scored = scored.withColumn("prior", F.array_repeat(F.lit(1 / n_classes), n_classes))
    for level_votes in (
        F.lit(corpus_votes.tolist()),
        *(F.col("levels")[depth] for depth in range(3)),
    ):
        other_votes = F.zip_with(
            level_votes,
            "votes",
            lambda total, vote: F.greatest(total - vote, F.lit(0.0)),
        )
        counts = F.zip_with(
            other_votes, "prior", lambda count, prior: count + rules.smoothing * prior
        )
        scored = scored.withColumn("prior", counts).withColumn(
            "prior", _normalise("prior")
        )

    declared_likelihoods = _declaration_likelihoods(votes_by_declared, classes, rules)
    likelihoods = F.zip_with(
        "votes", declared_likelihoods, lambda p_text, p_declared: p_text * p_declared
    )
    scored = scored.withColumn(
        "joint", F.zip_with(likelihoods, "prior", lambda a, b: a * b)
    )

    def get_top_class(scores_col: str) -> Column:
        return F.lit(classes)[
            F.array_position(scores_col, F.array_max(scores_col)).cast("int") - 1
        ]

    allowed_languages = model.languages if rules.languages is None else rules.languages
    is_accepted = F.col("language").isin(list(allowed_languages)) & (
        F.col("confidence") >= rules.min_confidence
    )
    return scored.select(
        "doc",
        get_top_class("joint").alias("language"),
        F.round(F.array_max("joint") / _total("joint"), 6).alias("confidence"),
        get_top_class("votes").alias("text_language"),
    ).withColumn("accepted", is_accepted)


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    rules: LanguageConfig = LanguageConfig(),
    evidence: EvidenceColumns = EvidenceColumns(),
) -> DataFrame:
    """Return the id and ``language, confidence, text_language, accepted`` for each input row.

    ``text_language`` is the prediction from the text alone. Text that is null, has no letters or
    fits none of the model's languages is labelled "und" and rejected. A null declared language is
    ignored, and rows with a null address are grouped as one host. Ties are broken by language code
    order. Duplicate rows each contribute a vote, other columns are ignored, and empty input
    returns an empty result.
    """
    predictions = _predict_languages(df, model, rules, evidence)
    return predictions.select(
        F.col("doc.id").alias(evidence.id), *predictions.columns[1:]
    )


def filter_by_language(
    df: DataFrame,
    model: LanguageModel,
    rules: LanguageConfig = LanguageConfig(),
    evidence: EvidenceColumns = EvidenceColumns(),
) -> DataFrame:
    """Return the accepted rows with columns unchanged. Nearly all of them bypass the shuffle."""
    rejected = _predict_languages(df, model, rules, evidence).where("not accepted")
    rejected_lookup = materialise_stage(rejected.select("doc", "accepted").distinct())
    flag_col = unused_column_name(df, "ok")
    return (
        bloom_join_lookup(df, evidence.key(), rejected_lookup, flag_col)
        .where(F.isnull(flag_col))
        .drop(flag_col)
    )
