"""Bayesian language identification from document text and metadata.

    P(language | all)  ~  P(text | language) * P(declared | language) * P(language | host)

The text model is naive Bayes over byte trigrams. The language declared in the markup is treated as
a noisy label. The host prior is estimated from the corpus: text-only probabilities are summed by
host, domain and top-level domain (TLD), and each level is smoothed towards its parent. A
country-code TLD biases the top-level prior. The text likelihood dominates for long documents,
while short ones rely more on the metadata.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloud_estate.functions.evaluation import optimization_barrier
from cloud_estate.llm.arrays import Ragged
from cloud_estate.llm.batches import batch_to_columns, map_batches, map_partitions
from cloud_estate.llm.ordering import is_sampled
from cloud_estate.llm.tables import exclude_doc_ids
from cloud_estate.llm.words import fold_case, is_letter, padded
from cloud_estate.operators.keyed import lookup
from cloud_estate.sources.scratch import materialize

UNDETERMINED = "und"
TRAINING_ROWS_PER_LANGUAGE = 2_000
MAX_LANGUAGES = 200

# Country-code TLDs, grouped by the primary language of their sites.
_TLDS_BY_LANGUAGE = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}
_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*)"
_DOMAIN_PATTERN = r"(?:^|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]+))$"
_HTML_LANG_PATTERN = r"""(?i)<html\b[^<>]*?\s(?:xml:)?lang\s*=\s*["']?([a-z]{2,3})\b"""

_BUCKET_BITS = 16
_BUCKETS = 1 << _BUCKET_BITS
_SMOOTHING_WEIGHT = 0.01
_BATCH_BYTES = 1 << 18


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihood ratios against random bytes, per language and trigram hash bucket."""

    languages: tuple[str, ...]
    log_ratios: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return log-likelihood ratios per text: 0 for random bytes, then one per language."""
        trigrams = _hash_trigrams(texts)
        scores = np.zeros((len(texts), 1 + len(self.languages)))
        for index, ratios in enumerate(self.log_ratios, start=1):
            scores[:, index] = np.add.reduceat(
                ratios[trigrams.values], trigrams.offsets[:-1]
            )
        # Each byte appears in three trigrams but should only count once.
        return scores / 3


@dataclass(frozen=True)
class FusionWeights:
    """Weights for combining the language signals.

    `declared_odds` and `suffix_odds` are the odds of the indicated language against any other.
    `parent_rows` is the smoothing pseudocount: the number of rows a host, domain or TLD needs to
    outweigh its parent's prior.
    """

    declared_odds: float = 20.0
    suffix_odds: float = 8.0
    parent_rows: float = 10.0
    min_confidence: float = 0.65


def fit_language_model(
    labelled_df: DataFrame, rows_per_language: int = TRAINING_ROWS_PER_LANGUAGE
) -> LanguageModel:
    """Fit a model on a deterministic sample of about `rows_per_language` rows per language.

    Expects columns (doc_id, text, lang). Rows with no text or language contribute no counts. If no
    rows are labelled, the model has no languages.
    """
    valid_df = labelled_df.select("doc_id", "text", "lang").where(
        ~F.col("lang").isin("", UNDETERMINED)
    )
    row_counts = dict(valid_df.groupBy("lang").count().take(MAX_LANGUAGES + 1))
    if len(row_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages are labelled")
    languages = tuple(sorted(row_counts))

    def count_trigrams(batches):
        counts = np.zeros(len(languages) * _BUCKETS, np.int64)
        for batch in batches:
            trigrams = _hash_trigrams(batch["text"])
            lang_ids = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            np.add.at(
                counts,
                np.repeat(lang_ids, trigrams.lengths) * _BUCKETS + trigrams.values,
                1,
            )
        yield {"cell": np.flatnonzero(counts), "count": counts[counts > 0]}

    fractions = _literal_map(
        {lang: rows_per_language / count for lang, count in row_counts.items()}
    )
    sample_df = valid_df.where(
        is_sampled("doc_id", fractions.cast("map<string, double>")[F.col("lang")])
    )
    partial_counts_df = map_partitions(
        sample_df, count_trigrams, "cell long, count long", _BATCH_BYTES
    )
    totals = (
        partial_counts_df.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )

    counts = np.zeros((len(languages), _BUCKETS))
    counts.flat[totals["cell"].to_numpy()] = totals["count"].to_numpy()
    counts[:, 0] = 0
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    log_ratios = np.log(
        (1 - _SMOOTHING_WEIGHT) * frequencies * _BUCKETS + _SMOOTHING_WEIGHT
    )
    log_ratios[:, 0] = 0
    return LanguageModel(languages, log_ratios.astype(np.float32))


def declared_language(html: Column | str) -> Column:
    """Extract the lowercase primary language code from the `html` element, or null if absent."""
    return F.nullif(F.lower(F.regexp_extract(html, _HTML_LANG_PATTERN, 1)), F.lit(""))


def identify_languages(
    df: DataFrame,
    model: LanguageModel,
    keys: tuple[str, ...] = ("doc_id",),
    address: str | None = None,
    declared: str | None = None,
    fusion: FusionWeights = FusionWeights(),
) -> DataFrame:
    """Predict the language of each row.

    Returns the `keys` columns, language, confidence, text_language (from `text` only) and accepted.

    `address` names a column of URLs or hostnames, and `declared` a column of language codes.
    Missing, null or unknown values are ignored. Text that is null, has no letters or matches no
    known language is labelled `und` and rejected. Rows below the minimum confidence are also
    rejected. Ties are broken alphabetically by language.
    """
    classes = (UNDETERMINED, *model.languages)
    broadcast_model = df.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch):
        scores = broadcast_model.value.score(batch["text"])
        score_lists = Ragged(
            scores.ravel(), np.arange(batch.num_rows + 1) * len(classes)
        ).to_lists()
        return batch_to_columns(batch) | {"scores": score_lists}

    def lower_or_null(column):
        return F.lower(F.col(column) if column else F.lit(None).cast("string"))

    features_df = df.select(
        F.struct(*keys).alias("keys"),
        F.nullif(
            F.regexp_extract(lower_or_null(address), _HOST_PATTERN, 1), F.lit("")
        ).alias("host"),
        F.regexp_extract(lower_or_null(declared), "[a-z]+", 0).alias("declared"),
        "text",
    )
    schema = (
        features_df.drop("text")
        .withColumn("scores", F.lit(None).cast("array<double>"))
        .schema
    )
    scored_df = map_batches(features_df, score_batch, schema, _BATCH_BYTES)
    scored_df = scored_df.withColumn("readable", F.array_max("scores") > 0)
    scored_df = materialize(
        _with_softmax(scored_df, "scores", "votes"), "language-scores"
    )

    priors_df = _compute_host_priors(scored_df, classes, fusion)
    declared_odds = _language_odds(classes, F.col("declared"), fusion.declared_odds)
    uniform_prior = F.array_repeat(F.lit(1.0), len(classes))
    prior = F.coalesce(
        _smooth_votes("host_votes", "votes", F.col("prior"), fusion), uniform_prior
    )
    metadata_scores = F.zip_with(
        prior, declared_odds, lambda weight, odds: F.log(weight * odds)
    )
    fused_df = lookup(scored_df, priors_df, ["host"]).withColumn(
        "fused", F.zip_with("scores", metadata_scores, _add)
    )

    def argmax_language(column):
        position = F.array_position(column, F.array_max(column)).cast("int")
        return F.element_at(
            F.lit(list(classes)), F.when(F.col("readable"), position).otherwise(1)
        )

    confidence = F.when(F.col("readable"), F.array_max("posterior")).otherwise(0.0)
    is_accepted = (argmax_language("posterior") != UNDETERMINED) & (
        confidence >= fusion.min_confidence
    )
    # The barrier prevents the fused scores from being recomputed in a downstream filter.
    barrier_df = fused_df.withColumn("fused", optimization_barrier(F.col("fused")))
    return _with_softmax(barrier_df, "fused", "posterior").select(
        "keys.*",
        argmax_language("posterior").alias("language"),
        confidence.alias("confidence"),
        argmax_language("scores").alias("text_language"),
        is_accepted.alias("accepted"),
    )


def drop_unidentified(
    docs_df: DataFrame, model: LanguageModel, address: str | None = None
) -> DataFrame:
    """Drop rows whose doc_id is null or has any rejected text, preserving all columns."""
    return exclude_doc_ids(
        docs_df,
        identify_languages(docs_df, model, address=address).where("NOT accepted"),
    )


def _compute_host_priors(
    scored_df: DataFrame, classes: tuple[str, ...], fusion: FusionWeights
) -> DataFrame:
    """Return each host's vote totals and the prior from its domain, TLD and the corpus.

    The TLD and domain levels exclude their child's votes to avoid double counting.
    """

    def sum_votes(votes_col, alias):
        return F.array(
            *(F.sum(F.col(votes_col)[i]) for i in range(len(classes)))
        ).alias(alias)

    hosts_df = (
        scored_df.where("host IS NOT NULL")
        .groupBy("host")
        .agg(sum_votes("votes", "host_votes"))
    )
    domain = F.coalesce(
        F.nullif(F.regexp_extract("host", _DOMAIN_PATTERN, 1), F.lit("")), "host"
    )
    levels = {"domain": domain, "suffix": F.regexp_extract("host", r"\.([^.]+)$", 1)}
    hosts_df = materialize(hosts_df.withColumns(levels), "hosts")

    corpus_votes = hosts_df.agg(sum_votes("host_votes", "votes")).first().votes
    corpus_prior = F.lit([(votes or 0.0) + 1 for votes in corpus_votes])
    language_by_tld = _literal_map(
        {tld: lang for lang, tlds in _TLDS_BY_LANGUAGE.items() for tld in tlds.split()}
    )
    tld_prior = F.zip_with(
        corpus_prior,
        _language_odds(classes, language_by_tld[F.col("suffix")], fusion.suffix_odds),
        _multiply,
    )

    priors_df = hosts_df.withColumn("prior", _normalise(tld_prior))
    for level in levels:
        totals_df = hosts_df.groupBy(level).agg(
            sum_votes("host_votes", f"{level}_votes")
        )
        priors_df = lookup(priors_df, totals_df, [level])
    for level, child_level in (("suffix", "domain"), ("domain", "host")):
        smoothed = _smooth_votes(
            f"{level}_votes", f"{child_level}_votes", F.col("prior"), fusion
        )
        priors_df = priors_df.withColumn("prior", _normalise(smoothed))
    return priors_df.select("host", "host_votes", "prior")


def _smooth_votes(
    votes_col: str, excluded_col: str, parent_prior: Column, fusion: FusionWeights
) -> Column:
    other_votes = F.zip_with(
        votes_col,
        excluded_col,
        lambda total, excluded: F.greatest(total - excluded, F.lit(0.0)),
    )
    return F.zip_with(
        other_votes, parent_prior, lambda votes, prob: votes + fusion.parent_rows * prob
    )


def _language_odds(classes: tuple[str, ...], language: Column, odds: float) -> Column:
    return F.transform(
        F.lit(list(classes)),
        lambda label: F.when(label == language, odds).otherwise(1.0),
    )


def _with_softmax(df: DataFrame, scores_col: str, output_col: str) -> DataFrame:
    weights = F.transform(
        scores_col, lambda score: F.exp(score - F.array_max(scores_col))
    )
    return df.withColumn(output_col, weights).withColumn(
        output_col, _normalise(F.col(output_col))
    )


def _normalise(weights: Column) -> Column:
    return F.aggregate(
        weights,
        F.lit(0.0),
        _add,
        lambda total: F.transform(weights, lambda w: w / total),
    )


def _add(left: Column, right: Column) -> Column:
    return left + right


def _multiply(left: Column, right: Column) -> Column:
    return left * right


def _literal_map(entries: dict) -> Column:
    return F.create_map(*(F.lit(part) for entry in entries.items() for part in entry))


def _hash_trigrams(texts: pa.Array) -> Ragged:
    """Hash the trigram centred on each letter byte to a bucket. Other bytes map to bucket 0."""
    text_bytes = Ragged.from_binary(padded(fold_case(texts), " "))
    letter_mask = is_letter(text_bytes.values)
    masked_bytes = (text_bytes.values * letter_mask).astype(np.uint32)
    buckets = np.zeros(len(masked_bytes), np.intp)
    packed = masked_bytes[:-2] << 16 | masked_bytes[1:-1] << 8 | masked_bytes[2:]
    buckets[1:-1] = (packed * np.uint32(0x9E3779B1) >> 32 - _BUCKET_BITS) * letter_mask[
        1:-1
    ]
    return Ragged(buckets, text_bytes.offsets)
