"""Per-file licence detection for source repositories, using only built-in Spark functions.

Headers and licence files are converted to sparse TF-IDF vectors (one row per term) and scored
against the templates by joining on the term. A file with no notice inherits from the licence file
in its nearest ancestor directory, found by joining on path prefixes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cloud_estate.functions.evaluation import optimization_barrier
from cloud_estate.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from cloud_estate.operators.keyed import deduplicate, lookup, prevent_broadcast
from cloud_estate.sources.scratch import materialize

MIN_COSINE = 0.7
UNRECOGNISED = "NOASSERTION"

_LICENSE_FILE = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.[0-9]+)*)?"
    r"(\.(txt|md|rst|lesser|lib|mit|bsd))?$"
)
# Word stems used to separate a notice's paragraphs from the surrounding text.
_LEGAL_STEMS = (
    """licens licenc copyright reserved unencumbered cc0 warrant redistribut endorse
    acknowledg hereby""".split()
)
_LINE_WITHOUT_WORDS = r"\n[^\p{L}\p{N}\n]*+\n"
# In files with multiple notices, each is preceded by a copyright line or a horizontal rule.
_NOTICE_BOUNDARY = (
    r"\n(?=[^\p{L}\p{N}\n]*+copyright *+(?:\(c\)|©|[0-9]{4})|[-=]{3,}+\r?\n)"
)
_SPDX_TAG = "spdx-license-identifier:"
# Matches a licence and the following operator in an SPDX expression such as "MIT OR Apache-2.0".
_SPDX_OPERAND = rf"((?:{_SPDX_TAG}|\G(?!\A)) *+\S++(?: with \S++)?) (?:or|and) "


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_cosine: float = MIN_COSINE,
) -> DataFrame:
    """Resolve the effective licence for each row of `files_df` (doc_id, repo, path, text).

    Returns doc_id, repo, path, license, `cosine` (match similarity), `basis` (`license_file`,
    `header`, `inherited` or `none`) and `stated_in` (path of the declaring file). A licence file
    that matches none of the `templates` (licence, text) still applies to its directory, as
    NOASSERTION. If a directory has several, the best match is used, with ties broken by path.
    Within a file, the first recognised notice is used, since third-party notices follow the
    project's own. Files with no repository or path do not inherit, and null or empty text has no
    notice.

    `all_licenses` is a sorted list of every licence the file declares, including dual and
    third-party licences. For a file that inherits, it covers all licence files in the directory
    it inherits from.
    """
    content_hash = F.unhex(F.sha2("text", 256)).alias("content")
    files_df = files_df.select("doc_id", "repo", "path", "text", content_hash)
    is_license_file = F.coalesce(F.col("path").rlike(_LICENSE_FILE), F.lit(False))
    files_df = files_df.withColumn("is_license_file", is_license_file)
    matches_df = _find_best_matches(files_df, templates, min_cosine)

    path_parts = F.filter(F.split("path", "/"), lambda part: ~part.isin("", "."))
    metadata_df = files_df.drop("text").withColumn(
        "directory",
        F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))),
    )
    scanned_df = materialize(
        lookup(metadata_df, matches_df, ["content"]).drop("content"), "notices"
    )

    detected_license = F.coalesce(
        "license", F.when(F.col("is_license_file"), UNRECOGNISED)
    )
    license_info = F.struct(
        detected_license.alias("license"),
        "cosine",
        F.col("path").alias("stated_in"),
        F.when(F.size("granted") > 0, F.col("granted"))
        .otherwise(F.array(detected_license))
        .alias("all_licenses"),
    )
    scanned_df = scanned_df.withColumn(
        "own", F.when(detected_license.isNotNull(), license_info)
    )
    joined_df = lookup(
        scanned_df, _resolve_directory_licenses(scanned_df), ["repo", "directory"]
    )

    # A bare "All rights reserved" header usually accompanies a directory-level licence.
    should_inherit = F.col("above").isNotNull() & (
        F.col("own").isNull()
        | (F.col("own.license") == ALL_RIGHTS_RESERVED) & ~F.col("is_license_file")
    )
    basis = (
        F.when(should_inherit, "inherited")
        .when(F.col("own").isNull(), "none")
        .when(F.col("is_license_file"), "license_file")
        .otherwise("header")
    )
    resolved_df = joined_df.withColumn(
        "decision", F.when(should_inherit, F.col("above")).otherwise(F.col("own"))
    )
    return resolved_df.select(
        "doc_id", "repo", "path", "decision.*", basis.alias("basis")
    )


def _find_best_matches(
    files_df: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return (content, license, cosine, granted) for each distinct text containing a notice.

    `license` is the best match, and `granted` lists every licence the text grants.
    """
    template_structs = [
        F.struct(F.lit(name), F.lit(text.lower())) for name, text in templates
    ]
    templates_df = (
        files_df.sparkSession.range(1)
        .select(F.inline(F.array(*template_structs)))
        .toDF("license", "wording")
    )
    keyed_templates_df = templates_df.withColumn(
        "key", F.xxhash64("license", "wording")
    )
    frequencies_df = materialize(_document_frequencies(files_df), "frequencies")
    total = files_df.count()
    prefilter_terms = _select_prefilter_terms(
        _unit_vectors(deduplicate(keyed_templates_df, ["key"]), frequencies_df, total),
        min_cosine,
    )
    passages_df = materialize(
        _extract_candidate_passages(files_df, prefilter_terms), "passages"
    )
    texts_df = deduplicate(
        passages_df.unionByName(keyed_templates_df, allowMissingColumns=True), ["key"]
    )
    vectors_df = materialize(
        _unit_vectors(texts_df, frequencies_df, total).drop("files"), "vectors"
    )

    # Safe to broadcast: the template vectors are bounded by the caller's in-memory list.
    template_vectors_df = vectors_df.where("license IS NOT NULL")
    template_vectors_df = template_vectors_df.selectExpr(
        "term", "key AS template", "license", "weight AS template_weight"
    )
    shared_terms_df = (
        vectors_df.where("license IS NULL")
        .drop("license")
        .join(F.broadcast(template_vectors_df), "term")
    )
    similarities_df = shared_terms_df.groupBy("key", "template", "license").agg(
        F.round(F.sum(F.col("weight") * F.col("template_weight")), 6).alias("cosine")
    )
    best_matches_df = _select_best_match_by(
        similarities_df.where(F.col("cosine") >= min_cosine), "key"
    )
    matched_df = lookup(passages_df.drop("wording"), best_matches_df, ["key"], "inner")
    grouped_notices = _select_best_match_by(matched_df, "content", "section").groupBy(
        "content"
    )
    granted_licenses = F.sort_array(
        F.collect_set(F.nullif("license", F.lit(ALL_RIGHTS_RESERVED)))
    ).alias("granted")
    return grouped_notices.agg(_best_match_agg("section"), granted_licenses).select(
        "content", "best.*", "granted"
    )


def _select_best_match_by(matches_df: DataFrame, *keys: str) -> DataFrame:
    return matches_df.groupBy(*keys).agg(_best_match_agg()).select(*keys, "best.*")


def _best_match_agg(*priority_cols: str) -> Column:
    sort_key = F.struct(
        F.col("license") == ALL_RIGHTS_RESERVED,
        *priority_cols,
        -F.col("cosine"),
        "license",
    )
    return F.min_by(F.struct("license", "cosine"), sort_key).alias("best")


def _select_prefilter_terms(
    template_vectors_df: DataFrame, min_cosine: float
) -> list[str]:
    """Return prefilter terms: a passage needs at least one to reach `min_cosine` with a template.

    Cosine similarity is bounded by the norm of the template vector restricted to the shared terms.
    Each template therefore contributes its rarest terms until the norm of the remaining terms
    falls below the threshold.
    """
    frequency_window = Window.partitionBy("key").orderBy(
        F.desc("files"), "weight", "term"
    )
    cumulative_norm = F.sqrt(F.sum(F.col("weight") ** 2).over(frequency_window))
    # Allow for similarities being rounded to six decimal places before comparison.
    terms_df = template_vectors_df.withColumn("reach", cumulative_norm).where(
        F.col("reach") >= min_cosine - 1e-6
    )
    return sorted(terms_df.agg(F.collect_set("term")).first()[0])


def _extract_candidate_passages(
    files_df: DataFrame, prefilter_terms: Sequence[str]
) -> DataFrame:
    """Extract candidate licence notices from anywhere in each file.

    The candidates for each `section` are every line and paragraph containing a prefilter term, the
    concatenation of those paragraphs, the concatenation of paragraphs containing a legal term and,
    for licence files, the whole section. Each additional licence in an SPDX expression starts a
    new section.
    """

    def has_prefilter_term(text):
        return F.arrays_overlap(
            _tokenize(text), F.split(F.lit(" ".join(prefilter_terms)), " ")
        )

    def has_legal_term(text):
        return F.exists(F.lit(_LEGAL_STEMS), lambda stem: F.contains(text, stem))

    lowercase_df = files_df.select(
        "content",
        "is_license_file",
        optimization_barrier(F.lower("text")).alias("text"),
    )
    expanded_spdx = F.regexp_replace("text", _SPDX_OPERAND, f"$1\n---\n{_SPDX_TAG} ")
    delimited_text = F.when(F.col("text").contains(_SPDX_TAG), expanded_spdx).otherwise(
        F.col("text")
    )
    sections = F.posexplode(F.split(delimited_text, _NOTICE_BOUNDARY)).alias(
        "section", "text"
    )
    sections_df = lowercase_df.select("content", "is_license_file", sections).where(
        has_prefilter_term("text")
    )
    paragraphs = F.split("text", _LINE_WITHOUT_WORDS)
    sections_df = sections_df.withColumn(
        "paragraphs", F.filter(paragraphs, has_prefilter_term)
    )
    combined_passages = F.array(
        F.array_join("paragraphs", " "),
        F.array_join(F.filter(paragraphs, has_legal_term), " "),
        F.when(F.col("is_license_file"), F.col("text")),
    )
    candidates = F.concat(
        F.filter(F.split("text", "\n"), has_prefilter_term),
        "paragraphs",
        combined_passages,
    )
    passage = F.explode(F.array_distinct(F.array_compact(candidates))).alias("wording")
    return sections_df.select("content", "section", passage).withColumn(
        "key", F.xxhash64("wording")
    )


def _tokenize(text: Column | str) -> Column:
    """Split text into lowercase terms, keeping version numbers such as 2.0 as one term."""
    return F.regexp_extract_all(
        F.lower(text), F.lit(r"[0-9]++(?:\.[0-9]++)?|\p{L}++"), 0
    )


def _document_frequencies(files_df: DataFrame) -> DataFrame:
    """Count the files containing each term."""
    terms_df = files_df.select(
        F.explode(F.array_distinct(_tokenize("text"))).alias("term")
    )
    return terms_df.groupBy("term").agg(F.count("*").alias("files"))


def _unit_vectors(
    texts_df: DataFrame, frequencies_df: DataFrame, total: int
) -> DataFrame:
    """Return L2-normalised TF-IDF vectors as (key, license, term, files, weight) rows.

    `frequencies_df` holds the document frequencies for a corpus of `total` files.
    """
    terms_df = texts_df.select(
        "key", "license", F.explode(_tokenize("wording")).alias("term")
    )
    counts_df = terms_df.groupBy("key", "license", "term").count()

    idf = 1 + F.log((total + 1) / (F.coalesce("files", F.lit(0)) + 1))
    weighted_df = lookup(counts_df, prevent_broadcast(frequencies_df), ["term"])
    weighted_df = weighted_df.withColumn("weight", (1 + F.log("count")) * idf)
    norm = F.sqrt(F.sum(F.col("weight") ** 2).over(Window.partitionBy("key")))
    normalised_weight = (F.col("weight") / norm).alias("weight")
    return weighted_df.select("key", "license", "term", "files", normalised_weight)


def _resolve_directory_licenses(scanned_df: DataFrame) -> DataFrame:
    """Resolve each directory's licence from the nearest licence file in it or an ancestor."""
    sort_key = F.struct(-F.coalesce("cosine", F.lit(0.0)), "path", "license")
    licenses_df = scanned_df.where("is_license_file").withColumn(
        "each", F.explode("own.all_licenses")
    )
    directory_license = F.min_by("own", sort_key).withField(
        "all_licenses", F.sort_array(F.collect_set("each"))
    )
    licenses_df = licenses_df.groupBy("repo", F.col("directory").alias("ancestor")).agg(
        directory_license.alias("above")
    )

    depths = F.explode(F.sequence(F.lit(0), F.size("directory"))).alias("depth")
    ancestors_df = (
        scanned_df.select("repo", "directory").dropna().distinct().select("*", depths)
    )
    ancestors_df = ancestors_df.withColumn(
        "ancestor", F.slice("directory", 1, F.col("depth"))
    )
    matched_df = lookup(
        prevent_broadcast(ancestors_df), licenses_df, ["repo", "ancestor"], "inner"
    )
    return matched_df.groupBy("repo", "directory").agg(
        F.max_by("above", "depth").alias("above")
    )
