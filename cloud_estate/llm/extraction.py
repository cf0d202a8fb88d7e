"""Extract the main text of web pages as the maximum-scoring subsequence of words and tags.

Words have positive scores and tags negative scores, and one linear scan finds the contiguous region
with the highest sum (Pasternack and Roth, "Extracting article text from the web with maximum
subsequence segmentation", 2009). Scores are learned from labelled pages, based on how often tokens
with the same feature occur inside the labelled region.
"""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloud_estate.llm.batches import batch_to_columns, map_batches
from cloud_estate.llm.markup import BLOCKS, TEXT_BLOCKS, Token, blocks, tokenize
from cloud_estate.llm.ordering import is_sampled

TRAINING_PAGES = 2_000

# Penalty for a tag that never occurs in content, relative to the maximum word score of 1.
_TAG_PENALTY = 3.25
_MIN_WORD_SCORE = 1e-6
_MIN_TAG_PENALTY = 1e-3
# Smoothing pseudocount: the weight, in labelled tokens, of the prior for the broader token class.
_PRIOR_TOKENS = 20


class Feature(NamedTuple):
    """The attributes that determine a token's score, with at most a few thousand combinations.

    `place` is `inside` or `outside` relative to the page's own main-content markup, or `unmarked`
    if the page has no such markup.
    """

    is_word: bool
    element: str
    role: str
    place: str


@dataclass(frozen=True)
class TokenWeights:
    """Scoring model holding the (in-content, total) counts of labelled tokens for each feature."""

    counts: Mapping[Feature, tuple[int, int]] = field(default_factory=dict)

    def score(self, feature: Feature) -> float:
        """Return the contribution of one word or tag to a region's score."""
        margin = 2 * self._content_share(feature) - 1
        if feature.is_word:
            return max(margin, _MIN_WORD_SCORE)
        return min(margin * _TAG_PENALTY, -_MIN_TAG_PENALTY)

    def _content_share(self, feature: Feature) -> float:
        if feature.place == "unmarked":
            places = "inside", "outside", "unmarked"
            is_text_element = feature.element.lstrip("/") in TEXT_BLOCKS | {"inline"}
            likely_content = feature.role == "prose" and (
                feature.is_word or is_text_element
            )
        else:
            places, likely_content = [feature.place], feature.place == "inside"
        place_counts = [
            self.counts.get(feature._replace(place=place), (0, 0)) for place in places
        ]
        in_content, total = map(sum, zip(*place_counts))
        return (in_content + _PRIOR_TOKENS * (0.9 if likely_content else 0.1)) / (
            total + _PRIOR_TOKENS
        )


def label_by_markup(pages: DataFrame, sample_size: int = TRAINING_PAGES) -> DataFrame:
    """Generate labelled pages (html, main_text) for a crawl with no manual labels.

    Takes a deterministic sample of about `sample_size` rows from `pages` (page_id, html). Pages
    that mark their content with `article` or `main` are labelled with the text in those elements.
    """

    def label_batch(batch):
        texts = []
        for tokens in map(tokenize, batch["html"].fill_null("").to_pylist()):
            places = (feature.place for feature in _extract_features(tokens))
            texts.append(
                _text(
                    token for token, place in zip(tokens, places) if place == "inside"
                )
            )
        return {"html": batch["html"], "main_text": texts}

    sample = pages.where(is_sampled("page_id", sample_size / max(pages.count(), 1)))
    labelled = map_batches(
        sample.select("html"), label_batch, "html string, main_text string"
    )
    return labelled.where("main_text != ''")


def fit_weights(labelled: DataFrame) -> TokenWeights:
    """Fit token weights on pages (html, main_text), where main_text has one line per block.

    A page is skipped if either column is null or none of the labelled lines occur in its HTML.
    """

    def count_features(batch):
        token_counts = Counter()
        for html, main_text in zip(
            batch["html"].to_pylist(), batch["main_text"].to_pylist()
        ):
            tokens = tokenize(html)
            if region := _find_labelled_region(tokens, main_text):
                for position, (token, feature) in enumerate(
                    zip(tokens, _extract_features(tokens))
                ):
                    token_counts[*feature, position in region] += _token_size(token)
        names = [*Feature._fields, "in_content"]
        columns = {
            name: [key[i] for key in token_counts] for i, name in enumerate(names)
        }
        return columns | {"tokens": list(token_counts.values())}

    schema = """is_word boolean, element string, role string, place string, in_content boolean,
        tokens long"""
    counts = map_batches(
        labelled.select("html", "main_text").dropna(), count_features, schema
    )
    sums = F.sum(F.expr("if(in_content, tokens, 0)")), F.sum("tokens")
    totals = counts.groupBy(*Feature._fields).agg(*sums).collect()
    return TokenWeights({Feature(*row[:-2]): row[-2:] for row in totals})


def extract_main_text(pages: DataFrame, weights: TokenWeights) -> DataFrame:
    """Replace the `html` column with the extracted main `text`, preserving the other columns.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. Boilerplate within the region, such as an ad between two paragraphs, is removed.
    The result is empty if the HTML is null or has no main text. An existing `text` column is
    overwritten.
    """

    def extract_batch(batch):
        scores = _ScoreCache(weights)
        texts = [
            _extract_page_text(html or "", scores) for html in batch["html"].to_pylist()
        ]
        return batch_to_columns(batch) | {"text": texts}

    source = pages.drop("text")
    return map_batches(
        source,
        extract_batch,
        source.withColumn("text", F.col("html")).drop("html").schema,
    )


def find_max_subarray(scores: Iterable[float]) -> range:
    """Return the index range of the first maximum-sum subarray; empty if no sum is positive."""
    best = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for position, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = position, 0.0
        running_sum += score
        if running_sum > best_sum:
            best = range(start, position + 1)
            best_sum = running_sum
    return best


class _ScoreCache(dict):
    def __init__(self, weights: TokenWeights):
        self._weights = weights

    def __missing__(self, feature: Feature) -> float:
        return self.setdefault(feature, self._weights.score(feature))


def _extract_page_text(html: str, scores: _ScoreCache) -> str:
    tokens = tokenize(html)
    region = find_max_subarray(
        scores[feature] * _token_size(token)
        for token, feature in zip(tokens, _extract_features(tokens))
    )
    # Keep every block that overlaps the region in full, so sentences are not truncated at links.
    block_texts = (
        text
        for start, end, text in blocks(tokens)
        if start < region.stop and end > region.start
    )
    return "\n".join(block_texts)


def _extract_features(tokens: Sequence[Token]) -> list[Feature]:
    text_contexts = (
        context for _, text, context in tokens if text and not text.isspace()
    )
    max_depth = max(
        (context.marked for context in text_contexts if context.role == "prose"),
        default=0,
    )

    def build_feature(tag, _, context):
        place = (
            "unmarked"
            if not max_depth
            else "inside" if context.marked == max_depth else "outside"
        )
        element = (
            context.block if not tag else tag if tag.lstrip("/") in BLOCKS else "inline"
        )
        return Feature(not tag, element, context.role, place)

    return [build_feature(*token) for token in tokens]


def _token_size(token: Token) -> int:
    return 1 if token.tag else len(token.text.split())


def _text(tokens: Iterable[Token]) -> str:
    return "\n".join(text for _, _, text in blocks(tokens))


def _find_labelled_region(tokens: Sequence[Token], main_text: str) -> range:
    """Return the token range of the contiguous blocks that best match `main_text`."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")}
    page_blocks = list(blocks(tokens))
    span = find_max_subarray(
        len(text) if text in lines else -1 for _, _, text in page_blocks
    )
    return range(page_blocks[span[0]][0], page_blocks[span[-1]][1]) if span else span
