"""Extract the main text of web pages with maximum subsequence segmentation (Pasternack and Roth, 2009).

Each word gets a positive score: the probability that a word of its kind is content. Each tag gets a negative score:
the log probability that a tag of its kind lies within the content. Both are estimated from labelled pages. A single
linear scan then finds the contiguous token span with the highest total score.
"""

import math
from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    length,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_extract,
)

from depotbooks.llm.batches import (
    BATCH_BYTES,
    Columns,
    map_chunks,
    with_computed_columns,
)
from depotbooks.llm.markup import (
    FURNITURE,
    INLINE_TAGS,
    LAYOUT_TAGS,
    LINKED_WORDS,
    OTHER_TAG,
    PROSE_TAGS,
    WORDS,
    Token,
    tokenize,
)

# Token zones: inside or outside the article identified by the markup, or on a page with no article markup.
WITHIN = "within"
OUTSIDE = "outside"
UNMARKED = "unmarked"

Weights = Mapping[tuple[str, str], float]

# Prior content probabilities by token kind and zone, and the pseudo-count used for smoothing.
_PRIORS = {
    **dict.fromkeys(INLINE_TAGS, 0.95),
    **dict.fromkeys(PROSE_TAGS, 0.8),
    **dict.fromkeys(LAYOUT_TAGS, 0.1),
    "a": 0.6,
    OTHER_TAG: 0.3,
    FURNITURE: 0.1,
    WORDS: 0.9,
    LINKED_WORDS: 0.2,
}
_ZONE_PRIORS = {WITHIN: 0.99, OUTSIDE: 0.001}
_PRIOR_TOKENS = 10

_INLINE_TOKEN_KINDS = INLINE_TAGS | {WORDS, LINKED_WORDS}


def label_by_markup(pages: DataFrame) -> DataFrame:
    """Select pages with exactly one ``article`` element and label its inner HTML as the content region."""
    single_article_pages = pages.select("html").filter(
        regexp_count("html", lit(r"(?i)</?article[\s>]")) == 2
    )
    return single_article_pages.select(
        "html",
        length(regexp_extract("html", r"(?is)\A.*?<article(?:\s[^>]*)?>", 0)).alias(
            "content_start"
        ),
        length(regexp_extract("html", r"(?is)\A.*(?=</article[\s>])", 0)).alias(
            "content_end"
        ),
    )


def fit_weights(labelled_pages: DataFrame) -> Weights:
    """Fit a score for each (zone, token kind) pair using all labelled pages.

    The content region is the zero-based character range [``content_start``, ``content_end``) of ``html``. Rows with
    nulls or an empty region are ignored. Every page also contributes to the ``UNMARKED`` zone, which provides the
    weights for pages without article markup. One row per zone and kind is collected to the driver.
    """
    regions = labelled_pages.select(
        make_valid_utf8("html"), "content_start", "content_end"
    )
    counts = map_chunks(
        regions,
        "zone string, kind string, seen bigint, content bigint",
        _count_tokens,
        BATCH_BYTES,
    )
    totals = (
        counts.groupBy("zone", "kind").agg(F.sum("seen"), F.sum("content")).collect()
    )
    counts_by_feature = {
        (zone, kind): (n_total, n_content) for zone, kind, n_total, n_content in totals
    }

    weights = {}
    for zone in (WITHIN, OUTSIDE, UNMARKED):
        for kind, prior in _PRIORS.items():
            n_total, n_content = counts_by_feature.get((zone, kind), (0, 0))
            probability = (
                n_content + _PRIOR_TOKENS * _ZONE_PRIORS.get(zone, prior)
            ) / (n_total + _PRIOR_TOKENS)
            weights[zone, kind] = (
                probability if kind in (WORDS, LINKED_WORDS) else math.log(probability)
            )
    return weights


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add or replace ``text`` with the whitespace-normalised text of the highest-scoring region of ``html``.

    Boilerplate inside the region is removed, and ties go to the earliest region. Null, empty and boilerplate-only
    pages yield ``''``. Each row is processed independently and without truncation. Other columns are unchanged.
    """
    return with_computed_columns(
        pages,
        "text string",
        partial(_extract_main_texts, weights),
        make_valid_utf8("html"),
    )


def find_best_region(scores: Iterable[float]) -> slice:
    """Return the first maximum-sum slice (Kadane's algorithm), or an empty slice if no score is positive."""
    best_region = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = slice(start, index + 1)
            best_sum = running_sum
    return best_region


def _assign_zones(tokens: Sequence[Token]) -> list[str]:
    max_confidence = max(
        (
            token.claim
            for token in tokens
            if token.count and token.kind in (WORDS, LINKED_WORDS)
        ),
        default=0,
    )
    return [
        (
            UNMARKED
            if not max_confidence
            else WITHIN if token.claim >= max_confidence else OUTSIDE
        )
        for token in tokens
    ]


def _count_tokens(pages: pa.Array, starts: pa.Array, ends: pa.Array) -> Columns:
    totals, content_counts = Counter(), Counter()
    for page, start, end in zip(
        pages.to_pylist(), starts.to_pylist(), ends.to_pylist()
    ):
        tokens = (
            tokenize(page) if None not in (page, start, end) and start < end else []
        )
        for token, zone in zip(tokens, _assign_zones(tokens)):
            for feature in {(zone, token.kind), (UNMARKED, token.kind)}:
                totals[feature] += token.count
                content_counts[feature] += token.count * (start <= token.position < end)
    return (
        [zone for zone, _ in totals],
        [kind for _, kind in totals],
        list(totals.values()),
        [content_counts[key] for key in totals],
    )


def _extract_main_texts(weights: Weights, pages: pa.Array) -> Columns:
    texts = []
    for page in pages.to_pylist():
        tokens = tokenize(page or "")
        region = find_best_region(
            weights[zone, token.kind] * token.count
            for token, zone in zip(tokens, _assign_zones(tokens))
        )
        texts.append(
            " ".join(
                "".join(
                    token.text for token in _expand_to_block_boundaries(tokens, region)
                ).split()
            )
        )
    return [texts]


def _expand_to_block_boundaries(
    tokens: Sequence[Token], region: slice
) -> Sequence[Token]:
    """Return the region's tokens, extended to paragraph boundaries to include, for example, a trailing link."""
    start, end = region.start, region.stop
    while 0 < start < end and tokens[start - 1].kind in _INLINE_TOKEN_KINDS:
        start -= 1
    while start < end < len(tokens) and tokens[end].kind in _INLINE_TOKEN_KINDS:
        end += 1
    return tokens[start:end]
