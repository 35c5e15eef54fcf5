"""Extract the main text of web pages as a maximum-scoring subsequence (Pasternack and Roth, WWW 2009).

Words have positive scores and tags negative ones. The article is the contiguous token range with the highest sum.

A token's weight depends on its kind and its zone: inside the page's declared article container, in the margin
outside it, or on a page with no container. Content marked up as boilerplate, such as menus and ads, has zero weight
and is never output. In training it provides negative examples for pages that don't mark their boilerplate.

A declared container only receives a bounded bonus. The best region is scored for each container and for the whole
page treated as undeclared, and the highest score including the bonus determines the zones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinlake.llm.batches import map_slices, sanitize_text, with_computed_columns
from clinlake.llm.html_tokens import LINK_WORD, WORD, Token, tokenize
from clinlake.storage import materialize

INSIDE = "inside"
MARGIN = "margin"
UNDECLARED = "undeclared"

# Prior (word, tag) weights for each zone, and the strength of the prior as a pseudocount.
_PRIOR_WEIGHTS = {
    INSIDE: (4.0, -0.001),
    MARGIN: (0.0001, -4.0),
    UNDECLARED: (1.0, -3.0),
}
_PRIOR_COUNT = 10
_MIN_WEIGHT = 0.0001
_PARAGRAPH_WORD = Token(WORD + "p", text="word", words=1)
# Score bonus for an article or main container, in units of paragraph words.
_BONUS_WORDS = {"article": 500, "main": 400}
# Tags that are common in prose and therefore get only a small prior penalty.
_PROSE_TAGS = frozenset(
    "a b blockquote br code em h1 h2 h3 h4 i p pre span strong sub sup".split()
)


@dataclass(frozen=True)
class TokenWeights:
    """Learned weights keyed by zone and token kind. Missing entries fall back to the zone's prior weight."""

    learned: Mapping[tuple[str, str], float] = field(default_factory=dict)

    def score(self, zone: str, token: Token) -> float:
        if token.hidden:
            return 0.0
        return (
            self.learned.get((zone, token.kind)) or _prior_weight(zone, token.kind)
        ) * _occurrence_count(token)


def fit_token_weights(
    pages: DataFrame, label_col: str | None = None, max_weights: int = 4_096
) -> TokenWeights:
    """Fit token weights from the log-likelihood ratio of each kind inside versus outside the labelled articles.

    ``label_col`` names the column with each page's ground-truth article, one block per line. Pages without a label
    use their declared article container instead, and are skipped if they have none. Every labelled page also
    contributes to the ``UNDECLARED`` weights. Only the ``max_weights`` most frequent (zone, kind) pairs are kept.
    """

    def count_tokens(batch: pa.RecordBatch) -> dict:
        counts = Counter()
        for page, label_text in zip(
            batch["html"].to_pylist(), batch["known"].to_pylist()
        ):
            tokens = tokenize(page)
            zones = _assign_zones(tokens, TokenWeights())
            if article := _labelled_region(tokens, zones, label_text):
                for index, (token, zone) in enumerate(zip(tokens, zones)):
                    in_article = index in article and not token.hidden
                    counts[
                        UNDECLARED if token.hidden else zone, token.kind, in_article
                    ] += _occurrence_count(token)
        columns = {
            name: [key[i] for key in counts]
            for i, name in enumerate(("zone", "kind", "in_article"))
        }
        return {**columns, "n": list(counts.values())}

    label = F.col(label_col) if label_col else F.lit(None)
    labelled = pages.select(sanitize_text("html"), label.cast("string").alias("known"))
    conditions = {"within": F.col("in_article"), "around": ~F.col("in_article")}
    counts = materialize(
        map_slices(
            labelled,
            count_tokens,
            "zone string, kind string, in_article boolean, n long",
        )
        .withColumn(
            "zone", F.explode(F.array_distinct(F.array("zone", F.lit(UNDECLARED))))
        )
        .groupBy("zone", "kind")
        .agg(
            *(
                F.sum(F.when(condition, F.col("n")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    total_pos, total_neg = (
        counts.filter(F.col("zone") == UNDECLARED)
        .agg(F.sum("within"), F.sum("around"))
        .first()
    )
    most_frequent = counts.orderBy(
        F.desc(F.col("within") + F.col("around")), "zone", "kind"
    ).limit(max_weights)
    learned = {}
    for zone, kind, n_pos, n_neg in most_frequent.collect():
        smoothing = 1 / (total_pos + total_neg)
        confidence = (n_pos + n_neg) / (n_pos + n_neg + _PRIOR_COUNT)
        log_ratio = math.log(
            (n_pos / total_pos + smoothing) / (n_neg / max(total_neg, 1) + smoothing)
        )
        weight = confidence * log_ratio + (1 - confidence) * _prior_weight(zone, kind)
        learned[zone, kind] = (
            max(weight, _MIN_WEIGHT) if _is_text(kind) else min(weight, -_MIN_WEIGHT)
        )
    return TokenWeights(learned)


def extract_main_text(
    pages: DataFrame, weights: TokenWeights = TokenWeights()
) -> DataFrame:
    """Add a ``text`` column with the article from each page's ``html``, one block per line and entities decoded.

    Whitespace within a block is collapsed to a single space. Scripts, styles, forms, menus, ads and user comments are
    removed, even inside the article. Takes one scan and no shuffle, in time linear in the page length. A null page or
    one with no visible words yields an empty string. Ties between regions go to the earliest. Rows are processed
    independently, including duplicates.
    """

    def extract_batch(batch: pa.RecordBatch) -> dict:
        texts = []
        for page in batch["html"].to_pylist():
            tokens = tokenize(page)
            region = find_best_region(
                list(map(weights.score, _assign_zones(tokens, weights), tokens))
            )
            texts.append("\n".join(text for _, text in _iter_blocks(tokens, region)))
        return {"text": texts}

    return with_computed_columns(
        pages, extract_batch, "text string", html=sanitize_text("html")
    )


def find_best_region(scores: Sequence[float]) -> range:
    """Return the maximum-sum contiguous range (Kadane's algorithm), or an empty range if no score is positive."""
    best_region = range(0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            start, running_sum = index, 0.0
        running_sum += score
        if running_sum > best_sum:
            best_region = range(start, index + 1)
            best_sum = running_sum
    return best_region


def _assign_zones(tokens: Sequence[Token], weights: TokenWeights) -> list[str]:
    """Assign zones from the top-scoring container, or ``UNDECLARED`` if there is none or the page scores higher."""

    def score_span(zone: str, span: range) -> float:
        """Return the score of the best region in a span, excluding link text, in units of paragraph words."""
        content = [
            token
            for token in tokens[span.start : span.stop]
            if not token.hidden and token.kind != LINK_WORD
        ]
        scores = [weights.score(zone, token) for token in content]
        return sum(scores[index] for index in find_best_region(scores)) / weights.score(
            zone, _PARAGRAPH_WORD
        )

    page_span = range(len(tokens))
    totals = {
        span: score_span(INSIDE, span) + _BONUS_WORDS[role]
        for (role, _), span in _declared_spans(tokens).items()
    }
    article = max(totals, key=totals.get, default=None)
    if article is None or score_span(UNDECLARED, page_span) > totals[article]:
        return [UNDECLARED] * len(tokens)
    return [INSIDE if index in article else MARGIN for index in page_span]


def _declared_spans(tokens: Sequence[Token]) -> dict[tuple[str, int], range]:
    """Return the token range of each container with visible non-link words. Main containers include nested ones."""
    spans = {}
    outermost = {}
    nonempty_containers = set()
    for index, token in enumerate(tokens):
        if container := token.container:
            # A container's first token is preceded by its start tag, which belongs to the parent container.
            if container not in outermost:
                outermost[container] = outermost.get(
                    tokens[index - 1].container, container
                )
            for key in (
                (container, outermost[container])
                if container[0] == "article"
                else (outermost[container],)
            ):
                spans.setdefault(key, [index, index])[1] = index + 1
                if token.words and not token.hidden and token.kind != LINK_WORD:
                    nonempty_containers.add(key)
    return {
        container: range(*span)
        for container, span in spans.items()
        if container in nonempty_containers
    }


def _iter_blocks(tokens: Sequence[Token], region: range) -> Iterator[tuple[range, str]]:
    """Yield the token range and normalized text of each block with words in the region. Blocks are never split."""
    texts, word_indices = [], []
    for index, token in enumerate([*tokens, Token("", breaks_line=True)]):
        if token.hidden:
            continue
        if token.breaks_line:
            if (
                word_indices
                and word_indices[0] < region.stop
                and word_indices[-1] >= region.start
            ):
                yield range(word_indices[0], word_indices[-1] + 1), " ".join(
                    "".join(texts).split()
                )
            texts, word_indices = [], []
        elif token.text:
            texts.append(token.text)
            if token.words:
                word_indices.append(index)


def _labelled_region(
    tokens: Sequence[Token], zones: Sequence[str], label_text: str | None
) -> range:
    if label_text is None:
        indices = [index for index, zone in enumerate(zones) if zone == INSIDE]
    else:
        lines = {" ".join(line.split()) for line in label_text.split("\n")}
        indices = [
            index
            for span, text in _iter_blocks(tokens, range(len(tokens)))
            if text in lines
            for index in span
        ]
    return range(indices[0], indices[-1] + 1) if indices else range(0)


def _is_text(kind: str) -> bool:
    return kind.startswith((WORD, LINK_WORD))


def _prior_weight(zone: str, kind: str) -> float:
    if zone == UNDECLARED and kind == LINK_WORD:
        return _MIN_WEIGHT
    if zone == UNDECLARED and kind.removeprefix("/") in _PROSE_TAGS:
        return -0.1
    return _PRIOR_WEIGHTS[zone][not _is_text(kind)]


def _occurrence_count(token: Token) -> int:
    return token.words if token.text else 1
