"""Web page main-text extraction by maximum subsequence segmentation (Pasternack and Roth, 2009).

The probability that each token type belongs to the main text is estimated from labelled pages. A
word's score is that probability (positive), and a tag's score is a multiple of its logarithm
(negative). A single linear scan then finds the contiguous tokens with the highest total score.
"""

import math
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import groupby
from operator import attrgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltwarden.llm.batches import map_texts, sanitize_text
from voltwarden.llm.fitting import SampleLimits, hash_to_uniform, sample_within_limits
from voltwarden.llm.page_tokens import Token, tokenize_page

# Prior probability that each token type belongs to the main text, before fitting on labelled pages.
PRIORS = {
    ("word", "prose"): 0.9,
    ("word", "loose"): 0.5,
    ("word", "link"): 0.1,
    ("word", "furniture"): 0.01,
    ("tag", "inner"): 0.99,
    ("tag", "inline"): 0.9,
    ("tag", "block"): 0.9,
    ("tag", "container"): 0.1,
    ("tag", "furniture"): 0.05,
}
# Smoothing pseudo-count: the weight, in tokens, of a general estimate in a more specific one.
PRIOR_STRENGTH = 5
TAG_COST = 3.0
MIN_TAG_PROBABILITY = 0.02
# Blocks in the best region, such as link lists, are dropped if they fall below this probability.
MIN_BLOCK_PROBABILITY = 0.25
MAX_FEATURES = 50_000
HEADLINE_PATH = ("word", "prose", "h1")


@dataclass(frozen=True)
class ExtractionModel:
    """A token scoring model with (content, total) counts for each token path and its prefixes."""

    counts: Mapping[tuple[str, ...], tuple[int, int]] = field(default_factory=dict)

    def probability(self, path: tuple[str, ...]) -> float:
        """Estimate a token's content probability, smoothing rare paths towards their prefixes."""
        estimate = PRIORS[path[:2]]
        for length in range(2, len(path) + 1):
            content_count, total_count = self.counts.get(path[:length], (0, 0))
            estimate = (content_count + PRIOR_STRENGTH * estimate) / (
                total_count + PRIOR_STRENGTH
            )
        return estimate

    def score(self, token: Token) -> float:
        """Return a token's score: positive for words and negative for tags."""
        probability = self.probability(_feature_paths(token)[-1])
        if token.text is None:
            return TAG_COST * math.log(max(probability, MIN_TAG_PROBABILITY))
        return len(token.text.split()) * probability


def label_by_markup(
    pages_df: DataFrame, limits: SampleLimits = SampleLimits(rows=2000)
) -> DataFrame:
    """Return `html` and a markup-derived `main_text` label for a bounded sample of pages.

    The label is the text in <article>, or null for a page without one.
    """
    fraction = limits.rows / max(1, pages_df.count())
    hashed_df = pages_df.select(
        "html", hash_to_uniform("page_id", limits.seed).alias("draw")
    )
    candidates_df = hashed_df.filter(F.col("draw") < fraction).withColumn(
        "html", sanitize_text("html")
    )

    def extract_article_text(batch: pa.Array) -> pa.Array:
        articles = (
            [token for token in tokenize_page(html) if token.in_article]
            for html in batch.to_pylist()
        )
        texts = (
            "\n\n".join(text for text, _ in _blocks(tokens)) for tokens in articles
        )
        return pa.array([text or None for text in texts], pa.string())

    sample_df = sample_within_limits(candidates_df, "html", limits)
    return sample_df.select(
        "html",
        map_texts(extract_article_text, "string", F.col("html")).alias("main_text"),
    )


def fit_extraction_model(labelled_df: DataFrame) -> ExtractionModel:
    """Fit a model by counting token paths in pages with `html` and a non-null `main_text` label.

    The model keeps the `MAX_FEATURES` most frequent paths. Without labels it uses only its priors.
    """

    def count_paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = Counter()
            for html, main_text in zip(batch["html"], batch["main_text"]):
                counts.update(_labelled_paths(html.as_py(), main_text.as_py()))
            if counts:
                paths, content_flags = zip(*counts)
                columns = {
                    "path": paths,
                    "content": content_flags,
                    "seen": counts.values(),
                }
                yield pa.record_batch(
                    {name: list(values) for name, values in columns.items()}
                )

    pages_df = labelled_df.filter(F.isnotnull("main_text"))
    sanitized_df = pages_df.select(
        *(sanitize_text(name).alias(name) for name in ("html", "main_text"))
    )
    totals_df = (
        sanitized_df.mapInArrow(
            count_paths, "path array<string>, content boolean, seen long"
        )
        .withColumn("length", F.explode(F.sequence(F.lit(2), F.size("path"))))
        .groupBy(F.slice("path", 1, "length").alias("path"))
        .agg(
            F.sum(F.col("content").cast("int") * F.col("seen")),
            F.sum("seen").alias("seen"),
        )
    )
    top_paths = totals_df.orderBy(F.desc("seen"), "path").limit(MAX_FEATURES).collect()
    return ExtractionModel(
        {
            tuple(path): (content_count, total_count)
            for path, content_count, total_count in top_paths
        }
    )


def extract_main_text(
    pages_df: DataFrame, model: ExtractionModel = ExtractionModel()
) -> DataFrame:
    """Extract each page's main text into `text`, overwriting it if present, and drop `html`.

    Whitespace within a block is collapsed to one space, and blocks are separated by a blank line.
    Null or empty HTML, or a page without content, produces an empty string. Long and malformed
    pages are parsed in full. If regions tie, the first is used. Each row is processed independently
    of other rows and columns, and an empty input produces no rows.
    """

    def extract(batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html, model) for html in batch.to_pylist()], pa.string()
        )

    return pages_df.withColumn(
        "text", map_texts(extract, "string", sanitize_text("html"))
    ).drop("html")


def extract_page_text(html: str, model: ExtractionModel) -> str:
    """Return the text of blocks overlapping the page's best region, excluding boilerplate."""
    tokens = tokenize_page(html)
    region = _extend_to_headline(tokens, find_max_subarray(map(model.score, tokens)))
    region_blocks = {token.block for token in tokens[region]}

    def is_content(run: Token) -> bool:
        return run.in_article or model.probability(run.path) >= MIN_BLOCK_PROBABILITY

    blocks = _blocks([token for token in tokens if token.block in region_blocks])
    return "\n\n".join(text for text, runs in blocks if any(map(is_content, runs)))


def find_max_subarray(scores: Iterable[float]) -> slice:
    """Return the first contiguous slice with the highest sum; empty if no sum is positive."""
    best_slice = slice(0, 0)
    best_sum = 0.0
    start = 0
    running_sum = 0.0
    for stop, score in enumerate(scores, 1):
        running_sum += score
        if running_sum > best_sum:
            best_slice = slice(start, stop)
            best_sum = running_sum
        elif running_sum <= 0:
            start, running_sum = stop, 0.0
    return best_slice


def _extend_to_headline(tokens: Sequence[Token], region: slice) -> slice:
    """Include a directly preceding headline if the region has none and is outside <article>."""
    if not any(
        token.in_article or token.path[:3] == HEADLINE_PATH for token in tokens[region]
    ):
        for index in reversed(range(region.start)):
            if (tokens[index].text or "").strip():
                return (
                    slice(index, region.stop)
                    if tokens[index].path[:3] == HEADLINE_PATH
                    else region
                )
    return region


def _feature_paths(token: Token) -> list[tuple[str, ...]]:
    """Return a token's feature paths. Tags in <article> have a second path, used for scoring."""
    if token.text is None and token.in_article:
        return [token.path, ("tag", "inner", *token.path[1:])]
    return [token.path]


def _blocks(tokens: Sequence[Token]) -> Iterator[tuple[str, list[Token]]]:
    """Yield each block's text and word runs, excluding boilerplate such as menus and adverts."""
    runs = (token for token in tokens if token.text and token.path[1] != "furniture")
    for _, group in groupby(runs, attrgetter("block")):
        block_runs = list(group)
        if text := " ".join("".join(run.text for run in block_runs).split()):
            yield text, [run for run in block_runs if not run.text.isspace()]


def _labelled_paths(html: str, label: str) -> Iterator[tuple[tuple[str, ...], bool]]:
    """Yield (path, is_content) pairs. Content is the label's words and the tags between them."""
    tokens = tokenize_page(html)
    label_texts = {" ".join(block.split()) for block in label.split("\n\n")}
    matched_blocks = {
        runs[0].block for text, runs in _blocks(tokens) if text in label_texts
    }
    weights = [1 if token.block in matched_blocks else -1e-3 for token in tokens]
    region = find_max_subarray(
        weight * len(token.text or "") for weight, token in zip(weights, tokens)
    )
    region_blocks = {token.block for token in tokens[region]}
    for token in tokens:
        in_region = token.block in region_blocks
        if token.text is None:
            yield from ((path, in_region) for path in _feature_paths(token))
        elif not token.text.isspace():
            yield token.path, in_region and token.block in matched_blocks and token.path[
                1
            ] != "furniture"
