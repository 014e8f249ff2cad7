"""Toxicity scoring with multiple-instance learning: train on document labels, score sentences.

A document is a bag of sentences and is toxic if any sentence is. A logistic model assigns sentence
s a probability p(s), and noisy-OR pooling gives the document 1 - prod(1 - p(s)). Training maximises
the likelihood of the document labels only (Viola, Platt and Zhang, NIPS 2005). A toxic sentence
therefore contributes equally in short and long documents, and the model can identify it.

Each word's features are the word itself and its stems, so the model generalises to unseen
inflections of known insults. Training takes one scan for feature selection, one to encode the
sentences, and then iterates over the small encoded table, with each task computing a partial
gradient. Scoring is a single scan with no shuffle.
"""

import math
import re
from array import array
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, greatest, lit, log
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from pointstream.arguments import require_at_least
from pointstream.functions.draws import uniform
from pointstream.llm.arrays import iter_strings
from pointstream.llm.documents import unique_column_name, expand_struct
from pointstream.llm.lbfgs import minimise
from pointstream.plans.checkpoints import materialize_counted, materialize_measured
from pointstream.plans.joins import lookup_join
from pointstream.plans.small_frames import create_small_df

THRESHOLD = 0.7
STEM_LENGTHS = range(3, 9)

# A sentence ends at a newline, at [.!?] followed by whitespace, or at a full-width terminator.
_SENTENCE_PATTERN = re.compile(r"\S(?:[^.!?。！？\n]++|[.!?]++(?=\S))*+[.!?。！？]*")
_WORD_PATTERN = re.compile(r"\w+")

# Noisy-OR leak term: a baseline hazard that bounds the gradient from a mislabelled document.
_LEAK = 1e-4
# A feature must be this many times more likely in toxic texts and pass a G-test at the 0.1% level.
_MIN_RATIO = 1.5
_MIN_EVIDENCE = 10.8
_BIAS_SCALE = 10.0

_WORD_CACHE_SIZE = 2**18
_ENCODED_BYTES_PER_TASK = 32 << 20
_WEIGHTS_SCHEMA = "feature string, weight double"
_SCORES_SCHEMA = (
    "score double, n_sentences bigint,"
    " offending array<struct<start: bigint, end: bigint, score: double>>"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and regularisation settings for training.

    Labels are uniformly downsampled to at most ``max_examples`` using ``seed``. The model has at
    most ``max_features`` weights. Each has a Gaussian prior with precision ``penalty``, in units of
    its feature's log ratio between toxic and non-toxic texts (Wang and Manning, ACL 2012).
    """

    max_examples: int = 500_000
    max_features: int = 50_000
    max_passes: int = 40
    penalty: float = 0.2
    seed: int = 0

    def __post_init__(self):
        require_at_least(1, max_examples=self.max_examples, max_passes=self.max_passes)
        require_at_least(0, max_features=self.max_features, penalty=self.penalty)


@dataclass(frozen=True)
class ToxicityModel:
    """Logistic model: a sentence's log odds are ``bias`` plus its distinct words' ``weights``."""

    weights: Mapping[str, float]
    bias: float

    def word_weight(self, word: str) -> float:
        return sum(
            self.weights.get(feature, 0.0) for feature in extract_word_features(word)
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``feature, weight`` to a new Parquet directory. The bias row has a null feature."""
        rows = [(None, self.bias), *self.weights.items()]
        create_small_df(spark, rows, _WEIGHTS_SCHEMA).coalesce(1).write.parquet(folder)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "ToxicityModel":
        weights = dict(spark.read.schema(_WEIGHTS_SCHEMA).parquet(folder).collect())
        bias = weights.pop(None)
        return cls(weights, bias)


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents that have a ``doc_id, toxic`` label.

    Any non-zero label is toxic. Null ids and null labels are ignored, and an id with conflicting
    labels is toxic. Duplicate documents count as separate examples. Unless both classes are present
    the model has no features; with no toxic examples it scores every text near 0.
    """
    sampled_labels, n_sampled = _sample_labels(labels, config)
    texts = docs.select("doc_id", "text")
    examples = lookup_join(texts, sampled_labels, ["doc_id"], rows=n_sampled).select(
        "toxic", "text"
    )
    features, log_ratios = _select_top_features(examples, config.max_features)
    encode = partial(
        _encode_texts, numbers={feature: i for i, feature in enumerate(features)}
    )
    bags, metrics = materialize_measured(
        examples.mapInArrow(encode, "toxic boolean, features binary, sizes binary"),
        n_toxic="count_if(toxic)",
        n_sentences="sum(length(sizes)) DIV 4",
        n_bytes="sum(length(features) + length(sizes))",
    )
    if not (metrics["n_toxic"] and metrics["n_sentences"]):
        return ToxicityModel({}, bias=-30.0)

    bags = bags.coalesce(math.ceil(metrics["n_bytes"] / _ENCODED_BYTES_PER_TASK))
    scales = np.append(log_ratios, _BIAS_SCALE)
    prior = np.append(
        np.zeros(len(log_ratios)), math.log(metrics["n_toxic"] / metrics["n_sentences"])
    )

    def penalised_loss(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = _loss_and_gradient(bags, prior + scales * params)
        penalty_gradient = config.penalty * params
        return (
            loss + penalty_gradient @ params / 2,
            scales * gradient + penalty_gradient,
        )

    best_params = minimise(penalised_loss, np.zeros(len(prior)), config.max_passes)
    *weights, bias = (prior + scales * best_params).tolist()
    return ToxicityModel(dict(zip(features, weights)), bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Score each text, adding the ``score``, ``flagged``, ``n_sentences``, ``offending`` columns.

    A text is flagged if its score is at least ``threshold``. For a flagged text, ``offending``
    lists the sentences scoring above 0.5 and the smallest set whose removal would unflag it, with
    ties going to the earlier sentence. Entries are in text order and hold ``start, end`` offsets in
    code points and the sentence's ``score``.

    Results depend only on the text, so duplicate rows get identical results. Null and blank texts
    have no sentences and score 0. Long texts are not truncated. Empty input returns no rows.
    """
    if not 0 < threshold < 1:
        raise ValueError(f"threshold must be above 0 and below 1, got {threshold}")
    schema = StructType.fromDDL(_SCORES_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @arrow_udf(schema)
    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        word_weight = lru_cache(_WORD_CACHE_SIZE)(model.word_weight)
        for texts in batches:
            scores = [
                _score_text(text, word_weight, model.bias, threshold)
                for text in iter_strings(texts)
            ]
            yield pa.array(scores, arrow_type)

    temp_col = unique_column_name(docs, "_judged")
    result = col(temp_col).withField("flagged", col(temp_col)["score"] >= threshold)
    return expand_struct(
        docs.withColumn(temp_col, score_batches("text")), result, temp_col
    )


def extract_word_features(word: str) -> list[str]:
    """Return the word and its stems (prefixes marked with a trailing ``*``)."""
    return [
        word,
        *(f"{word[:length]}*" for length in STEM_LENGTHS if length <= len(word)),
    ]


def _extract_distinct_words(text: str) -> set[str]:
    return set(_WORD_PATTERN.findall(text.casefold()))


def _sample_labels(labels: DataFrame, config: TrainingConfig) -> tuple[DataFrame, int]:
    valid_labels = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL")
    deduplicated, n_labels = materialize_counted(
        valid_labels.groupBy("doc_id").agg(expr("bool_or(boolean(toxic)) AS toxic"))
    )
    if n_labels <= config.max_examples:
        return deduplicated, n_labels
    sample_key = uniform(config.seed, "toxicity examples", "doc_id")
    candidates = deduplicated.where(
        sample_key < (2 * config.max_examples + 100) / n_labels
    )
    return materialize_counted(
        candidates.orderBy(sample_key).limit(config.max_examples)
    )


def _select_top_features(
    examples: DataFrame, limit: int
) -> tuple[list[str], np.ndarray]:
    """Return the top toxic features by G-test statistic, and their smoothed log ratios."""
    partial_counts = examples.mapInArrow(
        _count_features, "feature string, toxic bigint, other bigint"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("other").alias("other")
    )
    candidates, metrics = materialize_measured(
        totals, keep="toxic > 0", share="try_divide(sum(toxic), sum(toxic + other))"
    )
    toxic_rate = metrics["share"]
    if toxic_rate in (None, 0, 1):
        return [], np.empty(0)
    toxic = col("toxic")
    other = col("other")
    n = expr("toxic + other")
    g_statistic = 2 * (
        toxic * log(toxic / (n * toxic_rate))
        + other * log(greatest(other, lit(1)) / (n * (1 - toxic_rate)))
    )
    log_ratio = log((toxic / toxic_rate + 2) / (other / (1 - toxic_rate) + 2))
    selected = (
        candidates.where(
            (g_statistic >= _MIN_EVIDENCE) & (log_ratio >= math.log(_MIN_RATIO))
        )
        .orderBy(g_statistic.desc(), "feature")
        .limit(limit)
        .select("feature", log_ratio.alias("ratio"))
        .toArrow()
    )
    return selected["feature"].to_pylist(), selected["ratio"].to_numpy()


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield a partition's partial feature counts by class, counting each word once per text."""
    word_counts: dict[bool, Counter[str]] = {True: Counter(), False: Counter()}

    def flush_counts(is_toxic: bool) -> pa.RecordBatch:
        feature_counts: Counter[str] = Counter()
        for word, n in word_counts[is_toxic].items():
            for feature in extract_word_features(word):
                feature_counts[feature] += n
        word_counts[is_toxic].clear()
        names = pa.array(list(feature_counts), pa.string())
        counts = np.fromiter(feature_counts.values(), int)
        columns = [names, counts * is_toxic, counts * (not is_toxic)]
        return pa.record_batch(columns, ["feature", "toxic", "other"])

    for batch in batches:
        for is_toxic, text in zip(
            batch["toxic"].to_pylist(), iter_strings(batch["text"])
        ):
            word_counts[is_toxic].update(_extract_distinct_words(text))
            if len(word_counts[is_toxic]) >= _WORD_CACHE_SIZE:
                yield flush_counts(is_toxic)
    yield from map(flush_counts, word_counts)


def _encode_texts(
    batches: Iterator[pa.RecordBatch], numbers: Mapping[str, int]
) -> Iterator[pa.RecordBatch]:
    """Encode each text as int32 feature ids (``features``) and counts per sentence (``sizes``)."""

    @lru_cache(_WORD_CACHE_SIZE)
    def get_feature_ids(word: str) -> list[int]:
        return [
            numbers[feature]
            for feature in extract_word_features(word)
            if feature in numbers
        ]

    def encode(text: str) -> tuple[bytes, bytes]:
        features, sizes = array("i"), array("i")
        for sentence in _SENTENCE_PATTERN.findall(text):
            start = len(features)
            features.extend(
                chain.from_iterable(
                    map(get_feature_ids, _extract_distinct_words(sentence))
                )
            )
            sizes.append(len(features) - start)
        return features.tobytes(), sizes.tobytes()

    for batch in filter(len, batches):
        features, sizes = zip(*map(encode, iter_strings(batch["text"])))
        yield pa.record_batch(
            {"toxic": batch["toxic"], "features": features, "sizes": sizes}
        )


def _loss_and_gradient(
    bags: DataFrame, weights: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the total negative log likelihood and its gradient. ``weights[-1]`` is the bias."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(weights) + 1)
        for batch in batches:
            features, sizes = (
                np.frombuffer(b"".join(batch[name].to_pylist()), np.int32)
                for name in ("features", "sizes")
            )
            n_sentences = pc.binary_length(batch["sizes"]).to_numpy() // 4
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            sums += np.append(
                *noisy_or_loss(weights, features, sizes, n_sentences, toxic)
            )
        yield pa.record_batch({"slot": np.flatnonzero(sums), "value": sums[sums != 0]})

    partial_sums = bags.mapInArrow(sum_partition, "slot bigint, value double")
    totals = partial_sums.groupBy("slot").agg(F.sum("value").alias("value")).toArrow()
    sums = np.zeros(len(weights) + 1)
    sums[totals["slot"].to_numpy()] = totals["value"].to_numpy()
    return sums[0], sums[1:]


def noisy_or_loss(
    weights: np.ndarray,
    features: np.ndarray,
    sizes: np.ndarray,
    n_sentences: np.ndarray,
    toxic: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Compute a batch's loss and gradient using hazards, -log(1 - p), which sum under noisy-OR."""
    sentence_ids = np.repeat(np.arange(len(sizes)), sizes)
    bag_ids = np.repeat(np.arange(len(toxic)), n_sentences)
    log_odds = np.bincount(sentence_ids, weights[features], len(sizes)) + weights[-1]
    hazards = np.logaddexp(0, log_odds)
    bag_hazards = np.bincount(bag_ids, hazards, len(toxic)) + _LEAK
    bag_probs = -np.expm1(-bag_hazards)
    logit_grads = (1 - toxic / bag_probs)[bag_ids] * -np.expm1(-hazards)
    gradient = np.append(
        np.bincount(features, logit_grads[sentence_ids], len(weights) - 1),
        logit_grads.sum(),
    )
    return np.where(toxic, -np.log(bag_probs), bag_hazards).sum(), gradient


def _score_text(
    text: str, word_weight: Callable[[str], float], bias: float, threshold: float
) -> tuple:
    log_odds = [
        math.fsum(map(word_weight, _extract_distinct_words(sentence)))
        for sentence in _SENTENCE_PATTERN.findall(text)
    ]
    hazards = np.logaddexp(0, np.array(log_odds) + bias)
    score = abs(math.expm1(-hazards.sum()))
    if score < threshold:
        return score, len(hazards), []
    ranked_indices = np.argsort(-hazards, kind="stable")
    suffix_sums = np.cumsum(hazards[ranked_indices][::-1])[::-1]
    n_to_remove = max(np.count_nonzero(-np.expm1(-suffix_sums) >= threshold), 1)
    sentence_probs = -np.expm1(-hazards)
    offending_indices = set(
        ranked_indices[
            : max(n_to_remove, np.count_nonzero(sentence_probs > 0.5))
        ].tolist()
    )
    offending = [
        (match.start(), match.start() + len(match[0].rstrip()), sentence_probs[i])
        for i, match in enumerate(_SENTENCE_PATTERN.finditer(text))
        if i in offending_indices
    ]
    return score, len(hazards), offending
