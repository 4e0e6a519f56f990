"""Toxicity scoring with a subsequence-kernel support vector machine trained on labelled sentences.

A sentence is scored by its most toxic word. This is multiple-instance learning (Andrews, Tsochantaridis and Hofmann,
2002): every word of a clean sentence must be classified as clean, and one word of a toxic sentence, its *witness*,
as toxic. Logistic calibration maps a text's maximum margin, the total weight of its suspect words and its length to
a probability.

Symbols inside a word are removed and spaced-out letters are joined; the kernel tolerates other inserted characters.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    lit,
    split,
    struct,
    substring,
    xxhash64,
)

from rollmark.llm.blocks import (
    Words,
    apply_model,
    apply_to_texts,
    list_array,
    split_words,
)
from rollmark.llm.steps import (
    broadcast_if_small,
    labelled_sample,
    repartition_across_cores,
    store,
)
from rollmark.llm.string_kernel import WordSVM, fit_svm

MAX_DOCUMENTS = 12_000
LANDMARKS = 768
COST = 10.0
ROUNDS = 3
MAX_WITNESSES = 1_500
NEGATIVES_PER_ROUND = 2_000

# Until it is fitted on documents, the calibration uses only the maximum margin.
DEFAULT_CALIBRATION = (0.0, 3.0, 0.0, 0.0)
UNCERTAIN_MARGIN = -0.5
CALIBRATION_STEPS = 100

# The fraction of an indicative cue's occurrences in toxic texts, and its minimum evidence relative to its text's best.
CUE_PURITY = 0.9
MIN_EVIDENCE_RATIO = 1 / 3
STEM_LETTERS = 4
# Digits commonly substituted for letters.
LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s"}
MIN_SPACED_LETTERS = 4
MAX_WORD_LENGTH = 40
MAX_CACHED_WORDS = 500_000
MAX_BROADCAST_CUES = 1_000_000
SENTENCE_BREAK = r"(?<=[.!?])\s+|\n"


def normalise_words(texts: pa.Array) -> Words:
    """Split texts into lowercase alphanumeric words.

    A run of single letters also yields the word it spells. Very long words are split into chunks of `MAX_WORD_LENGTH`.
    """
    words = split_words(texts)
    if (
        len(words.ids)
        and pc.max(pc.utf8_length(words.vocabulary)).as_py() > 2 * MAX_WORD_LENGTH
    ):
        words = split_words(
            pa.array(
                [_split_long_words(text) for text in texts.to_pylist()], pa.string()
            )
        )
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pN]+", ""
    )
    for digit, letter in LEETSPEAK_MAP.items():
        normalised = pc.replace_substring(normalised, digit, letter)
    normalised = normalised.dictionary_encode()
    words = Words(
        normalised.dictionary, normalised.indices.to_numpy()[words.ids], words.offsets
    ).without_empty()

    letter_indices = np.flatnonzero(
        (pc.utf8_length(words.vocabulary).to_numpy() == 1)[words.ids]
    )
    text_ids = np.searchsorted(words.offsets, letter_indices, side="right")
    run_starts = np.flatnonzero(np.diff(letter_indices + text_ids, prepend=-2) > 1)
    sizes = np.diff(run_starts, append=len(letter_indices))
    starts, sizes = (
        letter_indices[run_starts[sizes >= MIN_SPACED_LETTERS]],
        sizes[sizes >= MIN_SPACED_LETTERS],
    )
    runs = (
        words.ids[start : start + size]
        for start, size in zip(starts, sizes, strict=True)
    )
    joined_words = pa.array(
        ["".join(words.vocabulary.take(run).to_pylist()) for run in runs],
        words.vocabulary.type,
    )
    return Words(
        pa.concat_arrays([words.vocabulary, joined_words]),
        np.insert(words.ids, starts, len(words.vocabulary) + np.arange(len(starts))),
        words.offsets + np.searchsorted(starts, words.offsets),
    )


def _split_long_words(text: str) -> str:
    """Split each word longer than twice `MAX_WORD_LENGTH` into overlapping chunks."""
    chunks = []
    for word in (word.decode() for word in text.encode().split()):
        is_long = len(word) > 2 * MAX_WORD_LENGTH
        starts = range(0, len(word) - MAX_WORD_LENGTH // 2, MAX_WORD_LENGTH // 2)
        chunks += (
            [word[start : start + MAX_WORD_LENGTH] for start in starts]
            if is_long
            else [word]
        )
    return " ".join(chunks)


class ToxicityModel:
    """A word-level SVM with text-level logistic calibration. Workers cache the margins of the first words they see."""

    def __init__(
        self, svm: WordSVM | None, calibration: Sequence[float] = DEFAULT_CALIBRATION
    ):
        self.machine = svm
        self.curve = np.array(calibration)
        self._known: dict[str, float] = {}

    def summaries(self, texts: pa.Array) -> np.ndarray:
        """Return calibration features per text: intercept, maximum margin, log1p(suspect weight), log1p(word count).

        The suspect weight is summed over distinct words, each contributing from 0 at `UNCERTAIN_MARGIN` to 1 at a
        margin of 1. All features are 0 for a text without words.
        """
        words = normalise_words(texts)
        margins = self._margins(words.vocabulary.to_numpy(zero_copy_only=False))
        n_words = np.diff(words.offsets)
        token_margins = margins[words.ids]
        max_margins = np.zeros(len(texts))
        max_margins[n_words > 0] = np.maximum.reduceat(
            token_margins, words.offsets[:-1][n_words > 0]
        )

        positions = np.flatnonzero(token_margins > UNCERTAIN_MARGIN)
        pairs = np.unique(
            (np.searchsorted(words.offsets, positions, side="right") - 1) << 32
            | words.ids[positions]
        )
        word_weights = np.interp(
            margins[pairs & 0xFFFFFFFF], [UNCERTAIN_MARGIN, 1], [0, 1]
        )
        suspect_weight = np.bincount(pairs >> 32, word_weights, len(texts))
        return np.column_stack(
            [n_words > 0, max_margins, np.log1p(suspect_weight), np.log1p(n_words)]
        )

    def score_block(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity score of each text in a block."""
        if not self.machine:
            return pa.array(np.zeros(len(texts)))
        features = self.summaries(texts)
        return pa.array(features[:, 0] * _logistic(features @ self.curve))

    def score(self, text: Column) -> Column:
        """Return the probability that a whole text is toxic, independent of the other columns in the row.

        Null texts and texts without words score 0. If training found nothing toxic, every text scores 0.
        """
        return apply_model(self.score_block, text, "double")

    def _margins(self, words: np.ndarray) -> np.ndarray:
        margins = np.array(list(map(self._known.get, words)), np.float64)
        is_uncached = np.isnan(margins)
        margins[is_uncached] = self.machine.margins(words[is_uncached])
        if len(self._known) < MAX_CACHED_WORDS:
            self._known.update(
                zip(words[is_uncached], margins[is_uncached].tolist(), strict=True)
            )
        return margins


def _logistic(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _words(text: Column) -> Column:
    def to_word_lists(texts: pa.Array) -> pa.Array:
        words = normalise_words(texts)
        return list_array(words.offsets, words.vocabulary.take(words.ids))

    return array_distinct(apply_to_texts(to_word_lists, text, "array<string>"))


def _cues() -> Column:
    return array("word", concat(substring("word", 1, STEM_LETTERS), lit("-")))


def _find_indicative_words(bags: DataFrame, candidates: DataFrame) -> DataFrame:
    """Explode the `words` of `candidates` to one row per word and cue with significant `evidence` of toxicity.

    `bags` has `words` and `label` columns. A word's cues are the word itself and its stem. A cue's evidence is the
    log-likelihood ratio of "indicates toxicity" to "is independent of the label". The significance threshold is
    corrected for the number of cues tested.
    """
    label = col("label")
    counts = bags.select(explode("words").alias("word"), "label").select(
        explode(_cues()).alias("cue"), "label"
    )
    counts = counts.groupBy("cue").agg(
        count_if(label == 1).alias("toxic"), count_if(label == 0).alias("clean")
    )
    counts = store(counts)
    n_toxic, n_clean, n_cues = (
        n or 0 for n in counts.agg(F.sum("toxic"), F.sum("clean"), count("*")).first()
    )

    base_rate = (n_toxic + 1) / (n_toxic + n_clean + 2)
    purity = 1 - (1 - CUE_PURITY) * (1 - base_rate)
    evidence = col("toxic") * math.log(purity / base_rate) + col("clean") * math.log(
        1 - CUE_PURITY
    )
    indicative_cues = counts.select("cue", evidence.alias("evidence")).filter(
        col("evidence") > math.log(n_cues + 1)
    )
    words = (
        candidates.withColumn("word", explode("words"))
        .drop("words")
        .withColumn("cue", explode(_cues()))
    )
    return words.join(broadcast_if_small(indicative_cues, MAX_BROADCAST_CUES), "cue")


def sample_training_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> DataFrame:
    """Sample up to `max_documents` documents listed in `labels` (`doc_id`, `label`), deduplicate, and add `words`."""
    sample = (
        labelled_sample(docs, labels, max_documents)
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    return store(
        repartition_across_cores(sample).withColumn("words", _words(col("text")))
    )


def label_sentences(train_df: DataFrame) -> DataFrame:
    """Derive labelled sentences (`text`, `label`) from the output of `sample_training_documents`.

    All sentences of a clean document are clean. A sentence of a toxic document is toxic if it contains an indicative
    word with at least `MIN_EVIDENCE_RATIO` of the document's maximum evidence. The remaining sentences have no known
    label and are dropped.
    """
    sentences = train_df.select(
        "doc_id", "label", explode(split("text", SENTENCE_BREAK)).alias("text")
    )
    candidates = store(
        sentences.filter(col("label") == 1).withColumn("words", _words(col("text")))
    )
    max_evidence = F.max("evidence").over(Window.partitionBy("doc_id"))
    scored = _find_indicative_words(train_df, candidates).withColumn(
        "best", max_evidence
    )
    toxic = scored.filter(
        col("evidence") >= MIN_EVIDENCE_RATIO * col("best")
    ).dropDuplicates(["doc_id", "text"])
    return toxic.select("text", "label").union(
        sentences.filter(col("label") == 0).select("text", "label")
    )


def _insertion_variants(word: str) -> list[str]:
    """Return variants of a word with a duplicate letter or a placeholder inserted at each interior position."""
    return [
        word[:i] + char + word[i:]
        for i in range(1, len(word))
        for char in (word[i], "\1")
    ]


def _top_words(words: DataFrame, score: Column, n: int) -> list[str]:
    return [
        row.word
        for row in words.select("word", score.alias("rank"))
        .orderBy(desc("rank"), "word")
        .take(n)
    ]


def fit_toxicity(
    sentences: DataFrame, n_landmarks: int = LANDMARKS, cost: float = COST
) -> ToxicityModel:
    """Fit on any number of sentences with `text` and a `label` of 0 or 1. Duplicates and other labels are ignored.

    Spark selects the witnesses and, in each round, mines hard negatives: the clean words that the current model scores
    as most toxic. Only these are collected to the driver, capped at `MAX_WITNESSES` and `NEGATIVES_PER_ROUND`. Ties are
    broken lexicographically, so results are deterministic.
    """
    bags = repartition_across_cores(
        sentences.filter(col("label").isin(0, 1)).select("text", "label").distinct()
    )
    bags = store(
        bags.select(
            xxhash64("text").alias("sentence"),
            "label",
            _words(col("text")).alias("words"),
        )
    )
    clean = (
        bags.filter(col("label") == 0)
        .select(explode("words").alias("word"))
        .groupBy("word")
        .count()
    )
    clean = store(repartition_across_cores(clean))

    scored = _find_indicative_words(bags, bags.filter(col("label") == 1))
    scored = scored.groupBy("sentence", "word").agg(F.sum("evidence").alias("evidence"))
    candidates = scored.groupBy("sentence").agg(
        F.max(struct("evidence", "word"))["word"].alias("word")
    )
    candidates = (
        candidates.groupBy("word")
        .agg(count("*").alias("n"))
        .join(clean, "word", "left")
    )
    candidates = candidates.filter(col("n") > coalesce("count", lit(0))).orderBy(
        desc("n"), "word"
    )
    witnesses = {row.word: row.n for row in candidates.take(MAX_WITNESSES)}
    if not witnesses:
        return ToxicityModel(None)

    variants = list(
        dict.fromkeys(
            variant for word in witnesses for variant in _insertion_variants(word)
        )
    )[:MAX_WITNESSES]
    positives = [*witnesses, *variants]
    positive_weights = np.concatenate(
        [np.sqrt(list(witnesses.values())), np.full(len(variants), 0.1)]
    )
    negatives, model = {}, ToxicityModel(None)
    for _ in range(ROUNDS):
        hardness = model.score(col("word")) if model.machine else col("count")
        negatives |= dict.fromkeys(
            word
            for word in _top_words(clean, hardness, NEGATIVES_PER_ROUND)
            if word not in witnesses
        )
        hard_negatives = list(negatives)
        if model.machine:
            hard_negatives = [
                hard_negatives[i]
                for i in np.argsort(
                    -model.machine.margins(hard_negatives), kind="stable"
                )
            ]
        labels = np.repeat([1.0, -1.0], [len(positives), len(hard_negatives)])
        costs = cost * np.concatenate([positive_weights, np.ones(len(hard_negatives))])
        landmarks = (list(witnesses)[: n_landmarks // 2] + hard_negatives)[:n_landmarks]
        model = ToxicityModel(
            fit_svm(positives + hard_negatives, labels, costs, landmarks)
        )
    return model


def _fit_calibration(model: ToxicityModel, train_df: DataFrame) -> np.ndarray:
    """Fit a logistic regression on document features by Newton's method, regularised towards `DEFAULT_CALIBRATION`."""
    n_features = len(DEFAULT_CALIBRATION)

    def to_feature_lists(texts: pa.Array) -> pa.Array:
        return list_array(
            np.arange(len(texts) + 1) * n_features, model.summaries(texts).ravel()
        )

    summaries = apply_model(to_feature_lists, col("text"), "array<double>").alias(
        "summary"
    )
    examples = train_df.select("doc_id", "label", summaries).toArrow().sort_by("doc_id")
    features = pc.list_flatten(examples["summary"]).to_numpy().reshape(-1, n_features)
    labels = examples["label"].to_numpy()
    coefficients = np.array(DEFAULT_CALIBRATION)
    for _ in range(CALIBRATION_STEPS):
        probabilities = _logistic(features @ coefficients)
        hessian = (
            np.eye(n_features)
            + features.T * (probabilities * (1 - probabilities)) @ features
        )
        step = np.linalg.solve(
            hessian,
            features.T @ (labels - probabilities) + DEFAULT_CALIBRATION - coefficients,
        )
        coefficients += step / max(1, np.abs(features @ step).max())
    return coefficients


def fit_on_documents(
    docs: DataFrame, labels: DataFrame, max_documents: int = MAX_DOCUMENTS
) -> ToxicityModel:
    """Fit the SVM on sentences from at most `max_documents` labelled documents, then calibrate on those documents."""
    train_df = sample_training_documents(docs, labels, max_documents)
    model = fit_toxicity(label_sentences(train_df))
    return (
        ToxicityModel(model.machine, _fit_calibration(model, train_df))
        if model.machine
        else model
    )
