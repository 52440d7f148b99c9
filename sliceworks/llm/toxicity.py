"""Toxicity scores from gradient-boosted trees over a few dense features, calibrated by isotonic regression."""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    pmod,
    struct,
    xxhash64,
)

from sliceworks.llm.batches import (
    Columns,
    TextSegments,
    to_byte_buffer,
    map_texts,
    matches_regex,
)
from sliceworks.llm.documents import uniform_hash_by_id, named, text_or_empty
from sliceworks.llm.lexicon import MIN_STRENGTH, Lexicon, fit_lexicons, plain
from sliceworks.workspace import ScratchScope

MAX_TRAINING_ROWS = 30_000
"""Maximum number of labelled documents used to fit the lexicon, the trees and the calibrator."""

# Second-person pronouns in English, German, French and Spanish, as normalised by ``lexicon.plain``.
SECOND_PERSON_PRONOUNS = (
    *("you", "your", "yours", "yourself", "youre", "u", "ur"),
    *("du", "dich", "dir", "dein", "deine", "euch"),
    *("tu", "toi", "ton", "tes", "vous", "votre"),
    *("tú", "te", "tus", "usted", "ustedes", "vosotros"),
)

# Common insults in the same languages. These help with few labels, as the lexicon needs several examples per word.
INSULTS = (
    *(
        "asshole",
        "bastard",
        "bitch",
        "cretin",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
    ),
    *("pathetic", "scum", "stupid", "trash", "worthless"),
    *(
        "abschaum",
        "arschloch",
        "depp",
        "dummkopf",
        "miststück",
        "trottel",
        "versager",
        "vollidiot",
    ),
    *(
        "abruti",
        "connard",
        "crétin",
        "débile",
        "imbécile",
        "ordure",
        "salaud",
        "salope",
    ),
    *(
        "basura",
        "cabrón",
        "escoria",
        "estúpido",
        "gilipollas",
        "idiota",
        "imbécil",
        "pendejo",
    ),
)

_N_FOLDS = 5
_CALIBRATION_FOLD = 0
_N_TREES = 20
_TREE_DEPTH = 3
_LEARNING_RATE = 0.3
_TRAINING_TASKS = 4
# Lexicon matches are counted at or above each of these strength thresholds.
_STRENGTH_TIERS = (MIN_STRENGTH, 0.55, 0.75, 0.9)
_CONTEXT_WINDOW_WORDS = 4
# Matches digits or symbols between letters, letters split by separators, or a repeated vowel.
_OBFUSCATION_PATTERN = r"\pL[0-9@$*#!]+\pL|^(\pL[._-]){2,}\pL|aaa|eee|iii|ooo|uuu"


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and calibrated ``trees``. Falls back to ``base_rate`` if the training data lacks either class."""

    base_rate: float
    lexicon: Lexicon | None = None
    trees: PipelineModel | None = None

    def score(
        self, docs: DataFrame, keep_columns: Sequence[str] = ("doc_id",)
    ) -> DataFrame:
        """Return ``keep_columns`` and ``score``, each row's probability of being toxic based only on its text.

        Null text is scored as empty text, with all features 0. Texts are never truncated, and identical texts get
        the same score. Duplicate rows and rows with a null id are scored normally. Other columns are ignored, and
        a passthrough column named ``score`` is replaced. Does not shuffle.
        """
        passthrough_columns = [
            named(name) for name in keep_columns if name.lower() != "score"
        ]
        if self.trees is None:
            return docs.select(*passthrough_columns, lit(self.base_rate).alias("score"))
        input_df = docs.select(struct(*passthrough_columns).alias("row"), "text")
        return self.trees.transform(
            _with_features(input_df, self.lexicon, ["row"])
        ).select("row.*", "score")

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory so it can be applied to unlabelled corpora."""
        lexicon = (
            (self.lexicon.terms.to_pylist(), self.lexicon.strengths.tolist())
            if self.trees
            else (None, None)
        )
        schema = "base_rate double, terms array<string>, strengths array<double>"
        spark.createDataFrame(
            [(float(self.base_rate), *lexicon)], schema
        ).write.parquet(f"{path}/lexicon")
        if self.trees:
            self.trees.save(f"{path}/trees")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        """Load a model written by :meth:`save`."""
        base_rate, terms, strengths = spark.read.parquet(f"{path}/lexicon").first()
        if terms is None:
            return cls(base_rate)
        lexicon = Lexicon(pa.array(terms, pa.string()), np.array(strengths))
        return cls(base_rate, lexicon, PipelineModel.load(f"{path}/trees"))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on up to ``max_rows`` documents, sampled by id hash, using the ``toxic`` column of ``labels``.

    Null labels and labels with no matching document are ignored. Texts are deduplicated and treated as toxic if
    any of their labels is. The trees are trained on four folds and calibrated on the fifth. If either split would
    be missing a class, both steps use all rows.
    """
    with ScratchScope(docs.sparkSession) as scratch:
        examples = scratch.table(
            _sample_training_examples(docs, labels, max_rows, scratch)
        )
        split_counts = (
            examples.groupBy("label", col("fold") == _CALIBRATION_FOLD)
            .count()
            .collect()
        )
        n_rows = sum(n for *_, n in split_counts)
        base_rate = sum(label * n for label, _, n in split_counts) / max(n_rows, 1)
        if base_rate in (0, 1):
            return ToxicityModel(base_rate)

        lexicon, out_of_fold_lexicons = fit_lexicons(examples, _N_FOLDS)
        features_df = _with_features(
            examples.limit(0), lexicon, ["text_hash", "fold", "label"]
        )
        for fold, fold_lexicon in enumerate(out_of_fold_lexicons):
            fold_df = examples.filter(col("fold") == fold)
            features_df = features_df.union(
                _with_features(fold_df, fold_lexicon, ["text_hash", "fold", "label"])
            )
        # Boosting runs many small jobs, so it is fastest with few partitions. Sorting makes the fit deterministic.
        features_df = (
            scratch.table(features_df)
            .repartition(_TRAINING_TASKS, "text_hash")
            .sortWithinPartitions("text_hash")
        )
        train_df = calibration_df = features_df.coalesce(_TRAINING_TASKS)
        if len(split_counts) == 4:
            is_calibration = col("fold") == _CALIBRATION_FOLD
            train_df, calibration_df = train_df.filter(
                ~is_calibration
            ), calibration_df.filter(is_calibration)

        booster = GBTClassifier(
            maxIter=_N_TREES,
            maxDepth=_TREE_DEPTH,
            stepSize=_LEARNING_RATE,
            maxBins=128,
            seed=0,
        )
        trees = booster.fit(train_df)
        calibrator = IsotonicRegression(
            featuresCol="rawPrediction", featureIndex=1, predictionCol="score"
        )
        return ToxicityModel(
            base_rate,
            lexicon,
            PipelineModel([trees, calibrator.fit(trees.transform(calibration_df))]),
        )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, max_rows: int, scratch: ScratchScope
) -> DataFrame:
    labelled = labels.filter(isnotnull("toxic")).select(
        "doc_id", (col("toxic").cast("int") > 0).alias("toxic")
    )
    labelled = labelled.groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    labelled, n_labelled = scratch.counted_table(
        labelled.join(docs.select("doc_id"), "doc_id", "left_semi")
    )
    sampled = (
        labelled.filter(uniform_hash_by_id() * n_labelled < 2 * max_rows)
        .orderBy(uniform_hash_by_id())
        .limit(max_rows)
    )
    # Broadcast the sample to avoid shuffling the corpus. The limit bounds the broadcast size.
    texts = docs.select("doc_id", "text").join(broadcast(sampled), "doc_id")
    deduplicated = texts.groupBy(make_valid_utf8(text_or_empty()).alias("text")).agg(
        F.max("label").alias("label")
    )
    hashed = deduplicated.withColumn("text_hash", xxhash64("text"))
    return hashed.withColumn("fold", pmod("text_hash", lit(_N_FOLDS)))


def _with_features(
    df: DataFrame, lexicon: Lexicon, keep_columns: Sequence[str]
) -> DataFrame:
    def featurize_batch(texts: pa.StringArray) -> Columns:
        matrix = np.column_stack(
            list(extract_dense_features(texts, lexicon).values())
        ).astype(np.float64)
        return [
            pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * matrix.shape[1], matrix.ravel()
            )
        ]

    return map_texts(
        df, featurize_batch, "features array<double>", keep_columns
    ).withColumn("features", array_to_vector("features"))


def extract_dense_features(
    texts: pa.StringArray, lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute the classifier's input features for each text, keyed by feature name."""
    words = TextSegments.words(texts)
    normalised_words = plain(words.vocabulary)
    n_words = np.maximum(words.counts, 1)
    strength = lexicon.strength_of(normalised_words)[words.codes]
    features = {
        "n_words": words.counts,
        "top_strength": words.per_text(strength, np.maximum),
    }
    for tier in _STRENGTH_TIERS:
        features[f"lexicon_density_{tier}"] = words.per_text(strength >= tier) / n_words
        features[f"lexicon_words_{tier}"] = words.distinct(strength >= tier)

    is_insult = np.asarray(
        pc.is_in(
            normalised_words, pa.array([*INSULTS, *(f"{word}s" for word in INSULTS)])
        )
    )[words.codes]
    features |= {
        "insult_density": words.per_text(is_insult) / n_words,
        "insult_words": words.distinct(is_insult),
    }

    strength = np.maximum(strength, is_insult)
    is_second_person = np.asarray(
        pc.is_in(normalised_words, pa.array(SECOND_PERSON_PRONOUNS))
    )[words.codes]
    hits = np.flatnonzero(strength)
    proximity = np.zeros(len(strength))
    for offset in (
        *range(-_CONTEXT_WINDOW_WORDS, 0),
        *range(1, _CONTEXT_WINDOW_WORDS + 1),
    ):
        nearby = hits[(hits + offset >= 0) & (hits + offset < len(strength))]
        nearby = nearby[
            is_second_person[nearby + offset]
            & (words.owner[nearby + offset] == words.owner[nearby])
        ]
        proximity[nearby] = np.maximum(
            proximity[nearby], strength[nearby] / abs(offset)
        )
    is_all_caps = pc.and_(
        pc.utf8_is_upper(words.vocabulary),
        pc.greater(pc.utf8_length(normalised_words), 1),
    )
    return features | {
        "second_person_rate": words.per_text(is_second_person) / n_words,
        "second_person_proximity": words.per_text(proximity, np.maximum),
        "capital_rate": _byte_fraction(texts, string.ascii_uppercase),
        "shouted_word_rate": words.total(is_all_caps) / n_words,
        "punctuation_rate": _byte_fraction(texts, string.punctuation),
        "exclamation_rate": _byte_fraction(texts, "!?"),
        "obfuscation_rate": words.total(
            matches_regex(words.vocabulary, _OBFUSCATION_PATTERN)
        )
        / n_words,
    }


def _byte_fraction(texts: pa.StringArray, characters: str) -> np.ndarray:
    data, offsets = to_byte_buffer(texts)
    is_target_byte = np.isin(np.arange(256), list(characters.encode()))
    match_positions = np.flatnonzero(is_target_byte.take(data))
    return np.diff(np.searchsorted(match_positions, offsets)) / np.maximum(
        np.diff(offsets), 1
    )
