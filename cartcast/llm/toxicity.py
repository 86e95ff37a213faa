"""Toxicity scoring with gradient-boosted trees over a few dense features, plus isotonic calibration.

The features are lexicon densities, proximity of lexicon terms to second-person words, capitalisation, punctuation
and obfuscated spellings. Besides a short list of insults, the lexicon contains words and prefixes learnt from the
training examples, which is how it covers other languages. Training features use out-of-fold lexicon weights to
avoid target leakage, so the lexicon behaves in training as it will on unseen text.
"""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm.corpus import document_texts, labelled_sample
from cartcast.session import materialize, create_small_df

# Common English insults and profanity.
INSULTS = (
    "asshole bastard bitch bullshit cretin dumb dumbass fuck fucking idiot idiots imbecile jerk loser losers moron "
    "morons scum scumbag shit stupid"
).split()

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine euch tu toi vous votre tú usted ustedes".split()

# Leetspeak characters and the letters they map to.
LEETSPEAK_TRANSLATION = ("013457@$!", "oieastasi")

# Patterns counted in the raw text, then normalised by word count.
SURFACE_PATTERNS = {
    "capitals": r"\p{Lu}{3,}+",
    "exclamations": r"[!?]++",
    "punctuation_runs": r"\p{Punct}{3,}+",
    "disguised_letters": r"[0-9@$*!](?<=\p{L}.)[0-9@$*!]{0,2}\p{L}",
    "spaced_letters": r"[.*_-]\p{L}[.*_-]\p{L}[.*_-]",
}

LEXICONS = ("listed", "word", "stem")
STEM_LENGTHS = (4, 5, 6, 7)
MAX_TERM_CHARS = 40
PROXIMITY_WINDOW_WORDS = 4
FOLDS = 4
CALIBRATION_FOLD = 0
EXAMPLES_PER_TASK = 10_000

# Weight of the uncalibrated probability in the final score. It breaks ties introduced by calibration.
TIE_BREAK = 0.01


@dataclass(frozen=True)
class ToxicityTrainingSettings:
    """`max_examples` caps the labelled sample; `lexicon_size` caps the learnt terms, which are broadcast."""

    max_examples: int = 20_000
    lexicon_size: int = 20_000
    min_term_weight: float = 0.15
    trees: int = 30
    depth: int = 3
    seed: int = 0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. If training lacked either class, `trees` is None and every score is `base_rate`."""

    lexicon: DataFrame
    base_rate: float
    trees: GBTClassificationModel | None = None
    calibration: IsotonicRegressionModel | None = None

    def score(self, docs: DataFrame) -> DataFrame:
        """Return `doc_id` and `score`, the probability that the text is toxic.

        The score depends only on the document's full text. Null text is treated as empty and scored with
        all-zero features. Rows are selected by `document_texts`; empty input returns no rows.
        """
        texts = document_texts(docs)
        if self.trees is None:
            return texts.select("doc_id", F.lit(self.base_rate).alias("score"))
        raw_scores = _with_raw_score(
            self.trees,
            dense_features(texts.withColumn("fold", F.lit(FOLDS)), self.lexicon),
        )
        score = (1 - TIE_BREAK) * F.col("calibrated") + TIE_BREAK * F.col("raw")
        return self.calibration.transform(raw_scores).select(
            "doc_id", score.alias("score")
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicityTrainingSettings = ToxicityTrainingSettings(),
) -> ToxicityModel:
    """Fit on the deduplicated `labelled_sample` of `labels.toxic`, holding out one fold for calibration."""
    spark = docs.sparkSession
    examples = materialize(
        labelled_sample(docs, labels, "toxic", settings.max_examples)
        .groupBy("text", "label")
        .agg(F.min("doc_id").alias("doc_id"))
        .withColumn("fold", F.pmod(F.xxhash64("text"), F.lit(FOLDS)).cast("int"))
    )
    class_counts = {
        (fold, label): count
        for fold, label, count in examples.groupBy("fold", "label").count().collect()
    }
    n_examples = sum(class_counts.values())
    base_rate = sum(label * count for (_, label), count in class_counts.items()) / max(
        n_examples, 1
    )
    if len({label for fold, label in class_counts if fold != CALIBRATION_FOLD}) < 2:
        return ToxicityModel(_builtin_lexicon(spark), base_rate)

    lexicon = materialize(
        _learn_terms(examples, base_rate, settings).unionByName(_builtin_lexicon(spark))
    )
    features = dense_features(examples, lexicon).join(
        examples.select("doc_id", "label", "fold"), "doc_id"
    )
    # Deterministic partitioning and ordering make MLlib choose the same split points on any cluster.
    features = features.repartition(1 + n_examples // EXAMPLES_PER_TASK, "doc_id")
    features = materialize(features.sortWithinPartitions("doc_id"))
    is_calibration_fold = F.col("fold") == CALIBRATION_FOLD
    classifier = GBTClassifier(
        maxIter=settings.trees, maxDepth=settings.depth, maxBins=128, seed=settings.seed
    )
    gbt_model = classifier.fit(features.filter(~is_calibration_fold))
    endpoints = create_small_df(
        spark, [(0.0, 0.0), (1.0, 1.0)], "raw double, label double"
    )
    holdout = (
        _with_raw_score(gbt_model, features.filter(is_calibration_fold))
        .select("raw", "label")
        .union(endpoints)
    )
    calibration = IsotonicRegression(featuresCol="raw", predictionCol="calibrated").fit(
        holdout
    )
    return ToxicityModel(lexicon, base_rate, gbt_model, calibration)


def _with_raw_score(
    gbt_model: GBTClassificationModel, features: DataFrame
) -> DataFrame:
    return gbt_model.transform(features).withColumn(
        "raw", vector_to_array(F.col("probability"))[1]
    )


def normalise_words(text: Column) -> Column:
    """Split text into lowercase, deobfuscated words: "1d10t" and "iiidiot" both become "idiot"."""
    cleaned = F.regexp_replace(
        F.lower(text), r"[^\p{L}\p{M}0-9 @$!]++|[@$!]{3,}+|[@$!]++(?!\p{L})", " "
    )
    return F.split(
        F.regexp_replace(
            F.translate(cleaned, *LEETSPEAK_TRANSLATION), r"( ) ++|(.)\2{2,}+", "$1$2"
        ),
        " ",
    )


def _word_and_prefixes(word: Column) -> Column:
    """Return the word and its hyphen-terminated prefixes. A prefix is null unless the word is longer than it."""
    stems = [
        F.when(F.length(word) > size, F.concat(F.left(word, F.lit(size)), F.lit("-")))
        for size in STEM_LENGTHS
    ]
    return F.array(word, *stems)


def _builtin_lexicon(spark: SparkSession) -> DataFrame:
    word_lists = {"listed": INSULTS, "second_person": SECOND_PERSON}
    terms = [
        (term, name, [1.0] * (FOLDS + 1))
        for name, words in word_lists.items()
        for term in words
    ]
    return create_small_df(
        spark, terms, "term string, lexicon string, weights array<double>"
    )


def _learn_terms(
    examples: DataFrame, base_rate: float, settings: ToxicityTrainingSettings
) -> DataFrame:
    """Learn terms that predict toxicity. `weights` holds each fold's out-of-fold weight, then the all-folds weight."""
    terms = F.array_distinct(
        F.flatten(
            F.transform(
                F.array_distinct(normalise_words(F.col("text"))), _word_and_prefixes
            )
        )
    )

    def out_of_fold_weight(held_out_fold: int) -> Column:
        is_training = F.col("fold") != held_out_fold
        toxic_rate = _wilson_lower_bound(
            F.count_if(is_training & (F.col("label") == 1)), F.count_if(is_training)
        )
        excess_rate = (toxic_rate - base_rate) / (1 - base_rate)
        return F.when(excess_rate >= settings.min_term_weight, excess_rate).otherwise(
            0.0
        )

    return (
        examples.select("fold", "label", F.explode(terms).alias("term"))
        .filter(F.length("term").between(1, MAX_TERM_CHARS))
        .groupBy("term")
        .agg(F.array(*map(out_of_fold_weight, range(FOLDS + 1))).alias("weights"))
        .filter(F.array_max("weights") > 0)
        .orderBy(F.array_max("weights").desc(), "term")
        .limit(settings.lexicon_size)
        .withColumn(
            "lexicon", F.when(F.col("term").endswith("-"), "stem").otherwise("word")
        )
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the lower bound of the Wilson score interval with z = 2."""
    spread = F.sqrt(successes * (trials - successes) / F.greatest(trials, F.lit(1)) + 1)
    return (successes + 2 - 2 * spread) / (trials + 4)


def dense_features(texts: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Compute named feature columns and a `features` vector for each row of `texts` (`doc_id`, `text`, `fold`).

    Totals are normalised by word count so that length alone does not raise a text's score.
    """
    weight = F.col("weights")[F.col("fold")]
    is_second_person = F.col("lexicon") == "second_person"
    weights = {name: F.when(F.col("lexicon") == name, weight) for name in LEXICONS}
    weights["any"] = F.when(~is_second_person, weight)
    max_weights = {
        f"{name}_peak": F.max(term_weight) for name, term_weight in weights.items()
    }
    totals = {name: F.sum(term_weight) for name, term_weight in weights.items()}
    totals |= {
        f"{name}_strong": F.sum(term_weight**3) for name, term_weight in weights.items()
    }
    pronoun_positions = F.collect_list(F.when(is_second_person, F.col("position")))
    nearby_positions = F.flatten(
        F.transform(
            pronoun_positions,
            lambda pos: F.sequence(
                pos - PROXIMITY_WINDOW_WORDS, pos + PROXIMITY_WINDOW_WORDS
            ),
        )
    )
    toxic_positions = F.collect_set(F.when(~is_second_person, F.col("position")))
    totals["near_second_person"] = F.size(
        F.array_intersect(toxic_positions, nearby_positions)
    )
    lexicon_stats = (
        texts.select(
            "doc_id",
            "fold",
            F.posexplode(normalise_words(F.col("text"))).alias("position", "word"),
        )
        .withColumn("term", F.explode(_word_and_prefixes(F.col("word"))))
        .join(F.broadcast(lexicon), "term")
        .filter(weight > 0)
        .groupBy("doc_id")
        .agg(
            *[
                F.round(value, 9).alias(name)
                for name, value in (max_weights | totals).items()
            ]
        )
    )
    pattern_counts = [
        F.regexp_count("text", F.lit(pattern)).alias(name)
        for name, pattern in SURFACE_PATTERNS.items()
    ]
    n_words = F.octet_length("text") - F.octet_length(F.replace("text", F.lit(" "))) + 1
    doc_stats = (
        texts.select("doc_id", n_words.alias("n_words"), *pattern_counts)
        .join(lexicon_stats, "doc_id", "left")
        .fillna(0)
    )
    rates = {
        f"{name}_rate": F.col(name) / F.col("n_words")
        for name in [*totals, *SURFACE_PATTERNS]
    }
    vector = array_to_vector(F.array(*max_weights, *rates))
    return doc_stats.withColumns(rates).select(
        "doc_id", *max_weights, *rates, vector.alias("features")
    )
