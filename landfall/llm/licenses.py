"""Licence detection with a paragraph classifier, confirmed by template matching.

The classifier is a sparse multinomial logistic regression over a paragraph's unigrams and bigrams, and includes an
``unknown`` class. Probabilities are calibrated on held-out examples using temperature scaling and a logit offset for
that class. A prediction is confirmed only if the paragraph also contains most of one of the family's templates.

Everything uses the DataFrame API. Scoring is a broadcast join with the weights table, so only in-vocabulary n-grams
are shuffled.
"""

import random
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_max,
    array_position,
    array_sort,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    element_at,
    exp,
    explode,
    get,
    lit,
    log,
    lower,
    pmod,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from landfall.frames import small_frame
from landfall.functions.columns import quoted_col
from landfall.llm import license_templates
from landfall.llm.rows import bounded_sample, document_key, store, text_or_empty

UNKNOWN = "unknown"
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.7
MAX_BACKGROUND_EXAMPLES = 1000

# Split on blank lines and on line breaks that follow the end of a sentence, so hard-wrapped notices stay intact.
_PARAGRAPH_BREAK_PATTERN = r"\n(?:\s*\n|(?<=[.!?]\n)|(?<=[.!?]\r\n))"
# Skip numeric tokens: a version or a year does not change the family.
_WORD_PATTERN = r"\p{L}[\p{L}0-9]*+"
_LICENSE_KEYWORD_PATTERN = (
    r"(?i)licen[cs]|rights|public domain|permi[st]|prohibited|\bcc[ 0-]|gpl"
)
# English stop words. N-grams made up entirely of these are excluded from the vocabulary.
_STOP_WORDS = "a an and are as at be by for has in is it me no of on or that the this to was with".split()
_EXAMPLES_PER_FAMILY = 120
_HOLDOUT_INTERVAL = 5


@dataclass(frozen=True)
class LicenseModel:
    """A trained licence classifier and its templates. Class 0 is ``unknown``.

    ``weights`` has columns ``gram`` and ``weights`` (one per class); ``templates`` has ``family`` and
    ``template_grams``. The size of both tables is bounded by the template text, regardless of the corpus.
    """

    classes: list[str]
    intercepts: list[float]
    weights: DataFrame
    templates: DataFrame
    temperature: float = 1.0
    unknown_offset: float = 0.0


def train_license_model(
    spark: SparkSession,
    background_df: DataFrame | None = None,
    *,
    text_column: str = "text",
    templates: Sequence[tuple[str, str]] | None = None,
    max_background: int = MAX_BACKGROUND_EXAMPLES,
) -> LicenseModel:
    """Train the classifier on augmented copies of ``(family, text)`` templates, by default the built-in ones.

    The unknown class is trained on hard negatives, random template words, and up to ``max_background`` paragraphs
    from ``background_df`` that contain no licence keywords.
    """
    templates = list(templates or license_templates.templates())
    classes = [UNKNOWN, *sorted({family for family, _ in templates})]
    seed_texts = [
        *templates,
        *((UNKNOWN, text) for text in license_templates.HARD_NEGATIVES),
    ]
    seed_rows = [(key, *row) for key, row in enumerate(seed_texts)]
    seed_rows = small_frame(spark, seed_rows, "key long, family string, text string")
    ngrams_df = _explode_ngrams(seed_rows).filter(
        ~(col("word").isin(_STOP_WORDS) & col("last_word").isin(_STOP_WORDS))
    )
    bigrams = collect_set(when(col("is_pair"), col("gram"))).alias("pairs")
    seed_ngrams = (
        ngrams_df.groupBy("key", "family")
        .agg(collect_set("gram").alias("grams"), bigrams)
        .collect()
    )
    vocabulary = sorted({ngram for row in seed_ngrams for ngram in row.grams})
    template_ngrams = [
        (row.family, row.pairs or row.grams)
        for row in seed_ngrams
        if row.family != UNKNOWN
    ]

    synthetic_rows = [
        (key, classes.index(family), text)
        for key, (family, text) in enumerate(_generate_examples(templates))
    ]
    examples_df = small_frame(spark, synthetic_rows, "key long, label int, text string")
    if background_df is not None:
        examples_df = examples_df.union(
            _sample_background(background_df, text_column, max_background)
        )
    examples_df = (
        _explode_ngrams(examples_df, keep_empty=True)
        .groupBy("key", "label")
        .agg(collect_set("gram").alias("grams"))
    )
    # The dataset is small, and a single sorted partition makes the fit fast and deterministic.
    examples_df = store(examples_df.repartition(1).sortWithinPartitions("key")).rows
    is_holdout = pmod(xxhash64("key"), lit(_HOLDOUT_INTERVAL)) == 0

    vectorizer = CountVectorizerModel.from_vocabulary(
        list(map(str, vocabulary)), "terms", "features", binary=True
    )
    terms = col("grams").cast("array<string>")
    train_df = vectorizer.transform(
        examples_df.filter(~is_holdout).withColumn("terms", terms)
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=2e-4, standardization=False, maxIter=30
    )
    lr_model = estimator.fit(train_df)
    weights = zip(
        vocabulary, lr_model.coefficientMatrix.toArray().T.tolist(), strict=True
    )
    model = LicenseModel(
        classes,
        lr_model.interceptVector.toArray().tolist(),
        small_frame(spark, weights, "gram long, weights array<double>"),
        small_frame(
            spark, template_ngrams, "family string, template_grams array<long>"
        ),
    )
    holdout_df = examples_df.filter(is_holdout).select(
        "key", "label", explode("grams").alias("gram")
    )
    return _calibrate(model, _compute_logits(holdout_df, ["key", "label"], model))


def scan_licenses(
    documents_df: DataFrame,
    model: LicenseModel,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return ``doc_id``, ``license``, ``families`` and ``findings`` for each input row. Other columns are ignored.

    ``findings`` lists each ``paragraph`` (zero-based) whose predicted class is a ``family`` with a ``probability`` of
    at least ``min_probability``. Its ``similarity`` is the highest fraction of a template's bigrams found in the
    paragraph, across that family's templates, and it is ``confirmed`` if that is at least ``min_similarity``.

    ``families`` is the sorted list of confirmed families. ``license`` is the most probable one (ties go to the last
    alphabetically), or ``unknown`` if there are none. A null or empty text has no findings. Rows with duplicate or
    null ids are each classified on their own text.
    """
    key = document_key(id_column, text_column).alias("key")
    paragraphs_df = documents_df.select(
        key, text_or_empty(text_column).alias("text")
    ).select("key", _explode_paragraphs(col("text")))
    scored_df = _compute_logits(
        _explode_ngrams(paragraphs_df), ["key", "paragraph"], model
    )
    scored_df = scored_df.withColumn(
        "odds",
        _unnormalised_probabilities(
            col("logits"), lit(model.temperature), lit(model.unknown_offset)
        ),
    )
    predicted_class = element_at(
        lit(model.classes), array_position("odds", array_max("odds")).cast("int")
    )
    predictions_df = scored_df.withColumns(
        {
            "family": predicted_class,
            "probability": array_max("odds") / _array_sum("odds"),
        }
    )
    predictions_df = predictions_df.filter(col("probability") >= min_probability)

    containment = size(array_intersect("template_grams", "grams")) / size(
        "template_grams"
    )
    candidates_df = predictions_df.join(broadcast(model.templates), "family")
    findings_df = candidates_df.groupBy(
        "key", "paragraph", "family", "probability"
    ).agg(F.max(containment).alias("similarity"))
    findings_df = findings_df.withColumn(
        "confirmed", col("similarity") >= min_similarity
    )
    is_confirmed = col("confirmed")
    per_document_df = findings_df.groupBy("key").agg(
        F.max(when(is_confirmed, struct("probability", "family")))["family"].alias(
            "license"
        ),
        array_sort(collect_set(when(is_confirmed, col("family")))).alias("families"),
        array_sort(collect_list(struct(*findings_df.columns[1:]))).alias("findings"),
    )
    result_df = documents_df.select(key, quoted_col(id_column).alias("doc_id")).join(
        per_document_df, "key", "left"
    )
    defaults = {"license": lit(UNKNOWN), "families": array(), "findings": array()}
    return result_df.select(
        "doc_id",
        *(coalesce(name, default).alias(name) for name, default in defaults.items()),
    )


def _explode_paragraphs(text: Column) -> Column:
    return posexplode(split(text, _PARAGRAPH_BREAK_PATTERN)).alias("paragraph", "text")


def _explode_ngrams(texts_df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Explode ``text`` into one row per unigram and bigram, with ``word``, ``last_word`` and the hashed ``gram``."""
    other_columns = [name for name in texts_df.columns if name != "text"]
    normalised_text = F.replace(lower("text"), lit("licenc"), lit("licens"))
    tokenised_df = texts_df.select(
        *other_columns,
        regexp_extract_all(normalised_text, lit(_WORD_PATTERN), 0).alias("words"),
    )
    # posexplode_outer stops the optimizer from adding an empty-array filter, which would tokenise each text twice.
    words_df = tokenised_df.select(
        "*", posexplode_outer("words").alias("position", "word")
    )
    bigrams_df = words_df.select(
        *other_columns, "word", get("words", col("position") + 1).alias("next_word")
    )
    exploded_df = bigrams_df.withColumn("is_pair", explode(lit([False, True])))
    last_word = when(col("is_pair"), col("next_word")).otherwise(col("word"))
    ngram_hash = xxhash64("word", when(col("is_pair"), col("next_word")))
    ngrams_df = exploded_df.select(
        *other_columns,
        "word",
        last_word.alias("last_word"),
        "is_pair",
        ngram_hash.alias("gram"),
    )
    return ngrams_df if keep_empty else ngrams_df.filter(col("last_word").isNotNull())


def _compute_logits(
    ngrams_df: DataFrame, keys: Sequence[str], model: LicenseModel
) -> DataFrame:
    """Return in-vocabulary ``grams`` and ``logits`` per key. Keys with no such n-gram are dropped as unknown."""
    weights_df = broadcast(model.weights)
    in_vocab_df = ngrams_df.join(weights_df.select("gram"), "gram", "left_semi")
    ngram_sets_df = in_vocab_df.groupBy(*keys).agg(collect_set("gram").alias("set"))
    weighted_df = ngram_sets_df.select(
        *keys, explode(array_sort("set")).alias("gram")
    ).join(weights_df, "gram")
    logits = (
        F.sum(col("weights")[index]) + intercept
        for index, intercept in enumerate(model.intercepts)
    )
    return weighted_df.groupBy(*keys).agg(
        collect_list("gram").alias("grams"), array(*logits).alias("logits")
    )


def _unnormalised_probabilities(
    logits: Column, temperature: Column, unknown_offset: Column
) -> Column:
    """Return the calibrated class probabilities before normalisation."""

    def exponentiate(logit: Column, index: Column) -> Column:
        return exp(
            (logit + when(index == 0, unknown_offset).otherwise(0) - array_max(logits))
            / temperature
        )

    return transform(logits, exponentiate)


def _array_sum(column: str) -> Column:
    return aggregate(column, lit(0.0), lambda acc, x: acc + x)


def _calibrate(model: LicenseModel, holdout_df: DataFrame) -> LicenseModel:
    """Return the model with the temperature and offset that minimise holdout log loss, found by grid search."""
    grid_df = holdout_df.withColumn(
        "temperature", explode(lit([2 ** (step / 4) for step in range(-6, 7)]))
    )
    grid_df = grid_df.withColumn(
        "offset", explode(lit([step / 2 for step in range(-6, 7)]))
    )
    grid_df = grid_df.withColumn(
        "odds",
        _unnormalised_probabilities(col("logits"), col("temperature"), col("offset")),
    )
    losses_df = grid_df.groupBy("temperature", "offset").agg(
        avg(-log(get("odds", col("label")) / _array_sum("odds")))
    )
    temperature, offset, _ = min(
        sorted(losses_df.collect()), key=lambda row: row[2], default=(1.0, 0.0, None)
    )
    return replace(model, temperature=temperature, unknown_offset=offset)


def _generate_examples(
    templates: Sequence[tuple[str, str]],
) -> Iterator[tuple[str, str]]:
    """Yield synthetic ``(family, text)`` training examples.

    Templates are augmented with word dropout and distractor sentences. Hard negatives and random template words are
    labelled unknown.
    """
    rng = random.Random(0)
    hard_negatives = license_templates.HARD_NEGATIVES
    all_words = [word for _, text in templates for word in text.split()]

    def augment(text: str) -> str:
        noisy_text = " ".join(word for word in text.split() if rng.random() > 0.04)
        return (
            f"{rng.choice(hard_negatives)} {noisy_text}"
            if rng.random() < 0.3
            else noisy_text
        )

    for family in sorted({family for family, _ in templates}):
        texts = [
            text for template_family, text in templates if template_family == family
        ]
        for i in range(max(_EXAMPLES_PER_FAMILY, len(texts))):
            yield family, augment(texts[i % len(texts)])
    for _ in range(3 * _EXAMPLES_PER_FAMILY):
        yield UNKNOWN, augment(rng.choice(hard_negatives))
        yield UNKNOWN, " ".join(rng.choices(all_words, k=rng.randrange(6)))


def _sample_background(
    documents_df: DataFrame, text_column: str, max_rows: int
) -> DataFrame:
    texts_df = bounded_sample(
        documents_df.select(text_or_empty(text_column).alias("text")),
        col("text"),
        max_rows,
    )
    negatives_df = texts_df.select(_explode_paragraphs(col("text"))).filter(
        ~col("text").rlike(_LICENSE_KEYWORD_PATTERN)
    )
    return (
        negatives_df.select(xxhash64("text").alias("key"), lit(0), "text")
        .orderBy("key")
        .limit(max_rows)
    )
