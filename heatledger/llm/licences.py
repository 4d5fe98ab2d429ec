"""Detect licence notices with a trained paragraph classifier, entirely in Spark.

A multinomial logistic regression over a paragraph's unigrams and bigrams predicts its licence
family, or ``unknown``. Probabilities are calibrated on held-out paragraphs. A prediction is
confirmed if the paragraph also contains most of the bigrams in one of that family's templates.

Paragraphs are split at blank lines and at newlines that follow the end of a sentence, so a
line-wrapped notice stays intact. A paragraph may contain several notices, so each passage that
aligns with a template is also classified and confirmed independently.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from random import Random

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    element_at,
    explode,
    expr,
    greatest,
    lit,
    xxhash64,
)

from heatledger.functions.sql_text import let, literal, named_columns
from heatledger.llm.licence_templates import (
    RIGHTS_RESERVED_NOTICE,
    TEMPLATES,
    UNKNOWN,
    generate_labelled_paragraphs,
)
from heatledger.llm.sampling import sample_excerpts
from heatledger.llm.tables import constant_table, stored
from heatledger.operators.skew import semi_join

_PARAGRAPHS = f"split(text, {literal(r'\n(?:[ \t\r]*+\n|(?<=[.!?]\n|[.!?]\r\n))')})"
_WORDS = f"regexp_extract_all(lower(paragraph), {literal(r'[a-z0-9ß-῿]++')}, 0)"
_BIGRAMS = "transform(words, (word, i) -> concat(word, ' ', get(words, i + 1)))"
_NGRAMS = let("words", _WORDS, f"array_distinct(concat(words, {_BIGRAMS}))")
_DISTINCT_BIGRAMS = let("words", _WORDS, f"array_compact(array_distinct({_BIGRAMS}))")
_TEMPLATE_OVERLAP = "try_divide(size(array_intersect(template, pairs)), size(template))"

# Unlabelled paragraphs with these words might be notices, so they are not used as negatives.
_LEGAL_WORDS = re.compile(
    "(?i)licen[cs]|copyright|rights|permi|public domain|redistribut|cc0"
)
_EXCERPT_CHARACTERS = 400

_LOGIT_SCALES = (0.5, 0.75, 1.0, 1.5, 2.0, 3.0)
_UNKNOWN_SHIFTS = (-2.0, -1.0, 0.0, 1.0, 2.0)


@dataclass(frozen=True)
class LicenceModel:
    """N-gram weights and an intercept for each of ``families``, with ``unknown`` first.

    Calibration scales the logits by ``sharpness`` and adds ``unknown_shift`` to the first logit.
    """

    families: Sequence[str]
    weights: Mapping[str, Sequence[float]]
    intercepts: Sequence[float]
    templates: Mapping[str, Sequence[str]]
    sharpness: float = 1.0
    unknown_shift: float = 0.0


def licence_examples(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_excerpts: int = 2_000,
    n_variants: int = 40,
) -> DataFrame:
    """Build ``paragraph`` and ``family`` training rows from augmented templates and corpus text.

    The corpus text is one short excerpt from each of up to ``max_excerpts`` random documents.
    """
    rng = Random(0)
    plain_texts = [
        excerpt[: rng.randint(10, _EXCERPT_CHARACTERS)]
        for excerpt in sample_excerpts(docs, max_excerpts, _EXCERPT_CHARACTERS)
        if not _LEGAL_WORDS.search(excerpt)
    ]
    examples = generate_labelled_paragraphs(templates, plain_texts, n_variants, rng)
    return constant_table(
        docs.sparkSession, examples, "paragraph string, family string"
    )


def train_licence_model(
    examples: DataFrame, templates: Mapping[str, Sequence[str]] = TEMPLATES
) -> LicenceModel:
    """Fit the classifier on 80% of the labelled paragraphs and calibrate it on the rest.

    The vocabulary is limited to the templates' n-grams, which bounds the model size. Families
    without templates are labelled ``unknown``, and null paragraphs are ignored.
    """
    spark = examples.sparkSession
    families = [UNKNOWN, *templates]
    ngrams = (
        _template_table(spark, templates)
        .selectExpr(f"explode({_NGRAMS})")
        .dropna()
        .distinct()
    )
    vocabulary = sorted(ngram for (ngram,) in ngrams.collect())
    label = greatest(array_position(lit(families), col("family")) - 1, lit(0))
    labelled = (
        examples.select("paragraph", label.cast("int").alias("label"))
        .dropna()
        .distinct()
    )
    labelled = stored(
        labelled.withColumn("draw", xxhash64("paragraph")), "licence-examples"
    )

    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, "grams", "features", binary=True
    )
    training = labelled.filter("draw % 5 != 0").selectExpr(
        "label", f"array_compact({_NGRAMS}) grams"
    )
    fitted = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=40
    ).fit(vectorizer.transform(training))
    if fitted.numClasses != len(families):
        raise ValueError("every family needs labelled paragraphs")
    weights = dict(zip(vocabulary, fitted.coefficientMatrix.toArray().T.tolist()))
    model = LicenceModel(
        families, weights, fitted.interceptVector.toArray().tolist(), templates
    )
    return _calibrate_model(model, labelled.filter("draw % 5 = 0"))


def classify_paragraphs(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Predict the most likely ``family`` of each ``paragraph``, with its ``probability``.

    The remaining columns must uniquely identify a paragraph and are preserved in the output.
    """
    keys = [name for name in paragraphs.columns if name != "paragraph"]
    logits = _calibrated_scores_sql(f"{model.sharpness}D", f"{model.unknown_shift}D")
    return (
        _score_paragraphs(paragraphs, model)
        .selectExpr(*keys, f"{logits} AS logits")
        .selectExpr("*", "array_max(logits) AS top")
        .select(
            *keys,
            element_at(
                lit(model.families), expr("int(array_position(logits, top))")
            ).alias("family"),
            *named_columns(
                probability="1 / aggregate(logits, 0D, (total, x) -> total + exp(x - top))"
            ),
        )
    )


def scan_licences(
    docs: DataFrame,
    model: LicenceModel,
    min_probability: float = 0.5,
    min_overlap: float = 0.6,
) -> DataFrame:
    """Return each row's ``doc_id``, confirmed ``licences`` in document order, and ``notices``.

    A notice is a paragraph or passage that the classifier assigns to a family. It holds the
    zero-based paragraph ``number``, the ``family``, the ``probability``, the ``overlap`` with the
    closest template and whether that overlap ``confirmed`` it. A paragraph yields one notice per
    matched family; null or blank text yields none. Duplicate rows and rows with a null id are
    scanned like any other.
    """
    # Use a content hash as the join key so rows with null or duplicate ids get their own notices.
    texts = docs.selectExpr("doc_id", "xxhash64(doc_id, text) AS row_key", "text")

    def explode_paragraphs(df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "row_key", f"posexplode({_PARAGRAPHS}) AS (number, paragraph)"
        )

    predictions = classify_paragraphs(explode_paragraphs(texts), model)
    is_notice = (col("family") != UNKNOWN) & (col("probability") >= min_probability)
    predictions = stored(predictions.filter(is_notice), "licence-predictions")
    texts_with_notices = semi_join(texts, predictions.select("row_key").distinct())

    templates = _template_table(docs.sparkSession, model.templates)
    templates = templates.selectExpr("family", f"{_DISTINCT_BIGRAMS} AS template")
    paragraph_matches = (
        explode_paragraphs(texts_with_notices)
        .join(predictions, ["row_key", "number"])
        .selectExpr(*predictions.columns, f"{_DISTINCT_BIGRAMS} AS pairs")
        .join(broadcast(templates), "family")
        .groupBy(*predictions.columns)
        .agg(*named_columns(overlap=f"max({_TEMPLATE_OVERLAP})"))
    )
    passages = _extract_candidate_passages(explode_paragraphs(texts), model).filter(
        col("overlap") >= min_overlap
    )
    passage_matches = classify_paragraphs(stored(passages, "licence-passages"), model)
    passage_matches = passage_matches.filter(
        is_notice & (col("family") == col("resembles"))
    )

    # Prefer the paragraph-level match, unless only a passage confirms the family.
    best_match = f"max(struct(overlap >= {min_overlap} confirmed, isnull(place), probability, overlap))"
    notice = "struct(number, family, best.probability, best.overlap, best.confirmed) AS notice"
    notices = (
        paragraph_matches.unionByName(passage_matches, allowMissingColumns=True)
        .groupBy("row_key", "number", "family")
        .agg(*named_columns(best=best_match, place="min(place)"))
        .groupBy("row_key")
        .agg(
            *named_columns(
                notices=f"sort_array(collect_list(struct(number, place, {notice}))).notice"
            )
        )
    )
    confirmed_families = "transform(filter(notices, n -> n.confirmed), n -> n.family)"
    return (
        texts.join(notices, "row_key", "left")
        .selectExpr("doc_id", "ifnull(notices, array()) AS notices")
        .selectExpr(
            "doc_id", f"array_distinct({confirmed_families}) AS licences", "notices"
        )
    )


def _extract_candidate_passages(
    paragraphs: DataFrame, model: LicenceModel
) -> DataFrame:
    """Extract passages by aligning templates with paragraphs on bigrams unique to one family.

    The aligned words become the new ``paragraph``. ``place`` is the anchor bigram's position in the
    original, ``resembles`` is the template's family and ``overlap`` is the bigram overlap with it.
    """
    spark = paragraphs.sparkSession
    ordered_bigrams = let("words", _WORDS, f"array_compact({_BIGRAMS})")
    templates = (
        _template_table(spark, model.templates)
        .selectExpr("*", ordered_bigrams)
        .collect()
    )
    # An adjacent notice overrides "All rights reserved", so match it only at paragraph level.
    anchors = [
        (bigram, family, offset, len(bigrams) + 1, sorted(set(bigrams)))
        for family, text, bigrams in templates
        if text not in RIGHTS_RESERVED_NOTICE
        for offset, bigram in enumerate(bigrams)
        if not any(
            bigram in other_bigrams
            for other_family, _, other_bigrams in templates
            if other_family != family
        )
    ]
    radius = max((len(bigrams) for *_, bigrams in templates), default=0)
    anchor_literals = (
        ", ".join(map(literal, sorted({bigram for bigram, *_ in anchors}))) or "NULL"
    )
    bigram = "concat(word, ' ', get(words, i + 1))"
    context = f"slice(words, greatest(i - {radius}, 0) + 1, {2 * radius + 1})"
    hit = f"if({bigram} IN ({anchor_literals}), struct(i AS place, {bigram} AS pair, {context} AS around), NULL)"
    hits = let("words", _WORDS, f"array_compact(transform(words, (word, i) -> {hit}))")
    anchor_schema = (
        "pair string, resembles string, offset int, length int, template array<string>"
    )
    return (
        paragraphs.selectExpr("row_key", "number", f"inline_outer({hits})")
        .join(broadcast(constant_table(spark, anchors, anchor_schema)), "pair")
        .selectExpr("*", f"least(place, {radius}) - offset AS start")
        .selectExpr(
            "*",
            "slice(around, greatest(start, 0) + 1, length + least(start, 0)) AS words",
        )
        .selectExpr("*", f"{_BIGRAMS} AS pairs", "array_join(words, ' ') AS paragraph")
        .selectExpr(
            "row_key",
            "number",
            "place",
            "resembles",
            f"{_TEMPLATE_OVERLAP} overlap",
            "paragraph",
        )
    )


def _template_table(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> DataFrame:
    rows = [(family, text) for family, texts in templates.items() for text in texts]
    return constant_table(spark, rows, "family string, paragraph string")


def _score_paragraphs(paragraphs: DataFrame, model: LicenceModel) -> DataFrame:
    """Compute raw ``scores`` as a sparse dot product: join n-grams to weights and sum map-side.

    Each paragraph has exactly one null n-gram, after its last word. It joins to the intercepts and
    also counts rows with duplicate keys, so their scores are averaged rather than summed.
    """
    keys = [name for name in paragraphs.columns if name != "paragraph"]
    rows = [*model.weights.items(), ("", model.intercepts)]
    weights = constant_table(
        paragraphs.sparkSession, rows, "gram string, weights array<double>"
    )
    score_exprs = (
        f"sum(weights[{i}]) / count_if(gram = '')" for i in range(len(model.families))
    )
    return (
        paragraphs.selectExpr(*keys, f"explode_outer({_NGRAMS}) AS gram")
        .fillna({"gram": ""})
        .join(broadcast(weights), "gram")
        .groupBy(*keys)
        .agg(*named_columns(scores=f"array({', '.join(score_exprs)})"))
    )


def _calibrated_scores_sql(logit_scale: str, unknown_shift: str) -> str:
    return f"transform(scores, (x, i) -> {logit_scale} * x + if(i = 0, {unknown_shift}, 0))"


def _calibrate_model(model: LicenceModel, held_out: DataFrame) -> LicenceModel:
    """Return the model with the grid-searched scale and shift that minimise held-out log loss."""
    grid = lit(
        [list(params) for params in itertools.product(_LOGIT_SCALES, _UNKNOWN_SHIFTS)]
    )
    loss = "ln(aggregate(logits, 0D, (total, x) -> total + exp(x - logits[label])))"
    best = (
        _score_paragraphs(held_out, model)
        .select("*", explode(grid).alias("setting"))
        .selectExpr(
            "setting",
            "label",
            f"{_calibrated_scores_sql('setting[0]', 'setting[1]')} AS logits",
        )
        .groupBy("setting")
        .agg(*named_columns(loss=f"round(avg({loss}), 9)"))
        .orderBy("loss", "setting")
        .first()
    )
    logit_scale, unknown_shift = (
        best.setting if best else (model.sharpness, model.unknown_shift)
    )
    return replace(model, sharpness=logit_scale, unknown_shift=unknown_shift)
