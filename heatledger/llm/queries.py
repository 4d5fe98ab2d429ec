"""Predefined queries, each applying one operator to a full table in a data directory.

Where a query can be expressed in SQL, the adjacent ``<QUERY>_SQL`` constant is a DuckDB reference
implementation that is not designed to scale. The tests compare the two.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, map_from_arrays, xxhash64

from heatledger.llm import chat, licences, mixing, pii, quality
from heatledger.llm.graph_search import search_with_recall
from heatledger.llm.near_duplicates import find_near_duplicate_groups
from heatledger.llm.neighbour_graph import build_neighbour_graph
from heatledger.llm.packing import pack_best_fit
from heatledger.llm.pii_patterns import PATTERN_KINDS
from heatledger.llm.repeated_passages import remove_repeated_passages
from heatledger.llm.tables import read_corpus_table, stored
from heatledger.llm.tokens import token_count
from heatledger.llm.voronoi_join import quantize_vectors, top_inner_products
from heatledger.operators.skew import join_skewed

# Selects a 20% holdout set of documents, whose labels must not be used for training.
HELD_OUT = "ifnull(crc32(binary(string(doc_id))) % 5 = 0, false)"


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity of at least 0.75 on 5-word shingles."""
    return find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


NEAR_DUPLICATES_SQL = rf"""
WITH RECURSIVE words AS (
    SELECT doc_id, translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}') AS lower,
           regexp_extract_all(lower, '[^\x20\x09-\x0D]+') AS w
    FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, unnest([
        array_to_string(w[i + 1:i + 5], ' ') FOR i IN range(greatest(len(w) - 4, sign(len(w))))]) s
    FROM words),
sizes AS (SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY 1),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (s) GROUP BY a, b, x.n, y.n
    HAVING 100 * count(*) >= 75 * (x.n + y.n - count(*))),
reached AS (
    SELECT doc_id, doc_id AS origin FROM sizes
    UNION SELECT b, origin FROM reached JOIN links ON a = doc_id WHERE origin < b)
SELECT doc_id, n AS n_shingles, min(origin) AS component_id, min(origin) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n"""


def licence_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each document's licences and the paragraphs that declare them."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = licences.train_licence_model(licences.licence_examples(docs))
    return licences.scan_licences(docs, model)


def exact_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours of every 20th vector by inner product, quantizing to 1/64."""
    vectors = quantize_vectors(read_corpus_table(spark, data_dir, "embeddings"), 64)
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


EXACT_NEIGHBOURS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 20"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents.

    Returns removal counts and a digest of the remaining bytes for each document.
    """
    return remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents"), 50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


REPEATED_PASSAGES_SQL = """
WITH bytes AS (
    SELECT doc_id, unnest(b) AS byte, generate_subscripts(b, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(hex(encode(text)), '..') AS b FROM documents)),
strings AS (
    SELECT *, string_agg(byte, '') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING) AS s
    FROM bytes),
repeats AS (
    SELECT *, length(s) = 100 AND min(doc_id) OVER (PARTITION BY s) < doc_id AS seen FROM strings),
covered AS (
    SELECT *, bool_or(seen) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
    FROM repeats),
edges AS (
    SELECT *, lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS goes_on
    FROM covered)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed,
       count(*) FILTER (removed AND NOT goes_on) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), '')))
           AS kept_sha256
FROM documents LEFT JOIN edges USING (doc_id) GROUP BY doc_id"""


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign document chunks to 2,048-token sequences, keeping near-duplicates apart."""
    docs = read_corpus_table(spark, data_dir, "documents")
    # Use the text hash as the join key so rows with null or duplicate ids still match a cluster.
    clusters = find_near_duplicate_groups(
        docs.selectExpr("xxhash64(text) AS doc_id", "text")
    )
    clusters = stored(
        clusters.selectExpr("doc_id AS variant", "component_id AS cluster"), "clusters"
    )
    n_tokens = token_count("text")
    text_hash = xxhash64("text")
    doc_lengths = docs.select(
        "doc_id", n_tokens.alias("n_tokens"), "source", text_hash.alias("variant")
    )
    return pack_best_fit(join_skewed(doc_lengths, clusters, ["variant"], "left"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the pattern matches."""

    def format_spans_sql(column: str) -> str:
        return f"array_join(transform({column}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    docs = read_corpus_table(spark, data_dir, "documents")
    detections = pii.find_personal_data(docs, pii.train_pii_model(docs))
    return detections.selectExpr(
        "*", "filter(spans, s -> s.by_pattern) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, s -> s.kind = '{k}'))) AS n_{k}"
            for k in PATTERN_KINDS
        ),
        f"sha2({format_spans_sql('base')}, 256) AS base_sha256",
        f"{format_spans_sql('spans')} AS spans",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out of training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return quality.score_quality(docs, build_quality_model(spark, data_dir)).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {quality.THRESHOLD}D) AS predicted",
        "good_share",
        "n_lines",
        "n_bad_lines",
    )


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search a graph of all vectors for the 5 nearest cosine neighbours of every 50th vector."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    graph = build_neighbour_graph(vectors)
    return search_with_recall(graph, vectors.filter("vec_id % 50 = 0"), k=5)


def language_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sampling rates and copy counts that balance languages and preserve corpus size."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = build_language_domain_model(docs)
    languages = lit([domain or "" for domain in model.domains])
    return mixing.fit_mixing_rates(docs, model).select(
        "doc_id",
        "n_tokens",
        map_from_arrays(languages, "posteriors").alias("posteriors"),
        "rate",
        "n_copies",
    )


def compute_chat_digests(turns: DataFrame) -> DataFrame:
    """Format and re-parse conversations, returning sizes and digests of turns and loss text."""
    transcript_sql = (
        r"array_join(transform(turns, t -> concat(t.role, '\n', t.text, '\n')), '')"
    )
    return chat.parse_conversations(chat.format_conversations(turns)).selectExpr(
        "conv_id",
        "bigint(size(turns)) AS n_turns",
        f"sha2({transcript_sql}, 256) AS turns_sha256",
        "bigint(length(loss_text)) AS loss_chars",
        "sha2(loss_text, 256) AS loss_sha256",
        "bigint(length(formatted)) AS formatted_chars",
    )


def build_quality_model(spark: SparkSession, data_dir: str) -> quality.QualityModel:
    """Train a quality model on labelled documents in ``data_dir``, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels").filter(f"NOT {HELD_OUT}")
    return quality.train_quality_model(
        read_corpus_table(spark, data_dir, "documents"), labels
    )


def build_language_domain_model(docs: DataFrame) -> mixing.DomainModel:
    """Train a domain model on documents with a declared ``lang``, using it as the label."""
    return mixing.train_domain_model(docs.selectExpr("text", "lang AS domain"))


def pack_documents(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Pack documents by token count, separating those with the same ``source`` or text."""
    n_tokens = token_count("text", vocabulary)
    cluster = xxhash64("text")
    return pack_best_fit(
        docs.select(
            "doc_id", n_tokens.alias("n_tokens"), "source", cluster.alias("cluster")
        )
    )
