"""Predefined queries that run the corpus operators on a data directory with production settings.

Each takes ``(spark, data_dir)``, reads its full input table and returns digests of the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
)

from tallyhouse.llm import bit_sliced, nearest, packing, piece_codec, quality, toxicity
from tallyhouse.llm.ftrl import LinearModel
from tallyhouse.llm.html_extraction import extract_main_text
from tallyhouse.llm.near_dedup import cluster_near_duplicates
from tallyhouse.llm.substring_dedup import remove_repeats
from tallyhouse.llm.tasks import sanitize_text
from tallyhouse.llm.token_counts import count_tokens
from tallyhouse.sources.inputs import table_path

# Vocabulary files, looked up in TOKENIZER_DIR.
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"

CONTEXT_TOKENS = 4096
END_OF_DOCUMENT_ID = 2
MIN_REPEAT_WORDS = 20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the ``documents``, ``labels``, ``embeddings`` or ``pages`` table."""
    return spark.read.parquet(table_path(data_dir, table_name))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Assign each document chunk to a sequence, replacing its token ids with a checksum."""
    chunks = packing.tokenize_and_chunk(
        docs, WORD_TOKENIZER_FILE, END_OF_DOCUMENT_ID, CONTEXT_TOKENS, word_by_word=True
    )
    checksum = crc32("ids").alias("ids_crc32")
    digests = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return packing.assign_to_sequences(digests, CONTEXT_TOKENS)


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences, returning one row per chunk with its position."""
    return packing_layout(read_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length."""
    return count_tokens(
        read_table(spark, data_dir, "documents"), PIECE_MODEL_FILE
    ).select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every document, returning digests of the token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return piece_codec.round_trip(docs, PIECE_MODEL_FILE, packed=True).select(
        "doc_id",
        expr("length(ids) div 4").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate passages from every document and return a digest of the remaining words."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduplicated = remove_repeats(docs, MIN_REPEAT_WORDS)
    # Skip single spaces: they are already normalised and are by far the most common case.
    normalised = regexp_replace(sanitize_text("text"), r"\s{2,}|[\t-\r]", " ")
    digest = sha2(trim(normalised), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", digest)


_WORDS_SQL = r"""
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^ \t-\r]+') AS words FROM documents"""

SUBSTRING_DEDUP_SQL = f"""
    WITH docs AS ({_WORDS_SQL}),
    words AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS n FROM docs),
    runs AS (
        SELECT *, list(word) OVER (
            PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS run
        FROM words),
    judged AS (
        SELECT *, len(run) = 20 AND row_number() OVER (PARTITION BY run ORDER BY doc_id, n) > 1
            AS repeats
        FROM runs),
    covered AS (
        SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY n ROWS 19 PRECEDING) AS gone
        FROM judged)
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY n) FILTER (NOT gone), '')) AS kept_sha256
    FROM docs LEFT JOIN covered USING (doc_id) GROUP BY doc_id"""


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, find the top 20 other vectors by quantised inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = bit_sliced.build_index(embeddings, scale=64)
    return bit_sliced.top_k(index, embeddings.where("vec_id % 20 = 0"), k=20)


def _ranking_sql(
    vectors_sql: str, every: int, score: str, direction: str, k: int
) -> str:
    return f"""
        WITH finite AS (
            SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
            WHERE len(v) > 0 AND len(list_filter(v, lambda x: isfinite(x))) = len(v)),
        vectors AS ({vectors_sql})
        SELECT q.vec_id AS query_id,
            (row_number() OVER (PARTITION BY q.vec_id ORDER BY {score} {direction}, c.vec_id))::INT
                AS rank,
            c.vec_id, {score} AS score
        FROM vectors q JOIN vectors c ON q.vec_id <> c.vec_id AND len(q.v) = len(c.v)
        WHERE q.vec_id % {every} = 0 QUALIFY rank <= {k}"""


EXACT_TOP_K_SQL = _ranking_sql(
    "SELECT vec_id, list_transform(v, lambda x: floor(64 * x)) AS v FROM finite",
    every=20,
    score="list_dot_product(q.v, c.v)::BIGINT",
    direction="DESC",
    k=20,
)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector, find 10 approximate nearest neighbours using the hash index."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = nearest.build_index(embeddings)
    return nearest.nearest_neighbours(index, embeddings.where("vec_id % 100 = 0"), k=10)


# Brute-force ground truth for measuring the recall of the query above.
TRUE_NEIGHBOURS_SQL = _ranking_sql(
    "SELECT * FROM finite WHERE list_bool_or(list_transform(v, lambda x: x <> 0))",
    every=100,
    score="list_distance(q.v, c.v)",
    direction="ASC",
    k=10,
)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    clusters = cluster_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select(
        "doc_id", "class_id", expr("doc_id <=> class_id").alias("keep")
    )


NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE docs AS (SELECT *, greatest(len(words) - 4, 1) AS size FROM ({_WORDS_SQL})),
    bags AS (
        SELECT doc_id, size, shingle, count(*) AS copies
        FROM (SELECT doc_id, size, unnest(list_transform(
                  range(size), lambda n: hash(words[n + 1 : n + 5]))) AS shingle FROM docs)
        GROUP BY ALL),
    links AS (
        SELECT a.doc_id AS one, b.doc_id AS other FROM bags a JOIN bags b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 9 * sum(least(a.copies, b.copies)) >= 4 * (a.size + b.size)),
    reach AS (
        SELECT one, other FROM links
        UNION SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other)
    SELECT one AS doc_id, min(other) AS class_id, one = min(other) AS keep FROM reach GROUP BY 1"""


def is_held_out() -> Column:
    """Return a predicate for the one third of documents held out as the test set."""
    return expr("crc32(CAST(doc_id AS STRING)) % 3 <=> 1")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> LinearModel:
    """Train the toxicity classifier on the labelled documents that are not held out."""
    labels = (
        read_table(spark, data_dir, "labels")
        .select("doc_id", "toxic")
        .where(~is_held_out())
    )
    texts = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return toxicity.train(texts, labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity and flag those held out from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.with_scores(docs, train_toxicity_model(spark, data_dir))
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for quality using a model trained without labels."""
    docs = read_table(spark, data_dir, "documents")
    scored = quality.with_scores(docs, quality.train(docs))
    return scored.select(
        "doc_id", "score", (col("score") >= quality.THRESHOLD).alias("keep")
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from every web page."""
    pages = extract_main_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )
