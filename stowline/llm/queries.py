"""Run the text operators with production settings on a corpus directory containing ``documents`` and ``labels``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, lower, lpad, sha2, size

from stowline.llm.corpus import assign_fold, sanitize_text
from stowline.llm.exact_dedup import find_exact_duplicates
from stowline.llm.kneser_ney import fit_language_model
from stowline.llm.language import fit_language_identifier
from stowline.llm.packing import assemble_sequences, split_into_pieces, pack
from stowline.llm.simhash import find_near_duplicates
from stowline.llm.token_counts import count_tokens
from stowline.llm.tokens import Vocabulary, get_tokenizer_path
from stowline.llm.toxicity import ToxicityModel, fit_toxicity_model
from stowline.snapshot import read_table

BYTE_BPE = "byte_bpe_50k.json"
SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.5


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, corpus, "documents")
    score = train_toxicity_model(docs, read_table(spark, corpus, "labels")).score(
        "text"
    )
    scored = docs.select(
        "doc_id", (assign_fold(5) == 0).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def train_toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Train a toxicity model, holding out one of five label folds for evaluation."""
    return fit_toxicity_model(docs, labels.where(assign_fold(5) != 0))


def token_counts(spark: SparkSession, corpus: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents over the 512-token limit."""
    counts = count_tokens(
        read_table(spark, corpus, "documents"),
        Vocabulary(spark, get_tokenizer_path(BYTE_BPE)),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def simhash_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's hex SimHash and the minimum id in its connected component of near duplicates."""
    components = find_near_duplicates(read_table(spark, corpus, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def sentence_piece_round_trip(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SentencePiece ids, the decoded text's SHA-256, and whether it matches the input's."""
    vocabulary = Vocabulary(spark, get_tokenizer_path(SENTENCEPIECE_MODEL))
    docs = read_table(spark, corpus, "documents")
    tokenized = docs.select(
        "doc_id",
        sha2(sanitize_text(), 256).alias("sha256"),
        vocabulary.round_trip("text").alias("trip"),
    )
    return tokenized.select(
        "doc_id",
        "trip.ids",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        (sha2("trip.decoded", 256) == col("sha256")).alias("round_trip"),
    )


def exact_duplicate_groups(spark: SparkSession, corpus: str) -> DataFrame:
    """Map each document to the representative of its exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, corpus, "documents")).drop(
        "text_key"
    )


def packed_pieces(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the sequence and offset of every document piece after packing into 1,024-token sequences."""
    return build_packing_manifest(read_table(spark, corpus, "documents"))


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens, replacing each piece's ids with a checksum."""
    return pack(
        _tokenize_and_split(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def build_token_sequences(docs: DataFrame) -> DataFrame:
    """Pack documents into sequences of 1,024 tokens, and return each sequence with its ids."""
    return assemble_sequences(pack(_tokenize_and_split(docs), SEQUENCE_TOKENS))


def _tokenize_and_split(docs: DataFrame) -> DataFrame:
    vocabulary = Vocabulary(docs.sparkSession, get_tokenizer_path(BYTE_BPE))
    return split_into_pieces(docs, vocabulary, SEQUENCE_TOKENS, END_OF_DOCUMENT)


def language_predictions(spark: SparkSession, corpus: str) -> DataFrame:
    """Predict each document's language using a model trained with one of four folds held out."""
    docs = read_table(spark, corpus, "documents")
    held_out = assign_fold(4) == 2
    prediction = fit_language_identifier(docs.where(~held_out)).identify("text")
    return docs.select(
        "doc_id",
        held_out.alias("held_out"),
        prediction["language"].alias("lang_pred"),
        prediction["score"].alias("score"),
    )


def language_model_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained with one of seven folds held out."""
    docs = read_table(spark, corpus, "documents")
    held_out = assign_fold(7) == 2
    model = fit_language_model(docs.where(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score("text").alias("of")
    )
    train_tokens = lit(model.train_tokens).cast("long").alias("train_tokens")
    return scored.select(
        "doc_id",
        "held_out",
        "of.n_tokens",
        "of.n_known",
        train_tokens,
        "of.base_score",
        "of.score",
        "of.perplexity",
    )
