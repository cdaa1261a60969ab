"""Jobs that run the operators with production settings on a directory of corpus tables."""

import hashlib
import itertools
import os
from collections.abc import Iterator
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, expr, struct, try_sum

from gridprep.llm.byte_bpe import encode_texts
from gridprep.llm.conversation_repair import repair_conversations, build_repair_report
from gridprep.llm.corpus import skew_safe_join, read_corpus_table, stored
from gridprep.llm.jaccard_join import find_near_duplicate_groups
from gridprep.llm.neighbour_votes import KnnModel, fit_knn, score_with_knn
from gridprep.llm.packing import tokenize_and_chunk, pack_best_fit
from gridprep.llm.quality_rules import evaluate_quality_rules
from gridprep.llm.repeated_passages import remove_repeats
from gridprep.llm.token_counts import count_tokens
from gridprep.llm.token_records import read_token_records, write_token_records
from gridprep.llm.url_templates import UrlRule, classify_urls
from gridprep.llm.vector_codes import encode_vectors, train_codebooks
from gridprep.sources.workspace import new_scratch_folder

# Hold out 20% of the documents from classifier training for evaluation.
HOLDOUT_CONDITION = "crc32(string(doc_id)) % 5 = 0"
MIN_QUALITY_SCORE = 0.3

URL_RULES = (
    UrlRule("allow", "org", "/"),
    UrlRule("block", "example.org", "/es/"),
    UrlRule("block", "example.org", "/en/1"),
    UrlRule("allow", "com", "/fr/"),
    UrlRule("block", "com", "/de/"),
)

# Repeated passages longer than this many words are excluded from training.
MAX_REPEATED_WORDS = 50

TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document using the quality labels of its nearest neighbours."""
    scores = score_with_knn(
        read_corpus_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    return scores.selectExpr(
        "doc_id",
        f"{HOLDOUT_CONDITION} AS held_out",
        "score",
        f"int(score >= {MIN_QUALITY_SCORE}) AS predicted",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page using the URL rules, falling back to the templates learned from them."""
    return classify_urls(read_corpus_table(spark, data_dir, "pages"), URL_RULES)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's tokens and find its truncation point for the token limit."""
    docs = read_corpus_table(spark, data_dir, "documents")
    counts = count_tokens(
        docs, tokenizer_path("byte_bpe_50k.json", tokenizer_dir), TOKEN_LIMIT
    )
    return counts.selectExpr(
        "doc_id",
        "n_bytes",
        "n_tokens",
        f"n_tokens > {TOKEN_LIMIT} AS over_limit",
        "budget_chars",
    )


def encoding_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of its token ids and decoded bytes."""
    ranks_path = tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    return encode_texts(
        read_corpus_table(spark, data_dir, "documents"), ranks_path, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document on the base rules and its Mahalanobis distance within its language and source."""
    results = evaluate_quality_rules(read_corpus_table(spark, data_dir, "documents"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return results.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with the smallest id in its connected component of near duplicates."""
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated passages from every document, and return removal counts, the remaining text and its digest.

    Columns up to ``kept_text`` use passages of at least 400 bytes; partial characters in ``kept_text`` become
    U+FFFD. The last two columns deduplicate the input by passages of over 50 words instead, which are often
    shorter. They hold the number of words in repeated passages, and the ``text`` with those words removed.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeats(docs, word_window=MAX_REPEATED_WORDS + 1).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
        "make_valid_utf8(string(kept)) AS kept_text",
        "aggregate(word_spans, 0L, (n, s) -> n + s.stop - s.start) AS n_repeated_words",
        "text",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset of every document chunk, with a checksum of its token ids."""
    chunks = build_token_chunks(
        read_corpus_table(spark, data_dir, "documents"), tokenizer_dir
    )
    return pack_best_fit(chunks.drop("ids"), SEQUENCE_TOKENS)


def build_token_chunks(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split ``docs`` into chunks that fit a training sequence, each with its token ``ids`` and their checksum."""
    chunks = tokenize_and_chunk(
        docs,
        tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return chunks.withColumn("ids_crc32", crc32("ids"))


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize every embedding to four bytes, and report its error, its label's total error and a codebook digest."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    codes = stored(encode_vectors(vectors, codebooks, carried=["label"])).withColumn(
        "label", struct("label")
    )
    label_errors = stored(
        codes.groupBy("label").agg(try_sum("error").alias("label_error"))
    )
    digest = hashlib.sha256(
        ",".join(map(str, codebooks.entries.flat)).encode()
    ).hexdigest()
    return skew_safe_join(codes, label_errors, ["label"]).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{digest}' AS codebooks_sha256",
    )


def audit_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Return the repair report for each conv_id in ``conversations``, with a digest of its repaired ``role:text`` lines.

    A conversation without ``turns`` gets zero counts, an empty audit and the digest of the empty string.
    Hashing is sequential, so all chunks of a long conversation are streamed in order through a single task.
    """
    repairs = repair_conversations(turns)
    lines_expr = r"binary(array_join(transform(repaired, said -> said.role || ':' || said.text), '\n')) AS lines"
    texts = repairs.selectExpr("conv_id", "position", "alone", lines_expr)
    sorted_chunks = (
        texts.filter("NOT alone")
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "position")
    )
    digests = texts.filter("alone").selectExpr(
        "conv_id", "sha2(lines, 256) AS repaired_sha256"
    )
    digests = digests.union(
        sorted_chunks.select("conv_id", "lines").mapInArrow(
            _digest_conversations, digests.schema
        )
    )
    audits = conversations.selectExpr("bigint(conv_id) AS conv_id").distinct()
    for df in (build_repair_report(repairs), digests):
        audits = audits.join(
            df.withColumnRenamed("conv_id", "own"), expr("conv_id <=> own"), "left"
        ).drop("own")
    return audits.fillna(
        0, ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    ).fillna({"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk
        for batch in batches
        for chunk in zip(*batch.to_pydict().values(), strict=True)
    )
    for conv_id, conv_chunks in itertools.groupby(chunks, itemgetter(0)):
        digest = hashlib.sha256()
        for i, lines in enumerate(filter(None, map(itemgetter(1), conv_chunks))):
            digest.update(b"\n" + lines if i else lines)
        yield pa.record_batch(
            {
                "conv_id": pa.array([conv_id], pa.int64()),
                "repaired_sha256": [digest.hexdigest()],
            }
        )


def token_file_round_trip(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """Write every document's token ids as binary records, then read back its offset, length and checksum."""
    out_dir = out_dir or new_scratch_folder(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    write_token_records(
        docs,
        tokenizer_path("word_bpe_49k.json", tokenizer_dir),
        out_dir,
        END_OF_DOCUMENT_ID,
    )
    return read_token_records(spark, out_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def quality_model(spark: SparkSession, data_dir: str) -> KnnModel:
    """Fit the kNN classifier on the quality labels in ``data_dir``, excluding the holdout set."""
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .filter(f"NOT ({HOLDOUT_CONDITION})")
        .selectExpr("doc_id", "quality AS label")
    )
    return fit_knn(read_corpus_table(spark, data_dir, "documents"), labels)


def tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError("Give the folder of the tokenizers, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)
