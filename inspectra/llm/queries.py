"""Ready-made corpus jobs: each reads its table whole and returns one row per document or page."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.bpe import tokenizer_folder
from inspectra.llm.conversation_trie import conversation_trie
from inspectra.llm.encoding import decode_ids, encode_texts
from inspectra.llm.exact_duplicates import exact_duplicates
from inspectra.llm.html_text import main_texts
from inspectra.llm.near_duplicates import near_duplicates
from inspectra.llm.nearest_vectors import nearest_vectors
from inspectra.llm.packing import pack_sequences, token_pieces
from inspectra.llm.quality import quality_verdicts
from inspectra.llm.repeated_passages import remove_repeated_passages
from inspectra.llm.secrets import find_secrets
from inspectra.llm.tables import read_table
from inspectra.llm.token_counts import token_counts
from inspectra.llm.toxicity import fit_neighbours, toxicity_scores
from inspectra.session import cut_lineage

SEQUENCE_TOKENS = 1024
SEQUENCE_END_ID = 2
# Every so many-th vector is searched for.
QUERY_STEP = 100
# Ids of so wide a range are written into one text before they are digested.
DIGESTED_IDS = 10_000


def encode_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Token ids of every document, decoded again, as digests for comparing runs and libraries."""
    ranks = os.path.join(tokenizer_folder(tokenizers), "byte_bpe_multi_50k.tiktoken")
    # Stored before decoding, so that no executor runs the workers of both steps at a time.
    encoded = cut_lineage(encode_texts(read_table(spark, folder, "documents"), ranks), "token-ids")
    decoded = decode_ids(encoded, ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def count_document_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a training sequence."""
    vocabulary = os.path.join(tokenizer_folder(tokenizers), "byte_bpe_50k.json")
    return token_counts(read_table(spark, folder, "documents"), vocabulary, SEQUENCE_TOKENS)


def pack_table(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Where every piece of every document stands in the training sequences."""
    vocabulary = os.path.join(tokenizer_folder(tokenizers), "byte_bpe_50k.json")
    pieces = token_pieces(docs, vocabulary, SEQUENCE_END_ID, SEQUENCE_TOKENS)
    placed = pack_sequences(pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32")), SEQUENCE_TOKENS)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    return pack_table(read_table(spark, folder, "documents"), tokenizers)


def find_exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are copies apart from white space, and which copy stays."""
    return exact_duplicates(read_table(spark, folder, "documents"))


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with nearly the same word sequences."""
    return near_duplicates(read_table(spark, folder, "documents"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return quality_verdicts(read_table(spark, folder, "documents")).drop("common_words", "common_lines")


def scan_documents_for_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and places of the credentials in every document."""
    found = find_secrets(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("findings", lambda x: x.kind == kind)).cast("long")
    written = lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))
    listed = lambda findings: F.array_join(F.transform(findings, written), ",")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(F.filter("findings", lambda x: x.kind != "model")), 256).alias("base_sha256"),
        listed(F.col("findings")).alias("spans"),
    )


def extract_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return main_texts(read_table(spark, folder, "pages"))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from the examples, to measure the scores on."""
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = fit_neighbours(docs, labels.where(~held_out))
    scores = toxicity_scores(docs, model)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def strip_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is left without passages that the corpus repeats."""
    return remove_repeated_passages(read_table(spark, folder, "documents")).drop("kept")


def find_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of a fixed hundredth of the ids, among all vectors."""
    vectors = read_table(spark, folder, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_STEP == 0))


def end_digests(ends: DataFrame) -> DataFrame:
    """The SHA-256 of the ids (ascending, comma-joined) of the conversations that end at each node.

    Ids are first written out by ranges, and a node's texts then go through one digest in a stream, so a node where a
    third of all conversations end never has all its ids in memory.
    """
    pieces = ends.groupBy("node_conv_id", "depth", F.floor(F.col("conv_id") / DIGESTED_IDS).alias("range")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *own, _, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if own == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = own, sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in done], schema)
        if node:
            yield pa.RecordBatch.from_pylist([dict(zip(names, (*node, state.hexdigest()), strict=True))], schema)

    names = ["conv_id", "depth", "ends_sha256"]
    schema = pa.schema(zip(names, [pa.int64(), pa.int64(), pa.string()], strict=True))
    in_order = pieces.repartition("node_conv_id", "depth").sortWithinPartitions("node_conv_id", "depth", "range")
    return in_order.mapInArrow(digest, "conv_id long, depth long, ends_sha256 string")


def describe_conversation_trie(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations have, with its place in the tree and what sharing it saves."""
    trie = conversation_trie(turns, conversations)
    joined = trie.nodes.join(end_digests(trie.ends), ["conv_id", "depth"], "left")
    return joined.select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
