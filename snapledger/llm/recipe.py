"""Production settings shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, sha2, struct, unhex

from snapledger.llm.language_id import Vocabulary
from snapledger.llm.packing import pack_documents
from snapledger.llm.tables import tokenizer_file
from snapledger.session import materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 1
TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_PIECES = "byte_bpe_multi_50k.tiktoken"

# Weights are assigned round-robin to sources in sorted order.
MIX = {"weights": (3, 1, 2), "total_share": 1.5, "max_repeats": 2}


def load_language_vocabulary() -> Vocabulary:
    """Load the subword vocabulary used for language identification."""
    return Vocabulary.read(tokenizer_file(LANGUAGE_PIECES))


def build_packed_pieces(docs: DataFrame) -> DataFrame:
    """Return each document piece with its position in the training sequences, its token `ids` and their checksum.

    Packing takes two shuffles, so the ids are materialized first and joined back afterwards, shuffling them only once.
    """
    materialized_pieces = []

    def materialize_and_drop_ids(pieces: DataFrame) -> DataFrame:
        join_key = struct("doc_id", "start", unhex(sha2("ids", 256)).alias("digest"))
        materialized_pieces.append(materialize(pieces.withColumn("key", join_key)))
        return materialized_pieces[-1].drop("ids")

    assignments = pack_documents(
        docs,
        tokenizer_file(TOKENIZER),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
        carry=materialize_and_drop_ids,
    )
    # If the documents were tokenized twice, the packed pieces come from the last pass.
    packed = assignments.join(
        materialized_pieces[-1].select("key", "ids").dropDuplicates(["key"]), "key"
    )
    checksum = crc32("ids").alias("ids_crc32")
    return packed.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Return each document piece's position in the training sequences, with a checksum instead of its token ids."""

    def with_checksum(pieces: DataFrame) -> DataFrame:
        return pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )

    return pack_documents(
        docs,
        tokenizer_file(TOKENIZER),
        END_OF_DOCUMENT_ID,
        SEQUENCE_TOKENS,
        carry=with_checksum,
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of doc_id as a string, modulo `n_folds`, equals `fold`. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
